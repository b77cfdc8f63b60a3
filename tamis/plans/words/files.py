"""Write word counts to text files, one `word count` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.text import count_lowercase_words, count_words
from tamis.sources.filesystem import qualify_path
from tamis.sources.text import read_text, write_text
from tamis.workspace import materialize


def write_word_counts(
    corpus: DataFrame, output_path: str, lower: bool = False
) -> DataFrame:
    """Count the words in `text`, write the counts over any existing output, and return them."""
    counts = materialize(
        count_lowercase_words(corpus) if lower else count_words(corpus)
    )
    write_text(counts, output_path, ["word", "n"])
    return counts


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str, lower: bool = False
) -> DataFrame:
    """Run `write_word_counts` on a text file or a directory of text files."""
    if f"{qualify_path(spark, output_path)}/".startswith(
        f"{qualify_path(spark, input_path)}/"
    ):
        raise ValueError(
            "The output must lie outside the input, or a rerun would count it too."
        )
    return write_word_counts(read_text(spark, input_path), output_path, lower)
