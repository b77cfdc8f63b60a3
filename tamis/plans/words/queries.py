"""Word and character count jobs over the `documents` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tamis.functions.text import ends_match
from tamis.operators import text
from tamis.plans.words.files import write_word_counts
from tamis.session import SMALL_ARROW_BATCHES, apply_default_settings
from tamis.sources.tables import read_table
from tamis.workspace import make_temp_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each word and write the counts as text files to the shared directory."""
    documents = read_table(spark, data_dir, "documents")
    return write_word_counts(documents, make_temp_path(spark, "word_count"))


def top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The most frequent words."""
    return text.top_k_words(
        text.count_words(read_table(spark, data_dir, "documents")), k
    )


def word_count_lower(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Count whitespace-delimited tokens case-insensitively, setting `top_rank` for the top `k`."""
    counts = text.count_lowercase_words(read_table(spark, data_dir, "documents"))
    ranks = text.top_k_words(counts, k).select(
        "word", col("position").alias("top_rank")
    )
    return counts.join(broadcast(ranks), "word", "left")


def char_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character per language."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return text.count_characters(read_table(spark, data_dir, "documents"), "lang")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of word lengths per language."""
    return text.count_word_lengths(read_table(spark, data_dir, "documents"), "lang")


def matching_end_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, and how many start and end with the same character."""
    documents = read_table(spark, data_dir, "documents")
    return text.count_matching_words(documents, "doc_id", ends_match)
