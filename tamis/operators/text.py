"""Corpus statistics. Counts are pre-aggregated in each task, so frequent words cause no skew."""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    size,
    split,
)

from tamis.functions.text import (
    UNICODE_SPACE_PATTERN,
    WORD_DELIMITER_PATTERN,
    split_non_empty,
)
from tamis.operators.ranking import top_k
from tamis.workspace import repartition_small_input

# Counting characters uses about 20x the text size in memory, so text is processed in chunks.
_MAX_CHUNK_BYTES = 1 << 20


def _words(
    df: DataFrame, text_col: Column | str, separator: str, keys: Sequence[str] = ()
) -> DataFrame:
    # Filter out empty tokens after the explode to avoid copying every array.
    tokens_df = repartition_small_input(df).select(
        *keys, explode(split(text_col, separator)).alias("word")
    )
    return tokens_df.filter(col("word") != "")


def count_words(
    df: DataFrame,
    text_col: Column | str = "text",
    separator: str = WORD_DELIMITER_PATTERN,
) -> DataFrame:
    """Return each distinct `word` and its count `n`. Supports batch and streaming input."""
    return _words(df, text_col, separator).groupBy("word").agg(count("*").alias("n"))


def count_lowercase_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Count words case-insensitively, splitting only on Unicode whitespace."""
    return count_words(df, lower(text_col), UNICODE_SPACE_PATTERN)


def top_k_words(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent words with their `position`, breaking ties by word."""
    return top_k(counts_df, [desc("n"), "word"], k).select("position", "word", "n")


def count_word_lengths(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Return the count `n` of each `word_length`, measured in code points, per key."""
    words_df = _words(df, text_col, WORD_DELIMITER_PATTERN, [key])
    return words_df.groupBy(key, length("word").alias("word_length")).agg(
        count("*").alias("n")
    )


def count_characters(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Return the count `n` of each code point `symbol` per key, including whitespace.

    Counting uses NumPy, which is five times as fast as exploding to one row per character. Apart
    from the Arrow batch itself, its memory usage is independent of batch size and text length.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, text_col)
        ):
            grouped = (
                pa.table(sub_batch)
                .group_by(key, use_threads=False)
                .aggregate([(text_col, "list")])
            )
            for key_value, texts in zip(grouped[key], grouped[f"{text_col}_list"]):
                for counts in map(np.bincount, _iter_code_point_chunks(texts.values)):
                    code_points = np.flatnonzero(counts)
                    symbols = pa.array(map(chr, code_points), pa.string())
                    columns = [
                        pa.repeat(key_value, len(code_points)),
                        symbols,
                        counts[code_points],
                    ]
                    yield pa.record_batch(columns, names=[key, "symbol", "n"])

    texts_df = (
        repartition_small_input(df)
        .filter(col(text_col) != "")
        .select(key, make_valid_utf8(text_col).alias(text_col))
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, f"`{key}` {dict(df.dtypes)[key]}, symbol string, n bigint"
    )
    return partial_counts_df.groupBy(key, "symbol").agg(F.sum("n").alias("n"))


def _split_batch(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices under `_MAX_CHUNK_BYTES` of text, not counting their first row."""
    end_offsets = np.cumsum(
        pc.binary_length(batch[text_col]).to_numpy(), dtype=np.int64
    )
    _, start_indices = np.unique(end_offsets // _MAX_CHUNK_BYTES, return_index=True)
    return (
        batch[start:stop]
        for start, stop in itertools.pairwise([*start_indices, len(batch)])
    )


def _iter_code_point_chunks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield all code points of `texts`, decoding at most `_MAX_CHUNK_BYTES` at a time."""
    utf8_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
    byte_chunks = (
        utf8_bytes[offset : offset + _MAX_CHUNK_BYTES]
        for offset in range(0, len(utf8_bytes), _MAX_CHUNK_BYTES)
    )
    # The incremental decoder buffers multi-byte characters that span a chunk boundary.
    for text_chunk in codecs.iterdecode(byte_chunks, "utf-8"):
        yield np.frombuffer(text_chunk.encode("utf-32-le"), "<u4")


def count_matching_words(
    df: DataFrame,
    key: str,
    predicate: Callable[[Column], Column],
    text_col: str = "text",
) -> DataFrame:
    """Count each row's words (`n_words`) and those that satisfy `predicate` (`n_matching`)."""
    words = split_non_empty(coalesce(text_col, lit("")), WORD_DELIMITER_PATTERN)
    tokenized_df = repartition_small_input(df).select(key, words.alias("_words"))
    return tokenized_df.select(
        key,
        size("_words").cast("bigint").alias("n_words"),
        size(F.filter("_words", predicate)).cast("bigint").alias("n_matching"),
    )
