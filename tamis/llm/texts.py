"""Flat array representations of texts and words, for vectorised processing of many documents."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tamis.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    mix64,
    find_runs,
)

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Bytes of text processed at a time, small enough for the derived arrays to stay in the CPU cache.
_SLICE_BYTES = 256 << 10
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TextBuffer(NamedTuple):
    """The concatenated bytes of several texts; text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Word `j` is `data[starts[j]:ends[j]]`; text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_row_slices(
    column: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `target_bytes`, without splitting a text."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    for start, count in zip(*find_runs(np.cumsum(lengths) // target_bytes)):
        yield slice(start, start + count)


def split_batches(
    batches: Iterable[pa.RecordBatch], column_name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying `iter_row_slices` to the given column."""
    for batch in batches:
        for row_slice in iter_row_slices(batch[column_name]):
            yield batch[row_slice]


def to_text_buffer(
    column: pa.Array | pa.ChunkedArray, translation_table: bytes | None = None
) -> TextBuffer:
    """Convert a string or binary column, treating nulls as empty and optionally translating bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    content = memoryview(data or b"")[bounds[0] : bounds[-1]]
    if translation_table:
        content = bytes(content).translate(translation_table)
    return TextBuffer(np.frombuffer(content, np.uint8), bounds - bounds[0])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: TextBuffer) -> WordSpans:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    in_word = _is_word_byte(texts.data)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    sizes = words.ends - words.starts

    def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        chunk_sizes = np.minimum(sizes[indices] - offset, 8)
        return (
            uint64_view[words.starts[indices] + offset] & _LOW_BYTE_MASKS[chunk_sizes]
        )

    hashes = mix64(sizes.view(np.uint64) * GOLDEN_RATIO_64 ^ read_chunk(slice(None), 0))
    pending_indices = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending_indices] = mix64(
            hashes[pending_indices] ^ read_chunk(pending_indices, offset)
        )
        pending_indices = pending_indices[sizes[pending_indices] > offset + 8]
    for i in pending_indices:
        hashes[i] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[i] : words.ends[i]]
        )
    return hashes


def dictionary_encode_words(words: WordSpans) -> pa.DictionaryArray:
    """Encode each word as an index into the distinct words, which are compared bytewise."""
    word_bytes = words.data[_is_word_byte(words.data)]
    return to_binary_array(
        word_bytes, sizes_to_offsets(words.ends - words.starts)
    ).dictionary_encode()


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null; several times faster than `regexp_count`."""

    @arrow_udf("long")
    def n_words(column: pa.Array) -> pa.Array:
        counts = [
            np.diff(split_words(to_text_buffer(column[row_slice])).bounds)
            for row_slice in iter_row_slices(column)
        ]
        return pa.array(np.concatenate(counts))

    return n_words(text)
