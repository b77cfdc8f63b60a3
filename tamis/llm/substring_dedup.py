"""Remove all occurrences of duplicate word sequences using relative Lempel-Ziv parsing.

Each block of passages is indexed as a reference, and a document's passages are factored greedily
against every block that may contain a match (Kuruppu, Puglisi and Zobel, 2010). A factor is the
longest word sequence that also occurs at another position in the reference. A duplicate window
either lies within one factor, which is then long enough to be a duplicate span, or crosses a
boundary between two factors, where each window is looked up individually.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tamis.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tamis.llm.passages import WindowConfig, with_duplicate_spans
from tamis.llm.suffix_sorting import iter_prefix_doubling_orders
from tamis.llm.texts import (
    TextBuffer,
    split_batches,
    to_text_buffer,
    dictionary_encode_words,
    split_words,
)

_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>,
    kept string"""


def remove_repeated_words(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs elsewhere.

    The first occurrence is removed too. Words are compared exactly, ignoring the whitespace between
    them. Occurrences may overlap, never cross documents, and are detected on the original input.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` (in UTF-8 bytes, with `start`
    and exclusive `end`) and the `kept` words joined by single spaces.

    Null text has no words, and long texts are not truncated. Rows are deduplicated by `doc_id`,
    keeping the maximum `text`. Rows with a null `doc_id` keep all their words and are excluded from
    matching. Other columns are ignored. Empty input gives empty output.
    """
    spans_df = with_duplicate_spans(
        documents,
        WindowConfig(window, of_words=True),
        lambda passages: find_duplicate_spans(passages, window),
    )
    return spans_df.mapInArrow(_remove_duplicate_words, _RESULT_SCHEMA)


class SuffixArrayIndex:
    """A suffix array with longest common prefixes (LCP) over word ids; the last id must be unique."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        rank_levels = []
        for suffixes in iter_prefix_doubling_orders(symbols):
            if suffixes.ranks[suffixes.order[-1]] == self.size - 1:
                break
            rank_levels.append((suffixes.depth, suffixes.ranks.astype(np.int32)))
        prev_suffixes = suffixes.order[:-1]
        next_suffixes = suffixes.order[1:]
        lcp = np.zeros(self.size - 1, np.int64)
        for depth, ranks in reversed(rank_levels):
            lcp += depth * (ranks[prev_suffixes + lcp] == ranks[next_suffixes + lcp])
        self._rows = suffixes.ranks
        self._longest = np.maximum(np.append(lcp, 0), np.append(0, lcp))

    def longest_match(self, position: np.ndarray | int) -> np.ndarray:
        """Return the length of the longest word sequence at `position` that also occurs elsewhere."""
        return self._longest[self._rows[position]]

    def factor_starts(self) -> np.ndarray:
        """Return the starts of the greedy factors, each a longest match or one unmatched word."""
        starts, position = [], 0
        while position < self.size:
            starts.append(position)
            position += int(self.longest_match(position)) or 1
        return np.array(starts)


def find_duplicate_spans(
    passages: TextBuffer, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end byte offsets of matches that cover all duplicate windows in a block."""
    words = split_words(passages)
    encoded_words = dictionary_encode_words(words)
    # A unique sentinel after each passage prevents matches from crossing passage boundaries.
    sentinels = len(encoded_words.dictionary) + np.arange(len(words.bounds) - 1)
    reference = SuffixArrayIndex(
        np.insert(encoded_words.indices.to_numpy(), words.bounds[1:], sentinels)
    )
    word_indices = np.insert(np.arange(len(words.starts)), words.bounds[1:], -1)

    factor_starts = reference.factor_starts()
    n_boundary_windows = np.minimum(np.diff(factor_starts) - 1, window - 1)
    starts = np.sort(
        np.append(
            factor_starts,
            concat_ranges(factor_starts[1:] - n_boundary_windows, n_boundary_windows),
        )
    )
    ends = starts + reference.longest_match(starts)
    extends_coverage = (ends - starts >= window) & (ends > np.append(0, ends[:-1]))
    return (
        words.starts[word_indices[starts[extends_coverage]]],
        words.ends[word_indices[ends[extends_coverage] - 1]],
    )


def _remove_duplicate_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = to_text_buffer(batch["text"])
        words = split_words(texts)
        text_offsets = np.repeat(
            texts.bounds[:-1], pc.list_value_length(batch["spans"]).to_numpy()
        )
        start_indices, end_indices = (
            np.searchsorted(words.starts, span_offsets.to_numpy() + text_offsets)
            for span_offsets in batch["spans"].flatten().flatten()
        )
        kept_indices = np.delete(
            np.arange(len(words.starts)),
            concat_ranges(start_indices, end_indices - start_indices),
        )
        kept_bounds = np.searchsorted(kept_indices, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds - kept_bounds),
                "spans": batch["spans"],
                "kept": _join_words(
                    texts.data,
                    words.starts[kept_indices],
                    words.ends[kept_indices],
                    kept_bounds,
                ),
            }
        )


def _join_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Join each document's words with single spaces."""
    needs_separator = (
        np.arange(1, len(starts) + 1) < bounds[1:][offsets_to_segment_ids(bounds)]
    )
    sizes = ends - starts + needs_separator
    joined = data[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    joined[offsets[1:][needs_separator] - 1] = ord(" ")
    return to_binary_array(joined, offsets[bounds]).view(pa.string())
