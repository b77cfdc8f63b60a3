"""Deduplicate byte substrings across the corpus using suffix arrays, keeping first occurrences.

A suffix array and its Burrows-Wheeler transform (BWT) are built for each block of passages. The
longest common prefixes (LCP) of adjacent suffixes are computed in order of increasing length, by
breadth-first backward extension of suffix array intervals (Beller, Gog, Ohlebusch and
Schnattinger, 2013). The search stops at the minimum length: suffixes that have not been
distinguished by then share a prefix of at least that length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from tamis.llm.arrays import offsets_to_segment_ids, concat_ranges, find_runs
from tamis.llm.expressions import split_around_spans
from tamis.llm.passages import WindowConfig, with_duplicate_spans
from tamis.llm.suffix_sorting import iter_prefix_doubling_orders
from tamis.llm.texts import TextBuffer


def remove_repeated_bytes(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset, and the first is kept. They may
    overlap, never cross documents, and are detected on the original input.

    Returns `doc_id`, `n_bytes`, the removed `spans` (maximal, with `start` and exclusive `end`)
    and the `kept` bytes. `kept` is binary because a span may end inside a UTF-8 character.

    Null text is treated as empty, and long texts are not truncated. Rows are deduplicated by
    `doc_id`, keeping the maximum `text`. Rows with a null `doc_id` are returned unchanged and are
    excluded from matching. Other columns are ignored. Empty input gives empty output.
    """
    spans_df = with_duplicate_spans(
        documents,
        WindowConfig(min_length, of_words=False),
        lambda passages: find_later_occurrences(passages, min_length),
    )
    kept_parts = split_around_spans(col("text"), col("spans")).cast("array<string>")
    return spans_df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        array_join(kept_parts, "").cast("binary").alias("kept"),
    )


def find_later_occurrences(
    passages: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the runs of `length`-byte substrings that occur earlier."""
    data, bounds = passages
    # A partial sort suffices: intervals of substrings up to `length` bytes are the same for any
    # sort depth of at least `length`.
    suffix_array = next(
        s.order for s in iter_prefix_doubling_orders(data, depth=4) if s.depth >= length
    )
    lcp = compute_bounded_lcp(data[suffix_array - 1], length)
    remaining_bytes = bounds[1:][offsets_to_segment_ids(bounds)] - np.arange(len(data))
    has_full_window = (remaining_bytes >= length)[suffix_array]
    suffix_array = suffix_array[has_full_window]
    substring_ids = np.cumsum(lcp < length)[has_full_window]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = True
    is_duplicate[np.minimum.reduceat(suffix_array, find_runs(substring_ids)[0])] = False
    starts = np.flatnonzero(is_duplicate)
    run_starts, run_lengths = find_runs(
        starts - np.arange(len(starts)) + (starts + remaining_bytes[starts])
    )
    return starts[run_starts], starts[run_starts] + run_lengths + length - 1


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp` bytes.

    `bwt` is the Burrows-Wheeler transform: the byte preceding each suffix. Iteration `k` takes
    intervals of suffixes with a common `k`-byte prefix and extends them backwards by every byte
    that precedes them. If a new interval ends at a boundary that no shorter substring ended at,
    the LCP at that boundary is exactly `k`. Only those intervals need to be extended again.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    # A byte's previous and next occurrences show if a row is its first or last within an interval.
    is_same_byte = bwt[sorted_rows[1:]] == bwt[sorted_rows[:-1]]
    earlier_rows = sorted_rows[:-1][is_same_byte]
    later_rows = sorted_rows[1:][is_same_byte]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[later_rows], next_occurrence[earlier_rows] = (
        earlier_rows,
        later_rows,
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        mapped_rows = lf_mapping[rows]
        starts = np.sort(
            mapped_rows.compress(prev_occurrence[rows] < np.repeat(starts, sizes))
        )
        ends = (
            np.sort(
                mapped_rows.compress(next_occurrence[rows] >= np.repeat(ends, sizes))
            )
            + 1
        )
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]
