"""Partitioning of a corpus into small blocks so that all duplicates can be found within blocks.

An index of the whole corpus does not fit on one machine, and indexing arbitrary shards misses
duplicates across shards. Passages are therefore assigned to blocks by content:

1. The anchor of a window (of bytes or words) is its minimizer: the n-gram, a third of the window
   long, with the smallest hash. Identical windows have the same anchor, and adjacent windows
   usually share one.
2. Windows whose anchor occurs only once cannot be duplicates. The rest are routed to the block of
   their anchor's first occurrence (the host), where adjacent windows are merged back into passages.
3. A hot (`crowded`) anchor would overload its block, so its windows are routed by their own
   position instead. Each such block forwards the first occurrence of every distinct window, now
   using the whole window as its anchor. Identical windows are co-located in groups of bounded
   size, each of which includes the last member of the previous group.

As a result, every occurrence of a window except the first shares a block with an earlier one, and
the first shares a block with a later one, barring a 64-bit hash collision in step 3. Hashes are
only used to assign blocks; duplicates are detected on the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tamis.llm.arrays import (
    coalesce_arrays,
    mix64,
    find_runs,
    sliding_reduce,
    window_hashes,
)
from tamis.llm.corpus import (
    repartition_deterministically,
    deduplicate_by_key,
    total_text_bytes,
)
from tamis.llm.expressions import let
from tamis.llm.packing import (
    PACKED_SCHEMA,
    RECORDS_PER_STEP,
    build_records,
    estimate_bucket_count,
    mark_hot_keys,
    pack_records,
    unpack_records,
)
from tamis.llm.texts import (
    TextBuffer,
    split_batches,
    to_text_buffer,
    hash_words,
    split_words,
)
from tamis.workspace import materialize_with_metrics

_BLOCK_BYTES = 128 << 10
# Windows whose hosts lie in the same region of a document are routed to the same block.
_REGION_BYTES = 4 << 10
# Occurrence counts above which an anchor is hot: globally, and within one step of one task.
_MEETING_SIZE = 256
_LOCAL_HOT_KEY_THRESHOLD = 16
_WINDOWS_PER_STEP = 1 << 15
_TYPICAL_WORD_BYTES = 5

# A segment is a run of consecutive windows sharing an anchor, stored as a document byte range.
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("crowded", "?"),
    ]
)
_SPANS_SCHEMA = "doc_id long, start int, end int"
_ROUTES_SCHEMA = f"{_SPANS_SCHEMA}, host long, region int, crowded boolean"


class WindowConfig(NamedTuple):
    """The window to match on: `length` consecutive words if `of_words` is set, otherwise bytes."""

    length: int
    of_words: bool


class PassageBlock(NamedTuple):
    """Non-overlapping passages in corpus order, each with its start offset in its document."""

    texts: TextBuffer
    doc_ids: np.ndarray
    offsets: np.ndarray


# Takes a block's passages and returns the start and end offsets of duplicates within its `data`.
RepeatFinder = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]


def with_duplicate_spans(
    documents: DataFrame, window_config: WindowConfig, find_repeats: RepeatFinder
) -> DataFrame:
    """Return each document's `doc_id`, `text` as bytes, and the `spans` found by `find_repeats`.

    Spans are sorted byte ranges with a `start` and an `end`; overlapping or adjacent ones are merged.
    """
    if window_config.length < 1:
        raise ValueError("A window cannot be empty.")
    text_bytes = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    corpus = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id", text_bytes
    )
    docs_with_id = corpus.filter(col("doc_id").isNotNull())
    # Shuffle the texts once and reuse that shuffle in all joins below.
    docs_by_id = docs_with_id.repartition("doc_id")

    def search_block(passages: pa.Table) -> pa.Table:
        block = _to_passage_block(passages)
        return pa.table(
            _to_document_spans(block, *find_repeats(block.texts)),
            ["doc_id", "start", "end"],
        )

    matches = (
        _build_blocks(docs_with_id, docs_by_id, window_config)
        .groupBy("block")
        .applyInArrow(search_block, _SPANS_SCHEMA)
    )
    spans = _merge_spans(matches.repartition("doc_id")).groupBy("doc_id")
    spans = spans.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    return (
        docs_by_id.join(spans.hint("shuffle_hash"), "doc_id", "left")
        .unionByName(corpus.filter(col("doc_id").isNull()), allowMissingColumns=True)
        .withColumn("spans", coalesce("spans", array()))
    )


def _build_blocks(
    corpus: DataFrame, docs_by_id: DataFrame, window_config: WindowConfig
) -> DataFrame:
    """Assign passages to blocks and return their `block`, `doc_id`, `start` and `text`."""
    anchor_length = math.ceil(window_config.length / 3)
    n_units = total_text_bytes(corpus) / (
        _TYPICAL_WORD_BYTES if window_config.of_words else 1
    )
    n_buckets = estimate_bucket_count(
        corpus.sparkSession, 2 * n_units / (window_config.length - anchor_length + 2)
    )
    packs = repartition_deterministically(corpus).mapInArrow(
        lambda batches: _pack_anchor_segments(
            batches, window_config, anchor_length, n_buckets
        ),
        PACKED_SCHEMA,
    )
    routes = packs.groupBy("bucket").applyInArrow(_route_by_anchor, _ROUTES_SCHEMA)
    size = col("end") - col("start")
    is_hot = col("crowded")
    routes, total_bytes = materialize_with_metrics(
        _merge_spans(routes, "host", "region", "crowded"),
        calm=F.sum(when(~is_hot, size)),
        crowded=F.sum(when(is_hot, size)),
    )
    n_cold_blocks, n_hot_blocks = (
        (total_bytes[kind] or 0) // _BLOCK_BYTES + 1 for kind in ("calm", "crowded")
    )
    block_spans = _assign_blocks(routes.filter(~is_hot), 0, n_cold_blocks)
    if total_bytes["crowded"]:
        hot_spans = _assign_blocks(routes.filter(is_hot), n_cold_blocks, n_hot_blocks)
        n_window_buckets = estimate_bucket_count(
            corpus.sparkSession, total_bytes["crowded"]
        )
        distinct_windows = _extract_span_text(docs_by_id, hot_spans).groupBy("block")
        distinct_windows = distinct_windows.applyInArrow(
            lambda rows: _pack_distinct_windows(rows, window_config, n_window_buckets),
            PACKED_SCHEMA,
        )
        window_routes = distinct_windows.groupBy("bucket").applyInArrow(
            _route_by_window, _ROUTES_SCHEMA
        )
        block_spans = block_spans.union(hot_spans).union(
            _assign_blocks(window_routes, n_cold_blocks + n_hot_blocks, n_hot_blocks)
        )
    return _extract_span_text(docs_by_id, block_spans)


def _assign_blocks(routes: DataFrame, first_block: int, n_blocks: int) -> DataFrame:
    block = first_block + pmod(xxhash64("host", "region"), lit(n_blocks))
    return routes.select("doc_id", "start", "end", block.alias("block"))


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans that share a document and the given keys."""
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(col("start") > prev_max_end, lit(True)), col("start")
    )
    merged_start = F.max("opening").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    labeled_spans = spans.withColumn("opening", new_span_start).withColumn(
        "start", merged_start
    )
    return labeled_spans.groupBy("doc_id", *keys, "start").agg(
        F.max("end").alias("end")
    )


def _extract_span_text(docs_by_id: DataFrame, block_spans: DataFrame) -> DataFrame:
    """Extract the text of each span. A document has at most a few spans per window."""
    spans = _merge_spans(block_spans.repartition("doc_id"), "block").groupBy("doc_id")
    spans = spans.agg(collect_list(struct("block", "start", "end")).alias("spans"))

    def extract_passage(text: Column, span: Column) -> Column:
        span_text = text.substr(span["start"] + 1, span["end"] - span["start"])
        return span.withField("text", span_text).dropFields("end")

    passages = let(
        col("text"), lambda text: transform("spans", lambda s: extract_passage(text, s))
    )
    return docs_by_id.join(spans.hint("shuffle_hash"), "doc_id").select(
        "doc_id", inline(passages)
    )


def _to_passage_block(passages: pa.Table) -> PassageBlock:
    rows = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    return PassageBlock(
        to_text_buffer(rows["text"]),
        rows["doc_id"].to_numpy(),
        rows["start"].to_numpy(),
    )


def _to_document_spans(
    block: PassageBlock, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Convert byte ranges in a block to document ids and document-relative starts and ends."""
    passage_idx = np.searchsorted(block.texts.bounds, starts, "right") - 1
    shift = block.offsets[passage_idx] - block.texts.bounds[passage_idx]
    return [
        block.doc_ids[passage_idx],
        (starts + shift).astype("i4"),
        (ends + shift).astype("i4"),
    ]


def _generate_segments(
    block: PassageBlock, window_config: WindowConfig, anchor: int
) -> Iterator[np.ndarray]:
    """Yield all windows of the passages, grouped into segments by anchor occurrence."""
    words = split_words(block.texts) if window_config.of_words else None
    units, bounds = (hash_words(words), words.bounds) if words else block.texts
    overlap = window_config.length - 1
    breakpoints = np.concatenate([bounds, bounds - overlap])
    for offset in range(0, len(units) - overlap, _WINDOWS_PER_STEP):
        hashes = window_hashes(
            units[offset : offset + _WINDOWS_PER_STEP + overlap], anchor
        )
        indexed_hashes = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_idx = sliding_reduce(
            indexed_hashes, window_config.length - anchor + 1, np.minimum
        ).astype(np.uint32)
        chunk_breakpoints = breakpoints[
            (breakpoints > offset) & (breakpoints < offset + len(anchor_idx))
        ]
        split_points = np.union1d(find_runs(anchor_idx)[0] + offset, chunk_breakpoints)
        unit_ends = np.append(split_points[1:], offset + len(anchor_idx)) + overlap
        in_bounds = unit_ends <= bounds[np.searchsorted(bounds, split_points, "right")]
        unit_starts = split_points[in_bounds]
        unit_ends = unit_ends[in_bounds]
        byte_ranges = (
            (words.starts[unit_starts], words.ends[unit_ends - 1])
            if words
            else (unit_starts, unit_ends)
        )
        doc_ids, starts, ends = _to_document_spans(block, *byte_ranges)
        anchors = hashes[anchor_idx[unit_starts - offset]]
        yield build_records(
            _SEGMENT_DTYPE,
            anchor=anchors,
            doc_id=doc_ids,
            start=starts,
            size=ends - starts,
        )


def _pack_anchor_segments(
    batches: Iterator[pa.RecordBatch],
    window_config: WindowConfig,
    anchor: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    blocks = (
        PassageBlock(
            to_text_buffer(batch["text"]),
            batch["doc_id"].to_numpy(),
            np.zeros(len(batch), int),
        )
        for batch in split_batches(batches)
    )
    chunks = (
        chunk
        for block in blocks
        for chunk in _generate_segments(block, window_config, anchor)
    )
    for segments in coalesce_arrays(chunks, RECORDS_PER_STEP):
        keys = segments["anchor"].copy()
        hot_indices = mark_hot_keys(segments, "anchor", _LOCAL_HOT_KEY_THRESHOLD)
        keys[hot_indices] = mix64(segments["doc_id"][hot_indices].view(np.uint64))
        yield pack_records(segments, keys % n_buckets)


def _pack_distinct_windows(
    passages: pa.Table, window_config: WindowConfig, n_buckets: int
) -> pa.Table:
    """Pack the first occurrence of each distinct window in a block."""
    all_windows = np.concatenate(
        list(
            _generate_segments(
                _to_passage_block(passages), window_config, window_config.length
            )
        )
    )
    distinct_windows = all_windows.take(
        np.unique(all_windows["anchor"], return_index=True)[1]
    )
    return pa.table(
        pack_records(distinct_windows, distinct_windows["anchor"] % n_buckets)
    )


def _route_by_anchor(packs: pa.Table) -> pa.Table:
    segments = unpack_records(packs, _SEGMENT_DTYPE)
    _, inverse, counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    is_hot = counts > _MEETING_SIZE
    is_hot[inverse[segments["crowded"]]] = True
    hot_segments = segments[is_hot[inverse]]
    cold_segments = segments[((counts > 1) & ~is_hot)[inverse]]
    return pa.concat_tables(
        [
            _route_to_hosts(cold_segments),
            _build_route_table(hot_segments, hot_segments, crowded=True),
        ]
    )


def _route_by_window(packs: pa.Table) -> pa.Table:
    windows = unpack_records(packs, _SEGMENT_DTYPE)
    _, inverse, counts = np.unique(
        windows["anchor"], return_inverse=True, return_counts=True
    )
    return _route_to_hosts(windows[counts[inverse] > 1])


def _route_to_hosts(segments: np.ndarray) -> pa.Table:
    """Route an anchor's segments to its first occurrence, with a new host every `_MEETING_SIZE`."""
    order = np.lexsort([segments[name] for name in ("start", "doc_id", "anchor")])
    run_starts, run_sizes = find_runs(segments["anchor"][order])
    rank = np.arange(len(order)) - np.repeat(run_starts, run_sizes)
    duplicates = np.flatnonzero(rank)
    hosts = duplicates - 1 - (rank[duplicates] - 1) % _MEETING_SIZE
    distinct_hosts = hosts[find_runs(hosts)[0]]
    segment_idx = order[np.append(duplicates, distinct_hosts)]
    host_idx = order[np.append(hosts, distinct_hosts)]
    return _build_route_table(
        segments.take(segment_idx), segments.take(host_idx), crowded=False
    )


def _build_route_table(
    segments: np.ndarray, hosts: np.ndarray, crowded: bool
) -> pa.Table:
    return pa.table(
        {
            "doc_id": segments["doc_id"].copy(),
            "start": segments["start"].copy(),
            "end": segments["start"] + segments["size"],
            "host": hosts["doc_id"].copy(),
            "region": hosts["start"] // _REGION_BYTES,
            "crowded": np.full(len(hosts), crowded),
        }
    )
