"""Detect exact and approximate benchmark passages in training documents using spaced seeds.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002). Documents and benchmark items are joined on their seeds, and the context of
each hit is compared word by word. The masks are validated to be lossless: wherever the allowed
substitutions fall in a window, some mask avoids all of them (Burkhardt and Kärkkäinen, 2003).
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
)

from tamis.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids
from tamis.llm.corpus import exclude_doc_ids
from tamis.llm.texts import split_batches, to_text_buffer, hash_words, split_words
from tamis.operators.joins import skew_aware_join
from tamis.workspace import SizedDataFrame, measure, repartition_small_input

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Padding for positions outside a text. Items and documents use different values so it never matches.
_BEYOND_ITEM, _BEYOND_DOCUMENT = 0, 1
# A Bloom filter of benchmark seeds (at most 32 MiB) drops most corpus seeds before the join.
# A saturated filter drops fewer seeds but does not change the result.
_BLOOM_FILTER_BITS = range(22, 29)
_BLOOM_FILTER_SHIFTS = 0, 18, 36
_SEEDS_SCHEMA = "id long, seed long, position long, n_words long, around array<long>"


class OverlapConfig(NamedTuple):
    """Contamination criteria: `window` consecutive words with at most `substitutions` mismatches.

    An item with fewer words than the required number of matches must match in full. Items shorter
    than `min_words` are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "111010011")
    min_words: int = 7

    def require_lossless(self) -> None:
        if not all(
            set(mask) <= set("01") and mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, with ones at both ends."
            )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("No mask fits the shortest items.")
        placements = [
            {shift + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks would miss a window that differs at {mismatches}."
                )

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping (`doc_id`, `item_id`) pair.

    `matched` is the highest number of matching words in one window. `first_word` is the zero-based
    position in the document of the first seed with a qualifying window. Words are compared by
    64-bit hash, ignoring ASCII case and punctuation.

    Null texts never match, and long texts are not truncated. Rows with the same id are aggregated
    together, as are rows with a null id. Other columns are ignored.
    """
    overlap.require_lossless()
    items = benchmark.select(col("item_id").cast("long"), "text").toDF("id", "text")
    items = items.mapInArrow(
        lambda batches: _generate_seeds(batches, overlap, _BEYOND_ITEM), _SEEDS_SCHEMA
    )
    items = measure(
        items.drop("position").toDF("item_id", "seed", "item_words", "expected")
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )
    texts = documents.select(col("doc_id").cast("long"), "text").toDF("id", "text")
    hits = repartition_small_input(texts).mapInArrow(
        lambda b: _generate_seeds(b, overlap, _BEYOND_DOCUMENT, bloom_filter),
        _SEEDS_SCHEMA,
    )

    word_matches = [
        (col("around")[i] == col("expected")[i]).cast("int")
        for i in range(overlap.lead + overlap.window)
    ]
    window_scores = [
        sum(word_matches[i : i + overlap.window]) for i in range(overlap.lead + 1)
    ]
    min_matches = least(lit(overlap.window - overlap.substitutions), "item_words")
    return (
        skew_aware_join(hits, items, "seed", spread_by=["id", "position"])
        .withColumn("matched", array_max(array(window_scores)))
        .filter(col("matched") >= min_matches)
        .groupBy(col("id").alias("doc_id"), "item_id")
        .agg(F.max("matched").alias("matched"), F.min("position").alias("first_word"))
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each distinct `doc_id` with a `contaminated` flag and its matching item count, `n_items`.

    An empty benchmark flags no documents, and an empty corpus produces an empty result.
    """
    matches = find_benchmark_overlaps(documents, benchmark, overlap).select(
        "doc_id", lit(1).alias("n")
    )
    all_docs = documents.select(col("doc_id").cast("long"), lit(0))
    grouped = matches.union(all_docs).groupBy("doc_id")
    return grouped.agg(
        (F.sum("n") > 0).alias("contaminated"), F.sum("n").alias("n_items")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap a benchmark item, keeping all columns and null-`doc_id` rows."""
    return exclude_doc_ids(
        documents, find_benchmark_overlaps(documents, benchmark, overlap)
    )


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


def _build_bloom_filter(items: SizedDataFrame) -> np.ndarray:
    target_log2_bits = (256 * items.n_rows).bit_length()
    n_bits = 1 << min(
        max(target_log2_bits, _BLOOM_FILTER_BITS[0]), _BLOOM_FILTER_BITS[-1]
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    bits = items.rows.select(explode(array(probes)).alias("bit"))
    nonzero_words = bits.groupBy(shiftright("bit", 6).alias("at"))
    nonzero_words = nonzero_words.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["at"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    candidates = np.arange(len(seeds))
    for shift in _BLOOM_FILTER_SHIFTS:
        bit = seeds.view(np.int64) >> shift & 8 * len(bloom_filter) - 1
        hits = np.flatnonzero(
            bloom_filter[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1 == 1
        )
        candidates, seeds = candidates[hits], seeds[hits]
    return candidates


def _generate_seeds(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapConfig,
    pad_value: int,
    bloom_filter: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield a seed per mask and word position, with the surrounding word hashes in `around`."""
    pad_width = overlap.window
    context_offsets = np.arange(-overlap.lead, overlap.window)
    for batch in split_batches(batches):
        words = split_words(to_text_buffer(batch["text"], _NORMALIZATION_TABLE))
        starts = words.bounds + pad_width * np.arange(1, len(batch) + 2)
        sizes = np.diff(words.bounds)
        padded = np.full(starts[-1], pad_value, np.uint64)
        padded[
            np.arange(len(words.starts))
            + pad_width * (offsets_to_segment_ids(words.bounds) + 1)
        ] = hash_words(words)
        for mask in overlap.masks:
            seeds = np.zeros(len(padded) - pad_width, np.uint64)
            for pos in _set_bit_positions(mask):
                seeds += padded[pos : pos + len(seeds)] * pow(
                    GOLDEN_RATIO_64, pos + 1, 1 << 64
                )
            seeds = mix64(seeds)
            pos = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter.value)
            )
            pos = pos[
                (padded[pos] != pad_value) & (padded[pos + len(mask) - 1] != pad_value)
            ]
            if len(pos):
                row_indices = np.searchsorted(starts, pos, "right") - 1
                context = padded[pos[:, None] + context_offsets].view(np.int64).ravel()
                list_offsets = np.arange(len(pos) + 1) * len(context_offsets)
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "seed": seeds[pos].view(np.int64),
                        "position": pos - starts[row_indices],
                        "n_words": sizes[row_indices],
                        "around": pa.ListArray.from_arrays(list_offsets, context),
                    }
                )
