"""Resampling of sources to target weights, with a cap on how often each source is repeated.

Targets are computed by capped water-filling: a source whose share would exceed the epoch limit is
capped, and the excess is redistributed among the others by weight until none exceeds it. Each
document is then emitted once per full epoch. For the final partial epoch, a source's documents are
put in a seeded random order, and those whose midpoint falls within the remaining word budget are
emitted once more.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    inline,
    least,
    lit,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from tamis.functions.hashing import deterministic_uniform
from tamis.llm.texts import count_words
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranking import with_global_row_number
from tamis.workspace import (
    as_table,
    materialize_with_metrics,
    measure,
    repartition_small_input,
)

SourceWeights = Mapping[str | None, float] | Sequence[float]


class MixResult(NamedTuple):
    """The per-source plan, per-document repeat counts and resampled rows of a mix.

    `sources` has one row per `source` with its `source_size`, `weight` and `target`; sizes and
    targets are in words. `shares` has those columns plus `doc_id`, `size` and `repeats` for each
    input row. `documents` has the input rows with all their columns, each emitted `repeats` times.
    """

    sources: DataFrame
    shares: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> MixResult:
    """Sample `volume` times the total word count, allocated across sources by weight.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence that is cycled over the sources in code point order. Each source is capped at
    `max_epochs` times its word count; if all are capped, the mix is smaller than requested. A
    source's sampled word count is within half a document of its target.

    A null source is treated as a regular source and sorts last. Null text has zero words, and a
    source with no words contributes nothing. Long texts are never truncated. Rows with the same
    `doc_id` and text, including nulls, are kept or dropped together. Empty input gives an empty
    result.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and no weight, volume or epochs may be negative."
        )
    # Build a null-safe join key that sorts null sources last.
    join_key = coalesce(concat(lit("0"), col("source")), lit("1")).alias("key")
    draw = deterministic_uniform(xxhash64("doc_id", "text"), seed).alias("draw")
    texts = repartition_small_input(documents.select("doc_id", "source", "text"))
    doc_sizes = as_table(
        texts.select("doc_id", join_key, draw, count_words("text").alias("size"))
    )

    sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n")
        ),
        words=F.sum("source_size"),
        most_documents=F.max("n"),
    )
    source = when(col("key") != "1", substr("key", lit(2)))
    sources = _with_weights(sources.drop("n").withColumn("source", source), weights)
    sources = _with_targets(sources, volume * (metrics["words"] or 0), max_epochs)
    plan = measure(
        _with_cutoffs(
            sources, doc_sizes, math.isqrt(metrics["most_documents"] or 0) + 1
        )
    )

    repeats = col("epochs") + (col("draw") < col("cutoff")).cast("int")
    source_columns = ["source", "source_size", "weight", "target"]
    keyed_rows = documents.select(join_key, draw, struct("*").alias("row"))
    return MixResult(
        plan.rows.select(source_columns),
        skew_aware_join(doc_sizes, plan, "key", "left").select(
            "doc_id", "size", repeats.alias("repeats"), *source_columns
        ),
        skew_aware_join(keyed_rows, plan, "key", "left").select(
            inline(array_repeat("row", repeats))
        ),
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = (col("position") % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return (
        with_global_row_number(sources, ["key"], start=0)
        .withColumn("weight", weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` by raising the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_cutoffs(sources: DataFrame, doc_sizes: DataFrame, n_bins: int) -> DataFrame:
    """Add the number of full `epochs` and the `cutoff` draw below which a document repeats again.

    To avoid sorting a whole source in one task, sizes are aggregated into bins by draw, and only
    the bin in which the word budget runs out is examined in detail.
    """

    def compute_remaining_budget(df: DataFrame, order_by: str) -> DataFrame:
        totals = df.groupBy("key", "left", order_by).agg(F.sum("size").alias("size"))
        preceding_words = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_by)
        ) - col("size")
        return totals.withColumn("left", col("left") - preceding_words)

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    sources = sources.withColumn("epochs", epochs)
    remaining = (col("target") - col("epochs") * col("source_size")).alias("left")
    binned = doc_sizes.withColumn("bin", floor(col("draw") * n_bins))
    bins = compute_remaining_budget(
        skew_aware_join(binned, sources.select("key", remaining), "key", "left"), "bin"
    )
    cutoff_bins = bins.filter("0 < left AND left <= size").drop("size")
    candidates = compute_remaining_budget(
        skew_aware_join(binned, cutoff_bins, ["key", "bin"]), "draw"
    )
    first_excluded = F.min(when(col("left") <= col("size") / 2, col("draw")))
    cutoffs = candidates.groupBy("key").agg(
        coalesce(first_excluded, _next_draw_after_max("draw")).alias("cutoff")
    )
    return sources.join(cutoffs, "key", "left").fillna({"cutoff": 0.0})


def _next_draw_after_max(draw_column: str) -> Column:
    """Return the smallest possible draw greater than the column's maximum."""
    return F.max(draw_column) + 2.0**-53
