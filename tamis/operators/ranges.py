"""Range joins of unsigned 32-bit integers, such as IPv4 addresses, to possibly overlapping ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from tamis.operators.joins import skew_aware_join
from tamis.workspace import measure

NUMBER_BITS = 32
# Segments are split at every multiple of 2**24, which bounds the size of each window partition.
_SECTOR_BITS = 24
# A number is only compared with the segments in its own bucket of 2**12 values.
_BUCKET_BITS = 12
# Ranges are indexed in a hierarchical grid whose cell width grows by this many bits per level.
_LEVEL_BITS = 4


def join_narrowest_range(
    df: DataFrame,
    number_col: str,
    ranges: DataFrame,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Add the `value_col` of the narrowest range that contains each row's number, or null.

    `ranges` has inclusive `low` and `high` bounds. Ties in width are broken by the lowest
    `tie_break_col`. Overlaps are resolved within `ranges` first, so `df` needs only one join,
    with at most one match per row, and no aggregation.
    """
    first_bucket, last_bucket = (
        shiftright(bound, _BUCKET_BITS) for bound in ("_low", "_high")
    )
    segments = _build_disjoint_segments(ranges, tie_break_col, value_col).withColumn(
        "_bucket", explode(sequence(first_bucket, last_bucket))
    )
    bucketed_df = df.withColumn("_bucket", shiftright(number_col, _BUCKET_BITS))
    in_segment = col(number_col).between(col("_low"), col("_high"))
    return skew_aware_join(bucketed_df, segments, "_bucket", "left", in_segment).drop(
        "_bucket", "_low", "_high"
    )


def _build_disjoint_segments(
    ranges: DataFrame, tie_break_col: str, value_col: str
) -> DataFrame:
    """Flatten ranges into disjoint `_low, _high` segments, each with its narrowest range's value.

    The best match can only change at the start of a range or just after its end, so only those
    breakpoints are looked up, each in one cell per grid level.
    """
    range_index = measure(_index_ranges_by_cell(ranges, tie_break_col, value_col))
    sector_starts = ranges.sparkSession.range(0, 2**NUMBER_BITS, 2**_SECTOR_BITS, 1)
    bounds = range_index.rows.select(
        explode(array("low", col("high") + 1)).alias("_low")
    )
    breakpoints = bounds.union(sector_starts).distinct()

    levels = lit(list(range(_LEVEL_BITS, NUMBER_BITS + 1, _LEVEL_BITS)))
    probes = breakpoints.withColumn("level", explode(levels)).withColumn(
        "cell", expr("_low >> level")
    )
    in_range = col("_low").between(col("low"), col("high"))
    matches = skew_aware_join(probes, range_index, ["level", "cell"], "left", in_range)
    best_matches = matches.groupBy("_low").agg(F.min("claim").alias("claim"))

    sector = shiftright("_low", _SECTOR_BITS)
    next_breakpoint = lead("_low").over(Window.partitionBy(sector).orderBy("_low"))
    high = coalesce(next_breakpoint, shiftleft(sector + 1, _SECTOR_BITS)) - 1
    return best_matches.select(
        "_low", high.alias("_high"), f"claim.{value_col}"
    ).dropna(subset=[value_col])


def _index_ranges_by_cell(
    ranges: DataFrame, tie_break_col: str, value_col: str
) -> DataFrame:
    """Deduplicate ranges, keeping the minimum `claim`, and emit a row per overlapped `level, cell`.

    `claim` is a struct of width, tie-breaker and value. Each range is indexed at the finest level
    whose cells are at least as wide as the range, so it overlaps at most two cells.
    """
    width = col("high").cast("decimal(20)") - col("low").cast("decimal(20)")
    width_bits = length(F.bin(col("high") - col("low")))
    return (
        ranges.dropna(subset=["low", "high"])
        .select(
            greatest("low", lit(0)).alias("low"),
            least("high", lit(2**NUMBER_BITS - 1)).alias("high"),
            struct(width, tie_break_col, value_col).alias("claim"),
        )
        .filter("low <= high")
        .groupBy("low", "high")
        .agg(F.min("claim").alias("claim"))
        .withColumn("level", (ceil(width_bits / _LEVEL_BITS) * _LEVEL_BITS).cast("int"))
        .withColumn("cell", explode(expr("sequence(low >> level, high >> level)")))
    )
