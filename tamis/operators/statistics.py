"""Correlations, linear regression and distributions. Null, NaN and infinite values are ignored."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tamis.functions.numbers import finite_or_null, is_finite
from tamis.operators.joins import skew_aware_join, with_totals
from tamis.sources.tables import create_literal_df
from tamis.workspace import materialize, materialize_with_metrics, measure

DENSITY_SCHEMA = "point_no int, x double, density double, bandwidth double"


def _is_non_constant(column: str) -> Column:
    """Check min < max, since a constant column's variance, merged across tasks, can be nonzero."""
    return F.min(column) < F.max(column)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` and `n` for each ordered column pair, using pairwise complete rows.

    All pairs share one scan. Each is computed once and mirrored, so the result is symmetric.
    """
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    pair_structs = [
        struct(lit(index).alias("_pair"), col(a).alias("_a"), col(b).alias("_b"))
        for index, (a, b) in enumerate(pairs)
    ]
    r = try_divide(covar_pop("_a", "_b"), stddev_pop("_a") * stddev_pop("_b"))
    correlations_df = (
        df.select(*(finite_or_null(name).alias(name) for name in columns))
        .select(inline(array(*pair_structs)))
        .dropna()
        .groupBy("_pair")
        .agg(
            count("*").alias("n"),
            when(_is_non_constant("_a") & _is_non_constant("_b"), r).alias("r"),
        )
    )
    all_pairs_df = create_literal_df(
        df.sparkSession,
        sorted(
            {
                (index, *ordered_pair)
                for index, pair in enumerate(pairs)
                for ordered_pair in (pair, pair[::-1])
            }
        ),
        "_pair int, column_a string, column_b string",
    )
    is_perfectly_correlated = (col("column_a") == col("column_b")) | (F.abs("r") > 1)
    return all_pairs_df.join(correlations_df, "_pair", "left").select(
        "column_a",
        "column_b",
        coalesce("n", lit(0)).alias("n"),
        when(is_perfectly_correlated, signum("r")).otherwise(col("r")).alias("r"),
    )


def fit_linear_regression(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `n` and the least-squares `slope` and `intercept` (null for constant `x`) by group."""
    grouped = df.filter(is_finite(x) & is_finite(y)).groupBy(*keys)
    return grouped.agg(
        count("*").alias("n"),
        when(_is_non_constant(x), regr_slope(y, x)).alias("slope"),
        when(_is_non_constant(x), regr_intercept(y, x)).alias("intercept"),
    )


def with_linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a regression on all rows and add its `slope`, `intercept` and `fitted` values."""
    points_df = materialize(df)
    with_coefficients_df = with_totals(
        points_df, fit_linear_regression(points_df, x, y).drop("n")
    )
    return with_coefficients_df.withColumn(
        "fitted", col("intercept") + col("slope") * col(x)
    )


def _value_counts(df: DataFrame, value: Column) -> tuple[DataFrame, dict]:
    """Materialize value counts and summary metrics in one scan, so later passes skip the input."""
    counts_df = (
        df.select(finite_or_null(value).alias("value"))
        .dropna()
        .groupBy("value")
        .count()
    )
    return materialize_with_metrics(
        counts_df,
        n=F.sum("count"),
        low=F.min("value"),
        high=F.max("value"),
        total=F.sum(col("value") * col("count")),
    )


def histogram(
    df: DataFrame, value: Column, num_bins: int = 20, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and densities in equal-width bins over each group's range, numbered from 1.

    Empty bins are included, and the last bin includes its upper edge. A group with one distinct
    value uses a range of 0.5 on either side. Null keys form their own group, and a group with no
    values produces no rows.
    """
    values_df = df.select(
        struct(lit(0), *keys).alias("_group"), finite_or_null(value).alias("value")
    )
    counts_df = materialize(values_df.dropna().groupBy("_group", "value").count())
    padding = when(_is_non_constant("value"), 0.0).otherwise(0.5)
    group_ranges = measure(
        counts_df.groupBy("_group").agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
            _is_non_constant("value").alias("varies"),
            F.sum("count").alias("total"),
        )
    )
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    bin_width = (high - low) / num_bins
    bin_index = when(col("varies"), floor((col("value") - low) / bin_width)).otherwise(
        num_bins // 2
    )
    assigned_bin = least(bin_index + 1, lit(num_bins)).alias("bin")
    grouped_by_bin = skew_aware_join(counts_df, group_ranges, "_group", "left").groupBy(
        "_group", assigned_bin
    )
    all_bins_df = group_ranges.rows.withColumn(
        "bin", explode(sequence(lit(1), lit(num_bins)))
    )
    return all_bins_df.join(
        grouped_by_bin.agg(F.sum("count").alias("n")), ["_group", "bin"], "left"
    ).select(
        *(col("_group")[key].alias(key) for key in keys),
        "bin",
        (low + (bin_number - 1) * bin_width).alias("bin_low"),
        when(bin_number < num_bins, low + bin_number * bin_width)
        .otherwise(high)
        .alias("bin_high"),
        zeroifnull("n").alias("n"),
        (zeroifnull("n") / (bin_width * col("total"))).alias("density"),
    )


def kernel_density(
    df: DataFrame, value: Column, num_points: int = 100, bandwidth: float | None = None
) -> DataFrame:
    """Compute a Gaussian KDE on a grid that extends three bandwidths beyond the data range.

    The bandwidth defaults to Scott's rule. Fewer than two distinct values produce no rows.
    """
    counts_df, metrics = _value_counts(df, value)
    if metrics["low"] == metrics["high"]:
        return create_literal_df(df.sparkSession, [], DENSITY_SCHEMA)
    n = metrics["n"]
    if bandwidth is None:
        deviation = col("value") - metrics["total"] / n
        sum_of_squares = counts_df.agg(
            F.sum(col("count") * deviation * deviation)
        ).first()[0]
        bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n ** (-1 / 5)
    low = metrics["low"] - 3 * bandwidth
    high = metrics["high"] + 3 * bandwidth
    x = low + (col("point_no") - 1) * ((high - low) / (num_points - 1))
    z = (x - col("value")) / bandwidth
    weights_df = (
        counts_df.withColumn("point_no", explode(sequence(lit(1), lit(num_points))))
        .groupBy("point_no")
        .agg(F.sum(col("count") * exp(-z * z / 2)).alias("_weight"))
    )
    return weights_df.select(
        "point_no",
        x.alias("x"),
        (col("_weight") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
        lit(float(bandwidth)).alias("bandwidth"),
    )
