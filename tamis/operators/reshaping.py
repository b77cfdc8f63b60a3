"""Subtotals, group percentages, and reshaping between long and wide formats."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    grouping,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tamis.functions.numbers import rate
from tamis.operators.joins import skew_aware_join, map_codes_to_labels
from tamis.operators.ranking import with_global_row_number
from tamis.workspace import SizedDataFrame, as_table, materialize

FLAGS_PER_GROUP = 500


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(union, dfs)


def union_with_source_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, prepending a column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: Column,
    aliases: Mapping[object, str],
) -> DataFrame:
    """Pivot in a single aggregation, summing `value` for each `pivot_col` value in `aliases`.

    Every key produces a row; cells with no values are null.
    """
    sum_exprs = [
        F.sum(when(col(pivot_col) == pivot_value, value)).alias(aliases[pivot_value])
        for pivot_value in aliases
    ]
    return df.groupBy(*keys).agg(*sum_exprs)


def with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    detail_col: str,
    measures: Sequence[str],
    label: Column,
) -> DataFrame:
    """Sum by key and `detail_col`, adding an `is_subtotal` row per key with `label` as detail."""
    sums_df = df.groupingSets([[*keys, detail_col], list(keys)], *keys, detail_col).agg(
        (grouping(detail_col) == 1).alias("is_subtotal"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return sums_df.withColumn(
        detail_col, when(col("is_subtotal"), label).otherwise(col(detail_col))
    )


def roll_up_members(
    df: DataFrame,
    key: str,
    group_lookup: DataFrame | SizedDataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Map members to groups using a `member, group` lookup table, then sum the measures."""
    mapped_df = map_codes_to_labels(df, [key], group_lookup, unlisted="keep")
    return mapped_df.groupBy(key).agg(*(F.sum(name).alias(name) for name in measures))


def with_group_percentage(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add each row's percentage of its group total, or null if any key is null.

    Totals are aggregated and joined back, since a window would process a whole group in one task.
    """
    materialized_df = materialize(df)
    totals_df = materialized_df.groupBy(*keys).agg(F.sum(column).alias("_total"))
    percentages_df = skew_aware_join(
        materialized_df, totals_df, keys, "left"
    ).withColumn(output_col, rate(column, "_total", 100))
    return percentages_df.drop("_total")


def count_array_elements(
    df: DataFrame, keep_cols: Sequence[str], array_col: Column, output_col: str
) -> DataFrame:
    """Explode each array into its distinct elements and their counts `n`, without a shuffle.

    The sorted array is run-length encoded: each count is the difference between the end indices
    of consecutive runs.
    """
    sorted_items = col("_items")
    run_ends = col("_ends")

    def index_if_run_end(item: Column, index: Column) -> Column:
        return when(~item.eqNullSafe(get(sorted_items, index + 1)), index)

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            get(sorted_items, end_index).alias(output_col),
            run_length.cast("bigint").alias("n"),
        )

    return (
        df.select(*keep_cols, sort_array(array_col).alias("_items"))
        .withColumn("_ends", array_compact(transform(sorted_items, index_if_run_end)))
        .select(*keep_cols, inline(transform(run_ends, encode_run)))
    )


def iter_flag_column_groups(
    df: DataFrame, array_col: Column, prefix: str, group_size: int = FLAGS_PER_GROUP
) -> Iterator[list[Column]]:
    """Yield groups of boolean columns, one column per distinct array element, in code point order.

    Only one group is collected to the driver at a time, so the vocabulary can be any size.
    """
    elements_df = df.select(explode(array_col).alias("element")).dropna().distinct()
    vocabulary_df = as_table(with_global_row_number(elements_df, ["element"], start=0))
    for offset in range(0, vocabulary_df.count(), group_size):
        group_df = vocabulary_df.filter(
            col("position").between(offset, offset + group_size - 1)
        )
        yield [
            array_contains(array_col, element).alias(f"{prefix}{element}")
            for element, _ in sorted(group_df.collect())
        ]


def multi_hot_encode(df: DataFrame, array_col: Column, prefix: str) -> DataFrame:
    """Add all `iter_flag_column_groups` columns. Above a few thousand, store groups separately."""
    with_elements_df = df.withColumn("_elements", array_col)
    flag_groups = iter_flag_column_groups(with_elements_df, col("_elements"), prefix)
    return with_elements_df.select(
        *df.columns, *(flag for group in flag_groups for flag in group)
    )
