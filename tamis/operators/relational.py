"""Set operations on keys, and SQL-style updates expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_distinct, lit, when

from tamis.functions.logic import any_of
from tamis.operators.joins import skew_aware_join
from tamis.workspace import measure


def keys_with_only_matches(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Return keys where `condition` is true at least once and never false. Nulls are ignored."""
    match_flags_df = df.groupBy(key).agg(bool_and(condition).alias("_always"))
    return match_flags_df.filter("_always").select(key)


def relational_divide(
    df: DataFrame, divisor_df: DataFrame, key: str, item_col: str
) -> DataFrame:
    """Return keys associated with every item in the divisor, with the item count as `n_items`.

    An empty divisor produces no rows.
    """
    required_items = measure(divisor_df.select(item_col).dropna().distinct())
    matched_df = skew_aware_join(
        df.select(key, item_col), required_items, item_col, "left_semi"
    )
    counts_df = matched_df.groupBy(key).agg(count_distinct(item_col).alias("n_items"))
    return counts_df.filter(col("n_items") == required_items.n_rows)


def keys_with_all_values(
    df: DataFrame, key: str, column: str, values: Sequence
) -> DataFrame:
    """Return keys that occur with every value in a short list, as a single-pass intersection."""
    matched_df = df.filter(col(column).isin(*values))
    counts_df = matched_df.groupBy(key).agg(count_distinct(column).alias("_found"))
    return counts_df.filter(col("_found") == len(set(values))).select(key)


def find_changed_values(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct `old_*` and `new_*` values that differ for the same key.

    Keys present on only one side are excluded, and a comparison with null is not a change.
    """

    def select_distinct_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            key, *(col(name).alias(f"{prefix}_{name}") for name in columns)
        ).distinct()

    has_changed = any_of(col(f"old_{name}") != col(f"new_{name}") for name in columns)
    return skew_aware_join(
        select_distinct_prefixed(old_df, "old"),
        select_distinct_prefixed(new_df, "new"),
        key,
        where=has_changed,
    )


def with_membership_flag(
    df: DataFrame, members_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `members_df`."""
    member_keys_df = members_df.select(key, lit(True).alias(output_col)).distinct()
    return skew_aware_join(df, member_keys_df, key, "left").fillna(False, [output_col])


def update_where(
    df: DataFrame, keys_df: DataFrame, key: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return `df` with the equivalent of `UPDATE ... SET assignments WHERE key IN (keys_df)`."""
    updated_cols = {
        name: when(col("_chosen"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return (
        with_membership_flag(df, keys_df, key, "_chosen")
        .withColumns(updated_cols)
        .drop("_chosen")
    )
