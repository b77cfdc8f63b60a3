"""Skew-aware joins that broadcast only inputs of known size and spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    grouping_id,
    lit,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DatetimeType, NumericType, StringType

from tamis.functions.logic import all_of
from tamis.workspace import SizedDataFrame, materialize_with_metrics, measure

# Broadcast threshold for a measured join side, in uncompressed bytes.
BROADCAST_BYTES_CONFIG_KEY = "spark.tamis.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_HASHABLE_TYPES = (DatetimeType, NumericType, StringType)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | SizedDataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join with an optional extra condition, keeping the left side's key columns.

    The right side is materialized and measured. If it fits in `spark.tamis.broadcastBytes`, it
    is broadcast and the left side is not shuffled. Otherwise, hot keys are salted. Spark's
    built-in skew handling is not enough here: it skips joins whose other side is an aggregate
    on the same key, and it does not detect keys that cause row fan-out.

    A hot key's left rows are salted by their source partition and the `spread_by` columns. Set
    `spread_by` if one partition may hold all rows of a key. Detecting hot keys takes an extra
    scan of the left key columns, so materialize the left side if its keys are costly to compute.

    `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    keys, right = _keys(on, how), measure(right)
    if should_broadcast(right):
        return _join(left, broadcast(right.rows), keys, how, where)
    return salted_join(left, right.rows, keys, how, where, spread_by)


def should_broadcast(side: SizedDataFrame) -> bool:
    """Return whether `skew_aware_join` would broadcast this side and not shuffle the other."""
    threshold = side.rows.sparkSession.conf.get(
        BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return side.n_bytes <= int(threshold)


def _keys(on: str | Sequence[str], how: str) -> list[str]:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be balanced by copying right rows.")
    return [on] if isinstance(on, str) else list(on)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    condition = all_of(conditions + ([] if where is None else [where]))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like `skew_aware_join`, for a right side known to be large. Both sides are read twice."""
    keys = _keys(on, how)
    left_hot_keys = _find_hot_keys(left, keys)
    right_hot_keys = _find_hot_keys(right, keys) if how == "inner" else None
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt_hot_keys(
            left, right, left_hot_keys, keys, salt_cols[-1], spread_by
        )
    if right_hot_keys is not None:
        salt_cols.append("_other_salt")
        hashable_cols = [
            f"`{f.name}`"
            for f in right.schema
            if isinstance(f.dataType, _HASHABLE_TYPES)
        ]
        right, left = _salt_hot_keys(
            right, left, right_hot_keys, keys, salt_cols[-1], hashable_cols
        )
    return _join(left, right.hint("merge"), keys + salt_cols, how, where).drop(
        *salt_cols
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys (`_hot`) and their salt counts (`_salts`), or None if there are none.

    A key is hot if it has more than a quarter of the average rows per task, so there are at most
    four per shuffle partition. Only that many of the most frequent keys need to be considered,
    which also bounds the size of their broadcast.
    """
    max_hot_keys = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_key = col("_is_key")
    row_count = col("_rows")
    counts = df.groupingSets([keys, []], *keys).agg(
        (grouping_id() == 0).alias("_is_key"), count("*").alias("_rows")
    )
    top_keys, metrics = materialize_with_metrics(
        counts.orderBy(row_count.desc()).limit(max_hot_keys + 1),
        total=F.max(row_count),
        largest=F.max(when(is_key, row_count)),
    )
    threshold = (metrics["total"] or 0) // max_hot_keys + 1
    if (metrics["largest"] or 0) <= threshold:
        return None
    hot_keys = top_keys.filter(is_key & (row_count > threshold))
    return hot_keys.select(
        struct(*keys).alias("_hot"), ceil(row_count / threshold).alias("_salts")
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    salt_col: str,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Spread the skewed side's hot-key rows across salts and replicate the other side's per salt."""
    # Null keys never match, but an outer join still sends all of their rows to one task.
    is_hot = all_of(col(key).eqNullSafe(col("_hot")[key]) for key in keys)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(broadcast(hot_keys), is_hot, "left")
        return joined.withColumn(salt_col, salt).drop(*hot_keys.columns)

    n_salts = coalesce("_salts", lit(1))
    # The partition ID separates identical rows and, unlike a random salt, is stable across retries.
    salt_hash = spark_partition_id() + F.hash(lit(0), *spread_by).cast("long")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(skewed_df, pmod(salt_hash, n_salts)), add_salt(
        replicated_df, all_salts
    )


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Run `skew_aware_join` on all column names common to both sides."""
    common_cols = [name for name in left.columns if name in right.columns]
    if not common_cols:
        raise ValueError("The two sides share no column.")
    return skew_aware_join(left, right, common_cols, how)


def skewed_left_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join parents to children when a single parent may have most of the children.

    An outer join cannot split its nullable side, so childless parents are unioned in separately.
    """
    sized_parents = measure(parents)
    childless = sized_parents.rows.join(children.select(on).distinct(), on, "left_anti")
    joined = skew_aware_join(children, sized_parents, on).unionByName(
        childless, allowMissingColumns=True
    )
    return joined.select(*parents.columns, *children.drop(on).columns)


def null_aware_anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Anti join with SQL `NOT IN` semantics: any null on the right excludes every row.

    Spark's own implementation always broadcasts the entire right side, regardless of size.
    """
    keys = measure(right.select(on).distinct())
    if keys.n_rows == 0:
        return left
    if not keys.rows.filter(col(on).isNull()).isEmpty():
        return left.filter(lit(False))
    return skew_aware_join(left.filter(col(on).isNotNull()), keys, on, "left_anti")


def map_codes_to_labels(
    df: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame | SizedDataFrame,
    unlisted: str = "null",
) -> DataFrame:
    """Replace codes with labels from a two-column lookup table that has one row per code.

    `unlisted` controls unmapped codes: `null` sets them to null, `keep` leaves them unchanged,
    and `raise` raises an error.
    """
    if unlisted not in ("null", "keep", "raise"):
        raise ValueError(f"Unknown treatment of unlisted codes: {unlisted}")
    labels = measure(lookup)
    labels = labels._replace(rows=labels.rows.toDF("_code", "_label"))
    for column in columns:
        error_message = format_string(f"Unlisted code in {column}: %s", column)
        fallback = {
            "null": lit(None),
            "keep": col(column),
            "raise": raise_error(error_message),
        }
        df = (
            skew_aware_join(
                df.withColumn("_code", col(column)), labels, "_code", "left"
            )
            .withColumn(column, coalesce("_label", fallback[unlisted]))
            .drop("_code", "_label")
        )
    return df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row using a scalar subquery."""
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")
