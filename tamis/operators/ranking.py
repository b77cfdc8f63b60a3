"""Row numbering, top-k and deduplication. Every sort order should end in a unique tiebreaker."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from tamis.workspace import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row offset in the low 33 bits and the partition ID above.
_PARTITION_SHIFT = 33


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    start: int = 1,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers in the given order, without a single-partition sort.

    Rows are range-partitioned, sorted and materialized, so a retry cannot change the partition
    boundaries. Each partition is then offset by the row count of the preceding partitions.
    Columns in `drop` are used only for sorting and are excluded from the result.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df.drop(*drop))
    partition_id = shiftright("_place", _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = lit(list(itertools.accumulate(preceding_sizes, initial=start)))
    row_offset = col("_place").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    return sorted_df.withColumn(
        output_col, get(partition_offsets, partition_id) + row_offset
    ).drop("_place")


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task emits at most its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    When `k` is below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the
    limit before the shuffle, so even a skewed group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row; `dropDuplicates` would keep an arbitrary one."""
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
