"""Helpers for fault-tolerant materialization of intermediate results and for parallelism."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import DatetimeType, NumericType, StructField

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPLIT_BYTES = 128 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tamis-", ignore_cleanup_errors=True)


def make_unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix` to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark).rstrip('/')}/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so the planner uses its actual size instead of an estimate."""
    path = make_temp_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and compute the aggregates in `metrics` in the same pass."""
    return _store_with_metrics(materialize, df, metrics)


def as_table_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `as_table` and compute the aggregates in `metrics` in the same pass."""
    return _store_with_metrics(as_table, df, metrics)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in metrics.items()]
    return store_fn(df.observe(observation, *metric_cols)), observation.get


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame with its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def measure(df: DataFrame | SizedDataFrame) -> SizedDataFrame:
    """Materialize `df` and compute its row count and uncompressed size, unless already measured."""
    if isinstance(df, SizedDataFrame):
        return df
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), lit(8).cast("long")
    )
    materialized_df, metrics = materialize_with_metrics(
        df, n_rows=count("*"), n_bytes=F.sum(row_bytes)
    )
    return SizedDataFrame(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (NumericType, DatetimeType)):
        return 8
    return 8 + coalesce(octet_length(col(f"`{field.name}`").cast("string")), lit(0))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether `df` reads fewer files than there are cores and under one split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM rather than fetching the list, as there may be millions.
    if df.isStreaming or not 0 < len(df._jdf.inputFiles()) < n_cores:
        return False
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes < n_cores * _SPLIT_BYTES


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores ahead of expensive per-row work, if underpartitioned."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if is_underpartitioned(df) else df


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
