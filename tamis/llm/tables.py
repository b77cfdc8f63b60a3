"""Reader for the corpus tables, which are stored in one directory as `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `embeddings`, `labels` or `benchmark`, using its Parquet schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
