"""Helpers to deduplicate, repartition and filter tables keyed by an ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from tamis.operators.joins import skew_aware_join
from tamis.workspace import repartition_small_input


def deduplicate_by_key(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Select `key` (cast to long) and `value_cols`, keeping the greatest row for each key.

    All rows with a null key are kept. The value columns are shuffled only if duplicate keys exist.
    """
    df = df.select(key, *value_cols)
    # A redundant cast would prevent Spark from reusing the exchange between identical shuffles.
    if df.dtypes[0][1] != "bigint":
        df = df.withColumn(key, col(key).cast("long"))
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    deduplicated_df = keyed_df.groupBy(key).agg(F.max(struct(*value_cols)).alias("row"))
    return deduplicated_df.select(key, "row.*").union(df.filter(col(key).isNull()))


def repartition_deterministically(documents_df: DataFrame) -> DataFrame:
    """Distribute documents across all cores, in a row order that is stable across task retries.

    This is required when a task routes a record based on the records around it. Otherwise, after
    an executor is lost, different buckets could contain inconsistent output from different attempts.
    """
    return repartition_small_input(documents_df).sortWithinPartitions("doc_id")


def total_text_bytes(documents_df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes. Operators use it to size their groups."""
    return documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def exclude_doc_ids(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join against `excluded_df` on `doc_id`, keeping all columns and rows with a null ID."""
    packed_df = documents_df.select("doc_id", struct("*").alias("row"))
    return skew_aware_join(
        packed_df, excluded_df.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")
