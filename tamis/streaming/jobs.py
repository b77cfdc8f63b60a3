"""Streaming aggregations and contact upserts that reuse the batch transformations.

No job sets a watermark, so late data always updates its aggregate. State size grows with the
number of keys, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.text import count_words
from tamis.plans.health.claims import CARE_MONTH_KEY, excess_by_care_month
from tamis.plans.people.contacts import parse_contacts
from tamis.plans.wine.clients import buyer_totals
from tamis.plans.wine.schema import SALES
from tamis.sources.tables import SCHEMAS
from tamis.streaming.upsert import UpsertTable
from tamis.workspace import is_underpartitioned

_PARSE_HEAVY_TABLES = ("documents", "people")


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the schema of a raw table."""
    schema = SCHEMAS[table]
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(path)
    if table in _PARSE_HEAVY_TABLES and is_underpartitioned(
        spark.read.schema(schema).parquet(path)
    ):
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def running_word_counts(documents: DataFrame, folder: str) -> UpsertTable:
    """Build an upsert table of running word counts across all documents."""
    return UpsertTable(count_words(documents), folder, ["word"])


def running_excess_fees(claims: DataFrame, folder: str) -> UpsertTable:
    """Build an upsert table of claims and excess fees by home region and month of care."""
    return UpsertTable(excess_by_care_month(claims), folder, CARE_MONTH_KEY)


def running_buyer_totals(purchases: DataFrame, folder: str) -> UpsertTable:
    """Build an upsert table of sales and bottle totals per client, with a big-buyer flag."""
    return UpsertTable(buyer_totals(SALES.rows(purchases)), folder, ["nb"])


def running_contacts(people: DataFrame, folder: str) -> UpsertTable:
    """Build an upsert table of cleaned contacts, deduplicated by email.

    The first record in file order is kept, regardless of arrival order.
    """
    return UpsertTable(parse_contacts(people), folder, ["email"], precedence=["row_no"])
