"""Ingest listing CSV exports, whose quoted fields may contain commas, quotes and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.sources.delimited import CsvFormat, read_csv
from tamis.sources.tables import SCHEMAS, read_table, write_table


def read_listing_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header row using the `listings` table schema."""
    return read_csv(spark, path, SCHEMAS["listings"], CsvFormat(multiline=True))


def ingest_listing_export(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Write an export as a new `listings` table in `data_dir` and return the stored table."""
    write_table(read_listing_export(spark, path), data_dir, "listings")
    return read_table(spark, data_dir, "listings")
