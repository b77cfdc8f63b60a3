"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.people.contacts import CONTACT_COLUMNS
from tamis.streaming import jobs
from tamis.workspace import make_temp_path


def _stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    return jobs.read_file_stream(spark, f"{data_dir}/{{{table}.parquet}}", table)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and return the final word counts."""
    documents = _stream_table(spark, data_dir, "documents")
    return jobs.running_word_counts(
        documents, make_temp_path(spark, "word_counts")
    ).catch_up()


def claims_excess_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all claims and return the excess fees by region and month of care."""
    claims = _stream_table(spark, data_dir, "health_claims")
    return jobs.running_excess_fees(
        claims, make_temp_path(spark, "excess_fees")
    ).catch_up()


def buyer_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases and return the bottle totals per client."""
    purchases = _stream_table(spark, data_dir, "wine_purchases")
    return jobs.running_buyer_totals(
        purchases, make_temp_path(spark, "buyer_totals")
    ).catch_up()


def people_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all people records and return the final contact table."""
    people = _stream_table(spark, data_dir, "people")
    contacts = jobs.running_contacts(
        people, make_temp_path(spark, "contacts")
    ).catch_up()
    return contacts.select(*CONTACT_COLUMNS)
