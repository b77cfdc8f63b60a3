"""Population reports built from the `communes` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.census.departments import build_department_report
from tamis.sources.lookups import parse_lookup_file
from tamis.sources.tables import read_table


def population_report(
    spark: SparkSession, data_dir: str, basis: str = "pop_totale"
) -> DataFrame:
    """Return population counts, regional share and density for each department."""
    areas_df = parse_lookup_file(
        read_table(spark, data_dir, "lookup_lines"), "areas.csv"
    )
    return build_department_report(
        read_table(spark, data_dir, "communes"), areas_df, basis
    )


def municipal_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `population_report` with share and density based on the municipal population."""
    return population_report(spark, data_dir, basis="pop_municipale")
