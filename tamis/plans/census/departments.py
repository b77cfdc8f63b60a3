"""Population, regional population share and density by department."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tamis.functions.logic import all_not_null
from tamis.functions.numbers import parse_decimal, rate
from tamis.operators.joins import skew_aware_join
from tamis.operators.reshaping import pivot_sum, with_group_percentage
from tamis.sources.delimited import CsvFormat, read_csv
from tamis.sources.lookups import LOOKUP_FIELDS, get_first_record_per_key
from tamis.sources.tables import SCHEMAS, build_string_schema

POPULATION_COLUMNS = {
    "Population municipale": "pop_municipale",
    "Population totale": "pop_totale",
}
# Maps schema column names to census export headers, where the two differ.
COMMUNE_HEADERS = {"dept_code": "Code département", "region_code": "Code région"}


def read_commune_files(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = "utf-8",
    headings: Mapping[str, str] = COMMUNE_HEADERS,
) -> DataFrame:
    """Read CSV files with headers using the `communes` schema; codes like `01` remain strings."""
    csv_format = CsvFormat(separator, encoding, headings=headings)
    return read_csv(spark, path, SCHEMAS["communes"], csv_format)


def read_area_files(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = "utf-8",
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read department codes, names and areas from CSVs with headers; `line_no` is in file order."""
    csv_format = CsvFormat(separator, encoding, multiline=True, headings=headings or {})
    return read_csv(
        spark,
        path,
        build_string_schema(LOOKUP_FIELDS["areas.csv"]),
        csv_format,
        row_number="line_no",
    )


def _parse_departments(areas_df: DataFrame) -> DataFrame:
    deduplicated_df = get_first_record_per_key(
        areas_df, col("code_insee").alias("dept_code"), "nom", "surf_km2"
    )
    area = parse_decimal("surf_km2").alias("surf_km2")
    return deduplicated_df.select("dept_code", col("nom").alias("dept_name"), area)


def with_departments(communes_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Add `dept_name` and `surf_km2` to each row from its department's first area record."""
    joined_df = skew_aware_join(
        communes_df, _parse_departments(areas_df), "dept_code", "left"
    )
    return joined_df.select(*communes_df.columns, "dept_name", "surf_km2")


def build_department_report(
    communes_df: DataFrame, areas_df: DataFrame, basis: str = "pop_totale"
) -> DataFrame:
    """Build one row per department and region, inner-joined to the first area record per code.

    `basis` is the population column used for `region_share` and `density`. `pop_totale`
    double-counts people with a second home, so use `pop_municipale` for national totals.
    """
    valid_df = communes_df.filter(all_not_null("dept_code", "region_code"))
    populations_df = pivot_sum(
        valid_df,
        ["dept_code", "region_code"],
        "variable",
        col("value"),
        POPULATION_COLUMNS,
    )
    joined_df = populations_df.join(_parse_departments(areas_df), "dept_code")
    return with_group_percentage(
        joined_df, ["region_code"], basis, "region_share"
    ).select(
        "dept_code",
        "region_code",
        "dept_name",
        "pop_municipale",
        "pop_totale",
        rate("pop_municipale", "pop_totale", 100).alias("pct_municipale"),
        "region_share",
        rate(basis, "surf_km2").alias("density"),
    )
