"""Small semicolon-delimited lookup files, stored as a single table of numbered lines."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    min_by,
    raise_error,
    split,
    when,
)

from tamis.functions.text import join_fields
from tamis.operators.columns import with_columns_once
from tamis.operators.reshaping import union_by_name
from tamis.sources.delimited import CsvFormat, read_csv
from tamis.sources.filesystem import list_names
from tamis.sources.tables import SCHEMAS, create_literal_df, build_string_schema
from tamis.workspace import run_in_parallel

# Each file's field names, by position. All fields are strings; header names are not reliable.
LOOKUP_FIELDS = {
    "areas.csv": "code_insee nom surf_km2",
    "claim_columns.csv": "code label",
    "currencies.csv": "country_code codes",
    "doctors.csv": "region generalists specialists surgeons psychiatrists paediatricians",
    "fees_general.csv": "speciality region headcount base_fees excess_fees travel_fees total_fees",
    "fees_special.csv": "speciality region headcount base_fees excess_fees travel_fees total_fees",
    "population.csv": "region age_0_19 age_20_39 age_40_59 age_60_74 age_75_up",
    "region_codes.csv": "code region",
    "region_names.csv": "name region",
    "stop_words.csv": "lang word",
}


class Sheet(NamedTuple):
    """The path, separator and encoding of a lookup file."""

    path: str
    separator: str = ";"
    encoding: str = "utf-8"


def read_lookup_source(
    spark: SparkSession,
    file_name: str,
    source: Sheet,
    row_number_col: str | None = None,
) -> DataFrame:
    """Read the `LOOKUP_FIELDS` of a file with a header row as strings, null if empty or missing."""
    csv_format = CsvFormat(
        source.separator,
        source.encoding,
        multiline=True,
        short_records=True,
        by_position=True,
    )
    return read_csv(
        spark,
        source.path,
        build_string_schema(LOOKUP_FIELDS[file_name]),
        csv_format,
        row_number_col,
    )


def override_lookup_files(lines: DataFrame, sources: Mapping[str, Sheet]) -> DataFrame:
    """Replace the lines of each file named in `sources` with lines read from that source."""

    def read_as_lines(file_name: str) -> DataFrame:
        fields = LOOKUP_FIELDS[file_name].split()
        line = join_fields(fields, ";")
        error_message = concat(lit(f"A field of {file_name} holds a semicolon: "), line)
        delimiter_check = when(
            concat_ws("", *fields).contains(";"), raise_error(error_message)
        )
        return read_lookup_source(
            lines.sparkSession, file_name, sources[file_name], "record_no"
        ).select(
            lit(file_name).alias("file_name"),
            (col("record_no") + 1).alias("line_no"),
            delimiter_check.otherwise(line).alias("line"),
        )

    unchanged_lines = lines.filter(~col("file_name").isin(list(sources)))
    return union_by_name(
        [unchanged_lines, *run_in_parallel(lines.sparkSession, read_as_lines, sources)]
    )


def read_lookup_lines(
    spark: SparkSession, folder: str, separator: str = ";", encoding: str = "utf-8"
) -> DataFrame:
    """Read the known lookup files in `folder` into a `file_name, line_no, line` table."""
    file_names = [name for name in list_names(spark, folder) if name in LOOKUP_FIELDS]
    sources = {
        name: Sheet(f"{folder}/{name}", separator, encoding) for name in file_names
    }
    return override_lookup_files(
        create_literal_df(spark, [], SCHEMAS["lookup_lines"]), sources
    )


def parse_lookup_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse one file's lines into records with their `line_no`. Empty or missing fields are null."""
    values = {
        name: get("values", index)
        for index, name in enumerate(LOOKUP_FIELDS[file_name].split())
    }
    data_lines = lines.filter((col("file_name") == file_name) & (col("line_no") != 1))
    split_df = data_lines.select("line_no", split("line", ";").alias("values"))
    fields = {name: when(value != "", value) for name, value in values.items()}
    return with_columns_once(split_df, fields).drop("values")


def get_first_record_per_key(
    records: DataFrame, key: Column | str, *value_cols: str
) -> DataFrame:
    """Deduplicate by `key`, taking `value_cols` from the record with the lowest `line_no`."""
    return records.groupBy(key).agg(
        *(min_by(name, "line_no").alias(name) for name in value_cols)
    )
