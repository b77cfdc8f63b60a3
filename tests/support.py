"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import contextlib
import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import hypothesis
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tamis.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from tamis.sources.tables import SCHEMAS, create_literal_df

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONFIG_KEY: "-1",
}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FAST_HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def data_dir(scale_factor: str) -> str:
    """Return the directory of raw tables for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_raw_table(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a raw table from partial records, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    records = list(records)
    assert all(record.keys() <= set(columns) for record in records)
    return create_literal_df(
        spark, [tuple(map(r.get, columns)) for r in records], SCHEMAS[name]
    )


def make_lookup_table(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Build a `lookup_lines` table with one `NAME.csv` per keyword argument, adding a header row."""
    rows = [
        (f"{name}.csv", line_no, line)
        for name, data_lines in files.items()
        for line_no, line in enumerate(["header", *data_lines], start=1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["lookup_lines"])


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over column `x` and return the results in input order."""
    df = create_literal_df(spark, enumerate(inputs), f"place int, x {data_type}")
    return [value for _, value in sorted(df.select(col("place"), expression).collect())]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error rarely affects row order."""
    inexact_mask = [isinstance(value, float) and math.isfinite(value) for value in row]
    exact_values = [
        "number" if is_inexact else value
        for value, is_inexact in zip(row, inexact_mask)
    ]
    return repr(exact_values), [
        float(f"{value:.6g}") for value in itertools.compress(row, inexact_mask)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, with a 1e-9 tolerance for doubles."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for `sql` on the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())


def great_circle_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    """Return the great-circle distance between two points in km, computed from the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
    return 2 * 6371 * math.asin(chord / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run `job` and return its result and the size of its new shuffle files (local mode only)."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with contextlib.suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    result = job()
    return result, sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
