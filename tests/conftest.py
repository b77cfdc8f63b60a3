"""Shared fixtures for the Spark session and raw test data."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tamis.session import build_session
from tamis.sources.tables import SCHEMAS
from tamis.sources.warehouse import Warehouse
from tests.support import NO_BROADCAST, data_dir, settings

NON_NULL_COLUMNS = set(
    """id row_no doc_id fetch_id place_id commune_id flx_ann_moi variable url kind fetched_at name
    file_name line_no line""".split()
)
TABLES_ALLOWING_DUPLICATES = {
    "wine_harvests",
    "wine_purchases",
    "friendships",
    "health_claims",
    "communes",
}
# Columns that are skewed so that a single value covers a third of the rows.
SKEWED_COLUMNS = {
    "nv",
    "user_to",
    "user_id",
    "email_address",
    "ip_address",
    "ben_res_reg",
    "dept_code",
}


def pytest_sessionstart():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tamis tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, and disabled to force salted joins."""
    with settings(spark, NO_BROADCAST if request.param == "salted" else {}):
        yield


def _build_dirty_column_sql(name: str, data_type: str) -> str:
    expr = f'"{name}"'
    row_hash = f"hash(copy_no, source_row, '{name}')"
    if name in SKEWED_COLUMNS:
        expr = f"if({row_hash} % 3 = 0, (SELECT min({expr}) FROM source), {expr})"
    if name.startswith("prs_") and data_type == "double":
        expr = f"if({row_hash} % 31 = 0, ['nan', 'inf', '-inf'][source_row % 3 + 1]::DOUBLE, {expr})"
    if name not in NON_NULL_COLUMNS:
        expr = f"if({row_hash} % 47 = 0, NULL, {expr})"
    return f'{expr} AS "{name}"'


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Write the smallest dataset with injected nulls, duplicates, skew and non-finite values."""
    output_dir = tmp_path_factory.mktemp("rough")
    for table in SCHEMAS:
        source = pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet")
        columns = ", ".join(
            _build_dirty_column_sql(field.name, str(field.type))
            for field in source.schema
        )
        n_copies_sql = (
            "if(source_row % 9 = 0, 3, 1)"
            if table in TABLES_ALLOWING_DUPLICATES
            else "1"
        )
        dirty_data = duckdb.sql(
            f"""SELECT {columns} FROM (SELECT *, unnest(range({n_copies_sql})) AS copy_no
                FROM (SELECT *, row_number() OVER () AS source_row FROM source))"""
        )
        pq.write_table(
            dirty_data.to_arrow_table().cast(source.schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
