"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import importlib

import pytest

from tamis.cli import find_queries
from tamis.workspace import run_in_parallel
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    data_dir,
    get_physical_plan,
    settings,
)

PACKAGES = sorted(
    {query.__module__.removesuffix(".queries") for query in find_queries().values()}
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _check_package(spark, package, input_dir):
    expected_sql = vars(importlib.import_module(f"{package}.expected_sql"))
    queries = find_queries()
    names_with_sql = [name for name in queries if name.upper() in expected_sql]
    package_query_names = [
        name for name in names_with_sql if queries[name].__module__.startswith(package)
    ]
    assert package_query_names

    def check_query(name):
        result_df = queries[name](spark, input_dir)
        try:
            assert_matches_sql(result_df, expected_sql[name.upper()], input_dir)
            assert not [
                operator
                for operator in UNSCALABLE_OPERATORS
                if operator in get_physical_plan(result_df)
            ]
        except AssertionError as error:
            raise AssertionError(f"{name}: {error}") from error

    run_in_parallel(spark, check_query, package_query_names)


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_sql(spark, package):
    _check_package(spark, package, data_dir("sf0.01"))


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_sql_on_dirty_data_without_broadcasts(spark, rough_dir, package):
    with settings(
        spark, {**NO_BROADCAST, "spark.sql.session.timeZone": "America/Sao_Paulo"}
    ):
        _check_package(spark, package, rough_dir)
