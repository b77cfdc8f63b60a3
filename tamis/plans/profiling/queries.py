"""Profile the functional dependencies and keys of the wine and commune tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tamis.operators import dependencies
from tamis.operators.dependencies import FunctionalDependency
from tamis.operators.reshaping import union_with_source_label
from tamis.plans.profiling.normal_form import write_normalized_tables
from tamis.sources.tables import read_table
from tamis.sources.warehouse import Warehouse
from tamis.workspace import run_in_parallel

SALE_KEY = ("nv", "nb", "dates", "lieu")
# Functional dependencies assumed by the six normalized wine tables.
ASSUMED_DEPENDENCIES = {
    "wine_harvests": [
        FunctionalDependency(("nv",), ("cru", "degre", "mill")),
        FunctionalDependency(("np",), ("nom", "prenom", "region")),
        FunctionalDependency(("nv", "np"), ("qte",)),
    ],
    "wine_purchases": [
        FunctionalDependency(("nv",), ("cru", "degre", "mill")),
        FunctionalDependency(("nb",), ("nom", "prenom", "type")),
        FunctionalDependency(("lieu",), ("region",)),
        FunctionalDependency(SALE_KEY, ("qte",)),
    ],
}
PROPOSED_KEYS = {
    "wine_harvests": [
        ("nv",),
        ("nv", "np"),
        ("nv", "np", "qte"),
        ("nv", "np", "qte", "cru"),
    ],
    "wine_purchases": [SALE_KEY, (*SALE_KEY, "qte")],
}
PURCHASE_DETERMINANTS = [("nv",), ("nb",), ("lieu",), ("cru", "mill"), SALE_KEY]


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    reports = run_in_parallel(
        spark, lambda name: profile_fn(name, tables[name]), tables
    )
    return union_with_source_label("table_name", dict(zip(tables, reports)))


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups that violate each assumed dependency of the wine tables."""

    def check_table(name: str, df: DataFrame) -> DataFrame:
        return dependencies.check_dependencies(df, ASSUMED_DEPENDENCIES[name])

    return _profile_tables(spark, data_dir, ASSUMED_DEPENDENCIES, check_table)


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each proposed key of the wine tables is a superkey and is minimal."""

    def check_table(name: str, df: DataFrame) -> DataFrame:
        return dependencies.check_keys(df, PROPOSED_KEYS[name])

    return _profile_tables(spark, data_dir, PROPOSED_KEYS, check_table)


def attribute_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attribute closure of each column set in `PURCHASE_DETERMINANTS`."""
    purchases = read_table(spark, data_dir, "wine_purchases")
    return dependencies.compute_attribute_closures(purchases, PURCHASE_DETERMINANTS)


def dependency_discovery(
    spark: SparkSession, data_dir: str, max_width: int = 3
) -> DataFrame:
    """Discover the functional dependencies that hold in `wine_harvests`."""
    harvests = read_table(spark, data_dir, "wine_harvests")
    return dependencies.discover_dependencies(harvests, max_width)


def key_discovery(spark: SparkSession, data_dir: str, max_width: int = 3) -> DataFrame:
    """Discover the superkeys of `wine_harvests` and `communes`."""

    def discover_table_keys(_: str, df: DataFrame) -> DataFrame:
        return dependencies.discover_keys(df, max_width)

    return _profile_tables(
        spark, data_dir, ["wine_harvests", "communes"], discover_table_keys
    )


def normalize_by_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize `wine_purchases` by its discovered dependencies and list the tables written."""
    purchases = read_table(spark, data_dir, "wine_purchases")
    return write_normalized_tables(
        Warehouse.scratch(spark, "discovered"), "purchases", purchases
    )
