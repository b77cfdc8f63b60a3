"""Schemas and constraints for the six tables normalized from the two wide wine tables.

`nv`, `np` and `nb` are the wine, producer and client IDs. A wine has a vineyard (`cru`), a vintage
(`mill`) and an alcohol content (`degre`); `qte` is a bottle count and `lieu` is the place of sale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.types import StructType

from tamis.functions.logic import all_not_null
from tamis.operators.constraints import ForeignKey, NotNull, PrimaryKey, Tables
from tamis.operators.joins import skew_aware_join
from tamis.operators.relational import with_membership_flag
from tamis.sources.warehouse import Warehouse
from tamis.workspace import run_in_parallel, materialize

COLUMN_TYPES = {
    "nv": "bigint",
    "cru": "string",
    "degre": "double",
    "mill": "int",
    "np": "bigint",
    "nb": "bigint",
    "nom": "string",
    "prenom": "string",
    "type": "string",
    "dates": "date",
    "lieu": "string",
    "region": "string",
    "qte": "bigint",
}


@dataclass(frozen=True)
class Relation:
    """A projection of a wide table. Fact tables keep duplicates; dimensions are deduplicated."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    is_fact: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in self.columns)

    def rows(self, wide_df: DataFrame) -> DataFrame:
        """Project this relation from a wide table, dropping rows with a null required column."""
        projected_df = wide_df.filter(all_not_null(*self.required)).select(
            *self.columns
        )
        return projected_df if self.is_fact else projected_df.distinct()


_PRODUCTION_COLUMNS = ("nv", "np", "qte")
_SALE_KEY = ("nv", "nb", "dates", "lieu")

WINES = Relation("vin", ("nv", "cru", "degre", "mill"), required=("nv",), key=("nv",))
PRODUCERS = Relation(
    "producteur", ("np", "nom", "prenom", "region"), required=("np",), key=("np",)
)
PRODUCTIONS = Relation(
    "production",
    _PRODUCTION_COLUMNS,
    _PRODUCTION_COLUMNS,
    key=("nv", "np"),
    is_fact=True,
)
CLIENTS = Relation(
    "client", ("nb", "nom", "prenom", "type"), required=("nb",), key=("nb",)
)
PLACES = Relation("lieu_region", ("lieu", "region"), required=("lieu",))
SALES = Relation(
    "vente", (*_SALE_KEY, "qte"), required=_SALE_KEY, key=_SALE_KEY, is_fact=True
)

HARVEST_RELATIONS = (WINES, PRODUCERS, PRODUCTIONS)
PURCHASE_RELATIONS = (CLIENTS, PLACES, SALES)
RELATIONS = {
    relation.name: relation for relation in HARVEST_RELATIONS + PURCHASE_RELATIONS
}

CONSTRAINTS = (
    *(
        PrimaryKey(name, relation.key)
        for name, relation in RELATIONS.items()
        if relation.key
    ),
    ForeignKey("production", ("nv",), parent="vin"),
    ForeignKey("production", ("np",), parent="producteur"),
    ForeignKey("vente", ("nv",), parent="vin"),
    ForeignKey("vente", ("nb",), parent="client"),
    NotNull("vin", ("cru",)),
    NotNull("vente", ("qte",)),
)


def normalize(harvests: DataFrame, purchases: DataFrame) -> dict[str, DataFrame]:
    """Return the six normalized tables by name. Conflicting rows for a key are all kept."""
    sources = {HARVEST_RELATIONS: harvests, PURCHASE_RELATIONS: purchases}
    return {
        relation.name: relation.rows(df)
        for relations, df in sources.items()
        for relation in relations
    }


def store_tables(warehouse: Warehouse, tables: Tables) -> None:
    """Store each given table with its declared schema and key, replacing any existing table."""

    def store_table(name: str) -> None:
        declared_schema = StructType.fromDDL(RELATIONS[name].schema)
        warehouse.store(name, tables[name].to(declared_schema), RELATIONS[name].key)

    run_in_parallel(warehouse.spark, store_table, tables)


def audit_rejoin_outcomes(purchases: DataFrame, tables: Tables) -> DataFrame:
    """Count purchases and bottles by the outcome of rejoining the normalized tables.

    Dimensions are first aggregated to one row per key, so the audit's own joins do not fan out.
    Only wines are joined to individual purchases; clients and places are joined to the totals.
    """
    wine_attributes = struct("cru", "degre", "mill")
    wines = tables["vin"].groupBy("nv")
    wines = wines.agg(count("*").alias("n_wines"), F.min(wine_attributes).alias("wine"))
    outcome = (
        when(~all_not_null(*SALES.required), "not_a_sale")
        .when(col("n_wines").isNull(), "unknown_wine")
        .when(col("n_wines") > 1, "multiplied")
        .when(col("wine") != wine_attributes, "altered")
        .otherwise("restored")
    )
    joined_df = skew_aware_join(purchases, wines, "nv", "left", spread_by=["nb"])
    totals = joined_df.groupBy(outcome.alias("outcome"), "nb", "lieu")
    totals = materialize(
        totals.agg(count("*").alias("n_rows"), F.sum("qte").alias("bottles"))
    )
    for name, key in (("client", "nb"), ("lieu_region", "lieu")):
        duplicate_keys = tables[name].groupBy(key).count().filter("count > 1")
        totals = with_membership_flag(totals, duplicate_keys, key, f"ambiguous_{key}")
    has_fanout = expr(
        "outcome IN ('altered', 'restored') AND (ambiguous_nb OR ambiguous_lieu)"
    )
    outcome = when(has_fanout, "multiplied").otherwise(col("outcome")).alias("outcome")
    return totals.groupBy(outcome).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "bottles"))
    )
