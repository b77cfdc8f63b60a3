"""Analytical queries on producers, vintages and buyers over the normalized tables.

Keys are not assumed to be unique. Dimension tables are deduplicated on the columns a query needs
before they are joined, so a wine listed twice is not double-counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct

from tamis.operators.constraints import Tables
from tamis.operators.joins import natural_join, null_aware_anti_join, skewed_left_join
from tamis.operators.relational import (
    relational_divide,
    keys_with_all_values,
    keys_with_only_matches,
)


def count_productions_by_region(tables: Tables, crus: Sequence[str]) -> DataFrame:
    """Count production records (`n_productions`) per region for each of the given crus."""
    wines = tables["vin"].filter(col("cru").isin(*crus)).select("nv", "cru").distinct()
    producer_counts = (
        natural_join(tables["production"], wines).groupBy("np", "cru").count()
    )
    joined_df = producer_counts.join(
        tables["producteur"].select("np", "region").distinct(), "np"
    )
    return joined_df.groupBy("cru", "region").agg(F.sum("count").alias("n_productions"))


def find_regions_producing_all(tables: Tables, crus: Sequence[str]) -> DataFrame:
    """Return the non-null regions that produce all of the given crus."""
    region_counts = count_productions_by_region(tables, crus).filter(
        col("region").isNotNull()
    )
    return keys_with_all_values(region_counts, "region", "cru", crus)


def sum_bottles_by_cru_and_vintage(tables: Tables) -> DataFrame:
    """Sum bottles sold by vineyard and vintage, pre-aggregating sales per wine before the join."""
    wine_totals = tables["vente"].groupBy("nv").agg(F.sum("qte").alias("bottles"))
    joined_df = wine_totals.join(
        tables["vin"].select("nv", "cru", "mill").distinct(), "nv"
    )
    return joined_df.groupBy("cru", "mill").agg(F.sum("bottles").alias("bottles"))


def find_wines_with_many_producers(tables: Tables, threshold: int) -> DataFrame:
    """Return wines with more than `threshold` distinct producers."""
    counts = (
        tables["production"]
        .groupBy("nv")
        .agg(count_distinct("np").alias("n_producers"))
    )
    return counts.filter(col("n_producers") > threshold)


def find_producers_without_production(tables: Tables) -> DataFrame:
    """Return producers with no production records, with one row per spelling of their name."""
    producers = tables["producteur"].select("np", "nom", "prenom").distinct()
    return producers.join(
        tables["production"].select("np").distinct(), "np", "left_anti"
    )


def get_wines_by_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return `nv`, `cru` and `degre` for the wines of the given vintage."""
    return tables["vin"].filter(col("mill") == vintage).drop("mill")


def _get_client_names(tables: Tables) -> DataFrame:
    return tables["client"].select("nb", "nom", "prenom").distinct()


def _get_vintage_buyer_ids(tables: Tables, vintage: int) -> DataFrame:
    wine_ids = get_wines_by_vintage(tables, vintage).select("nv")
    return natural_join(tables["vente"], wine_ids, "left_semi").select("nb").distinct()


def find_clients_buying_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return clients who bought at least one wine of the given vintage."""
    return _get_client_names(tables).join(_get_vintage_buyer_ids(tables, vintage), "nb")


def find_clients_not_buying_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return clients who bought no wine of the given vintage, including those with no purchases."""
    return null_aware_anti_join(
        _get_client_names(tables), _get_vintage_buyer_ids(tables, vintage), "nb"
    )


def find_clients_buying_only_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return clients who bought only the given vintage, ignoring wines of unknown vintage."""
    wines = (
        tables["vin"]
        .groupBy("nv")
        .agg(bool_and(col("mill") == vintage).alias("is_wanted"))
    )
    buyer_ids = keys_with_only_matches(
        natural_join(tables["vente"], wines), "nb", col("is_wanted")
    )
    return _get_client_names(tables).join(buyer_ids, "nb")


def find_clients_buying_all_vintage_wines(tables: Tables, vintage: int) -> DataFrame:
    """Return clients who bought every wine of the given vintage, with the count as `n_wines`."""
    buyers = relational_divide(
        tables["vente"], get_wines_by_vintage(tables, vintage), "nb", "nv"
    )
    return _get_client_names(tables).join(
        buyers.withColumnRenamed("n_items", "n_wines"), "nb"
    )


def get_vintage_sales(tables: Tables, vintage: int) -> DataFrame:
    """Left join the wines of the given vintage to their sales. Unsold wines appear once."""
    return skewed_left_join(
        get_wines_by_vintage(tables, vintage), tables["vente"], "nv"
    )


def count_clients_by_type(tables: Tables) -> DataFrame:
    """Count distinct clients per client type."""
    return tables["client"].groupBy("type").agg(count_distinct("nb").alias("n_clients"))
