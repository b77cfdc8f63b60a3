"""Views over the stored wine tables and updates to the client table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tamis.operators.joins import with_totals
from tamis.operators.relational import find_changed_values, update_where
from tamis.operators.reshaping import union_with_source_label
from tamis.sources.warehouse import Warehouse

BIG_BUYER_BOTTLE_THRESHOLD = 100
BUYER_VIEWS = ("good_buyers", "non_buyers", "buyers")


def create_good_buyers_view(warehouse: Warehouse) -> None:
    """Create the `good_buyers` view of clients whose type is `gros` or `moyen`."""
    clients = warehouse.full_name("client")
    warehouse.create_view(
        "good_buyers", f"SELECT * FROM {clients} WHERE type IN ('gros', 'moyen')"
    )


def create_buyer_views(warehouse: Warehouse) -> None:
    """Create the `good_buyers`, `non_buyers` and `buyers` (clients not in `non_buyers`) views."""
    clients, sales, non_buyers = map(
        warehouse.full_name, ("client", "vente", "non_buyers")
    )
    create_good_buyers_view(warehouse)
    for view_name, excluded in (("non_buyers", sales), ("buyers", non_buyers)):
        query = f"SELECT * FROM {clients} ANTI JOIN (SELECT DISTINCT nb FROM {excluded}) USING (nb)"
        warehouse.create_view(view_name, query)


def create_place_totals_view(warehouse: Warehouse, year: int) -> str:
    """Create a view of bottles sold in `year` by place of sale and vineyard, and return its name.

    Sales are pre-aggregated by wine and place before the join to avoid skew from best sellers.
    """
    view_name = f"place_cru_totals_{year:d}"
    warehouse.create_view(
        view_name,
        f"""
        SELECT lieu, cru, sum(bottles) AS bottles
        FROM (
            SELECT nv, lieu, sum(qte) AS bottles
            FROM {warehouse.full_name("vente")}
            WHERE dates BETWEEN DATE '{year:04d}-01-01' AND DATE '{year:04d}-12-31'
            GROUP BY nv, lieu
        )
        JOIN (SELECT DISTINCT nv, cru FROM {warehouse.full_name("vin")}) USING (nv)
        GROUP BY lieu, cru
        """,
    )
    return view_name


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Return each client's `n_sales`, `bottles` net of returns, and `is_big` flag."""
    totals = sales.groupBy("nb").agg(
        count("*").alias("n_sales"), F.sum("qte").alias("bottles")
    )
    return totals.withColumn(
        "is_big", zeroifnull("bottles") > BIG_BUYER_BOTTLE_THRESHOLD
    )


def promote(warehouse: Warehouse, sales: DataFrame) -> None:
    """Set the type of big buyers to `gros` in the client table. Idempotent and never demotes."""
    big_buyers = buyer_totals(sales).filter("is_big")
    clients = update_where(
        warehouse.read("client"), big_buyers, "nb", {"type": lit("gros")}
    )
    warehouse.rewrite("client", clients)


def detect_client_type_drift(snapshot: DataFrame, view: DataFrame) -> DataFrame:
    """Return clients whose type differs between a snapshot and its view, with both row counts."""
    changes = find_changed_values(snapshot, view, "nb", ["type"])
    changes = with_totals(changes, snapshot.agg(count("*").alias("copy_rows")))
    return with_totals(changes, view.agg(count("*").alias("view_rows")))


def snapshot_and_append(
    warehouse: Warehouse, view_name: str, new_rows: DataFrame
) -> DataFrame:
    """Snapshot a view as `VIEW_copy` and append rows to the snapshot only.

    Returns the union of the snapshot and the view, labelled by `origin`.
    """
    snapshot_table = f"{view_name}_copy"
    warehouse.store(snapshot_table, warehouse.read(view_name))
    warehouse.insert(snapshot_table, new_rows)
    return union_with_source_label(
        "origin",
        {"copy": warehouse.read(snapshot_table), "view": warehouse.read(view_name)},
    )
