"""Wine jobs over `wine_harvests` and `wine_purchases`.

Jobs that write tables create a new database in the shared directory, so runs are isolated.
Jobs that only read stored tables accept an already populated `warehouse`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.constraints import Tables, check_constraints
from tamis.operators.ranking import with_global_row_number
from tamis.operators.reshaping import union_with_source_label
from tamis.plans.wine import clients, questions, schema
from tamis.sources.tables import read_table
from tamis.sources.warehouse import Warehouse

CRUS = ("Pommard", "Brouilly")
VINTAGE = 1980
SALES_YEAR = 1983


def load_wine_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the six normalized tables, derived lazily from the two raw tables."""
    harvests = read_table(spark, data_dir, "wine_harvests")
    return schema.normalize(harvests, read_table(spark, data_dir, "wine_purchases"))


def create_temp_warehouse(
    spark: SparkSession, tables: Tables, *table_names: str
) -> Warehouse:
    """Create a temporary database populated with the named tables."""
    warehouse = Warehouse.scratch(spark, "wine")
    schema.store_tables(warehouse, {name: tables[name] for name in table_names})
    return warehouse


def wine_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six tables and return the union of their rows, labeled by `table_name`."""
    warehouse = create_temp_warehouse(
        spark, load_wine_tables(spark, data_dir), *schema.RELATIONS
    )
    stored_tables = {name: warehouse.read(name) for name in schema.RELATIONS}
    return union_with_source_label("table_name", stored_tables).select(
        "table_name", *schema.COLUMN_TYPES
    )


def wine_schema_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the six tables and list their columns, types and keys from the catalog."""
    warehouse = warehouse or create_temp_warehouse(
        spark, load_wine_tables(spark, data_dir), *schema.RELATIONS
    )
    return warehouse.describe(list(schema.RELATIONS))


def wine_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the six tables that violate each key and not-null constraint."""
    return check_constraints(load_wine_tables(spark, data_dir), schema.CONSTRAINTS)


def normalization_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases that rejoining the six tables would drop, duplicate, alter or restore."""
    purchases = read_table(spark, data_dir, "wine_purchases")
    return schema.audit_rejoin_outcomes(purchases, load_wine_tables(spark, data_dir))


def buyer_views(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the union of the three client views, labeled by `view_name`."""
    warehouse = warehouse or create_temp_warehouse(
        spark, load_wine_tables(spark, data_dir), "client", "vente"
    )
    clients.create_buyer_views(warehouse)
    return union_with_source_label(
        "view_name", {name: warehouse.read(name) for name in clients.BUYER_VIEWS}
    )


def place_cru_totals(
    spark: SparkSession,
    data_dir: str,
    year: int = SALES_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the view of a year's bottle totals by place and vineyard, ranked in ascending order."""
    warehouse = warehouse or create_temp_warehouse(
        spark, load_wine_tables(spark, data_dir), "vin", "vente"
    )
    view_name = clients.create_place_totals_view(warehouse, year)
    return with_global_row_number(warehouse.read(view_name), ["bottles", "lieu", "cru"])


def promote_big_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote high-volume buyers in the stored client table and return the updated table."""
    tables = load_wine_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, tables, "client")
    clients.promote(warehouse, tables["vente"])
    return warehouse.read("client")


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the `good_buyers` view with a snapshot taken before the promotion."""
    tables = load_wine_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, tables, "client")
    clients.create_good_buyers_view(warehouse)
    warehouse.store("good_buyers_copy", warehouse.read("good_buyers"))
    clients.promote(warehouse, tables["vente"])
    return clients.detect_client_type_drift(
        warehouse.read("good_buyers_copy"), warehouse.read("good_buyers")
    )


def regions_either_cru(
    spark: SparkSession, data_dir: str, crus: Sequence[str] = CRUS
) -> DataFrame:
    """Return the regions that produce any of the given crus."""
    return questions.count_productions_by_region(
        load_wine_tables(spark, data_dir), crus
    )


def regions_both_crus(
    spark: SparkSession, data_dir: str, crus: Sequence[str] = CRUS
) -> DataFrame:
    """Return the regions that produce all of the given crus."""
    return questions.find_regions_producing_all(load_wine_tables(spark, data_dir), crus)


def bottles_by_cru_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bottles purchased by vineyard and vintage."""
    return questions.sum_bottles_by_cru_and_vintage(load_wine_tables(spark, data_dir))


def wines_with_many_producers(
    spark: SparkSession, data_dir: str, threshold: int = 3
) -> DataFrame:
    """Return wines with more than `threshold` distinct producers."""
    return questions.find_wines_with_many_producers(
        load_wine_tables(spark, data_dir), threshold
    )


def producers_without_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return producers with no production records."""
    return questions.find_producers_without_production(
        load_wine_tables(spark, data_dir)
    )


def buyers_of_vintage(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return clients who bought at least one wine of the given vintage."""
    return questions.find_clients_buying_vintage(
        load_wine_tables(spark, data_dir), vintage
    )


def buyers_without_vintage(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return clients who bought no wine of the given vintage."""
    return questions.find_clients_not_buying_vintage(
        load_wine_tables(spark, data_dir), vintage
    )


def buyers_only_vintage(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return clients who bought only wines of the given vintage."""
    return questions.find_clients_buying_only_vintage(
        load_wine_tables(spark, data_dir), vintage
    )


def buyers_all_vintage(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return clients who bought every wine of the given vintage."""
    return questions.find_clients_buying_all_vintage_wines(
        load_wine_tables(spark, data_dir), vintage
    )


def vintage_wines(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return the wines of the given vintage, with a `position` column ordered by wine ID."""
    wines = questions.get_wines_by_vintage(load_wine_tables(spark, data_dir), vintage)
    return with_global_row_number(wines, ["nv", "cru", "degre"])


def vintage_purchases(
    spark: SparkSession, data_dir: str, vintage: int = VINTAGE
) -> DataFrame:
    """Return the wines of the given vintage, left joined to their purchases."""
    return questions.get_vintage_sales(load_wine_tables(spark, data_dir), vintage)


def client_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per client type."""
    return questions.count_clients_by_type(load_wine_tables(spark, data_dir))


def harvests_preview(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return up to `n_rows` arbitrary harvest rows as a preview."""
    return read_table(spark, data_dir, "wine_harvests").limit(n_rows)
