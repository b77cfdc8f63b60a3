"""Product queries over the `products` table and its lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.products import cleaning
from tamis.plans.web.queries import exchange_rates
from tamis.sources.tables import read_table
from tamis.workspace import materialize


def ip_currency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's IP address as an integer, with its country code and currency."""
    geolocated_df = cleaning.geolocate_sellers(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "places"),
        cleaning.load_country_currencies(read_table(spark, data_dir, "lookup_lines")),
    )
    return geolocated_df.select("row_no", "ip_number", "country_code", "currency")


def products_clean(
    spark: SparkSession, data_dir: str, products: DataFrame | None = None
) -> DataFrame:
    """Return products with euro prices and ingredients. `products` defaults to the raw table."""
    return cleaning.clean_products(
        read_table(spark, data_dir, "products") if products is None else products,
        read_table(spark, data_dir, "places"),
        cleaning.load_country_currencies(read_table(spark, data_dir, "lookup_lines")),
        exchange_rates(spark, data_dir),
    )


def product_ingredient_flags(
    spark: SparkSession, data_dir: str, products: DataFrame | None = None
) -> DataFrame:
    """Return `products_clean` as a wide table with one flag column per ingredient."""
    return cleaning.with_ingredient_flags(
        materialize(products_clean(spark, data_dir, products))
    )
