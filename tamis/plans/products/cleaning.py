"""Clean raw product files, convert prices to euros and derive ingredient flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    nullif,
    struct,
    trim,
)

from tamis.functions.contacts import ipv4_number
from tamis.functions.numbers import parse_decimal, rate
from tamis.functions.text import content_words, split_non_empty, split_field
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranges import join_narrowest_range
from tamis.operators.reshaping import iter_flag_column_groups, multi_hot_encode
from tamis.sources.delimited import CsvFormat, read_csv
from tamis.sources.filesystem import require_path_absent
from tamis.sources.lookups import get_first_record_per_key, parse_lookup_file
from tamis.sources.tables import PRODUCT_FIELDS, build_string_schema

# Words that appear in ingredient lists but are not ingredients.
INGREDIENT_STOP_WORDS = ("and", "may", "contains", "contain", "ingredients")


def read_product_files(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read semicolon-delimited files with headers into the `products` schema."""
    csv_format = CsvFormat(";", encoding, multiline=True, short_records=True)
    return read_csv(
        spark,
        path,
        build_string_schema(PRODUCT_FIELDS),
        csv_format,
        row_number="row_no",
    )


def load_country_currencies(lookup_lines: DataFrame) -> DataFrame:
    """Return the first listed `currency` for each `country_code`."""
    currencies_df = get_first_record_per_key(
        parse_lookup_file(lookup_lines, "currencies.csv"), "country_code", "codes"
    )
    first_currency = nullif(split_field("codes", ",", 0), lit(""))
    return currencies_df.select("country_code", first_currency.alias("currency"))


def geolocate_sellers(
    products: DataFrame, places: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add the seller's `ip_number` and look up its `country_code` and `currency` by IP range."""
    country_struct = struct("country_code", "currency").alias("_country")
    place_currencies_df = places.join(currencies, "country_code", "left")
    ip_ranges_df = place_currencies_df.select(
        "place_id", country_struct, inline("ip_blocks").alias("low", "high")
    )
    with_ip_df = products.withColumn("ip_number", ipv4_number("ip_address"))
    geolocated_df = join_narrowest_range(
        with_ip_df, "ip_number", ip_ranges_df, "place_id", "_country"
    )
    return geolocated_df.select(*with_ip_df.columns, "_country.*")


def clean_products(
    products: DataFrame, places: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return products with their `currency`, `price_eur` and sorted `ingredients`.

    An explicit currency after the amount overrides that of the seller's country. Products with
    neither are dropped; those with an unknown amount or exchange rate are kept with a null price.
    """
    amount, explicit_currency = (
        split_field(trim("price"), " ", index, limit=2) for index in (0, 1)
    )
    currency = coalesce(trim(explicit_currency), "currency")
    geolocated_df = geolocate_sellers(products, places, currencies).withColumn(
        "currency", currency
    )
    with_rates_df = skew_aware_join(
        geolocated_df.dropna(subset=["currency"]),
        rates.select("currency", "per_eur"),
        "currency",
        "left",
    )
    return with_rates_df.select(
        "row_no",
        "product",
        "currency",
        rate(parse_decimal(amount), "per_eur").alias("price_eur"),
        concat_ws(" ", content_words("infos", INGREDIENT_STOP_WORDS)).alias(
            "ingredients"
        ),
    )


def with_ingredient_flags(cleaned_df: DataFrame) -> DataFrame:
    """Multi-hot encode ingredients as one boolean `has_*` column per distinct ingredient."""
    return multi_hot_encode(
        cleaned_df, split_non_empty("ingredients", " "), prefix="has_"
    )


def explode_ingredients(cleaned_df: DataFrame) -> DataFrame:
    """Return ingredients in long format, one row per `(row_no, ingredient)` pair."""
    return cleaned_df.select(
        "row_no", explode(split_non_empty("ingredients", " ")).alias("ingredient")
    )


def write_ingredient_flags(cleaned_df: DataFrame, output_dir: str) -> None:
    """Write the flags for any number of ingredients as Parquet tables in a new directory.

    `products` holds the cleaned products, `ingredients` the long format, and each `flags_NNNNN`
    table a group of `has_*` columns. All tables share the join key `row_no`.
    """
    require_path_absent(cleaned_df.sparkSession, output_dir)
    cleaned_df.write.parquet(f"{output_dir}/products")
    stored_df = cleaned_df.sparkSession.read.parquet(f"{output_dir}/products")
    explode_ingredients(stored_df).write.parquet(f"{output_dir}/ingredients")
    ingredients_df = stored_df.select(
        "row_no", split_non_empty("ingredients", " ").alias("listed")
    )
    for group_index, flag_cols in enumerate(
        iter_flag_column_groups(ingredients_df, col("listed"), prefix="has_")
    ):
        ingredients_df.select("row_no", *flag_cols).write.parquet(
            f"{output_dir}/flags_{group_index:05}"
        )
