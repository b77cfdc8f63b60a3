"""Extraction jobs over the `web_fetches` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tamis.operators.ranking import keep_first_per_key
from tamis.plans.web import lists, responses, shops, wiki
from tamis.session import ALLOW_DUPLICATE_JSON_KEYS, apply_default_settings
from tamis.sources.tables import read_table

SHOP_URL = "https://brew.example"
CODE_HOST_URL = "https://code.example"
WIKI_URL = "https://wiki.example"
START_PAGES = (f"{WIKI_URL}/wiki/Anglais",)
TARGET_PAGE = f"{WIKI_URL}/wiki/Philosophie"
MAX_DEPTH = 3


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_default_settings(spark, ALLOW_DUPLICATE_JSON_KEYS)
    return read_table(spark, data_dir, "web_fetches")


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate for every currency ever quoted."""
    return responses.get_latest_rates(_read_fetches(spark, data_dir))


def weather_first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading of each stored city forecast."""
    return responses.get_first_readings(_read_fetches(spark, data_dir))


def forecasts_by_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city forecasts by the temperature of their last reading."""
    return responses.rank_by_last_reading(_read_fetches(spark, data_dir))


def pricing_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all plans from the stored pricing pages."""
    return shops.extract_plans(_read_fetches(spark, data_dir))


def beer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, price, volume, rating and colour from each stored product page."""
    return shops.extract_beers(_read_fetches(spark, data_dir)).drop("fetched_at")


def beer_list_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each search result with its product details."""
    return shops.resolve_beer_lists(_read_fetches(spark, data_dir), SHOP_URL)


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table cells from the stored town and contributor lists."""
    return lists.extract_list_cells(
        _read_fetches(spark, data_dir), "cities", "contributors"
    )


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the users on each list by mean stars."""
    return lists.build_contributor_ranking(
        _read_fetches(spark, data_dir), CODE_HOST_URL
    )


def city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the ten largest towns of each list."""
    return lists.compute_town_distances(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "places")
    )


def closest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest pair among the ten largest towns of each list."""
    return keep_first_per_key(
        city_distances(spark, data_dir), ["fetch_id"], ["km", "city_a", "city_b"]
    )


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links between wiki articles."""
    return wiki.extract_article_links(_read_fetches(spark, data_dir), WIKI_URL)


def link_distance_to_target(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_PAGE,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Compute the shortest path length, in hops, from each stored page to the target."""
    return wiki.compute_hops_to_target(
        _read_fetches(spark, data_dir), WIKI_URL, target, max_depth
    )


def link_reach_from_start(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[str] = START_PAGES,
    target: str = TARGET_PAGE,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return the pages within `max_depth` hops of the start pages, flagging the target."""
    reachable = wiki.find_reachable_pages(
        _read_fetches(spark, data_dir), WIKI_URL, starts, max_depth
    )
    return reachable.withColumn("is_target", col("url") == target)
