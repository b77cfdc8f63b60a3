"""Compute contributor rankings and town distances from stored list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    zeroifnull,
)

from tamis.functions.geo import distance_km, is_valid_coordinate
from tamis.functions.json import json_number
from tamis.functions.numbers import rate
from tamis.functions.text import before_footnote, split_field, remove_characters
from tamis.operators.joins import skew_aware_join
from tamis.operators.pages import extract_table_cells, with_parsed_json
from tamis.operators.ranking import keep_first_per_key
from tamis.plans.web.responses import get_latest_fetches, filter_successful
from tamis.workspace import materialize


def extract_list_cells(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Extract the cells of the first table body from each page of the given kinds."""
    return extract_table_cells(
        filter_successful(fetches, *kinds).select("fetch_id", "kind", "body"), "body"
    )


def _extract_contributors(fetches: DataFrame) -> DataFrame:
    """Parse `handle (Name)` cells into one row per page and handle.

    For a duplicate handle, `name` comes from its last occurrence and `first_row` from its first.
    """
    cells = extract_list_cells(fetches, "contributors").filter(
        "col_no = 1 AND cell != ''"
    )
    handle, raw_name = (split_field("cell", " ", index, limit=2) for index in (0, 1))
    name = trim(remove_characters(coalesce(raw_name, lit("")), "()"))
    return cells.groupBy("fetch_id", handle.alias("handle")).agg(
        max_by(name, "row_no").alias("name"), F.min("row_no").alias("first_row")
    )


def _stars_per_user(fetches: DataFrame, host_url: str) -> DataFrame:
    """Sum `n_repos` and `stars` per handle, using the latest parseable version of each page."""
    handle = regexp_extract(
        "url", rf"(?s)\A\Q{host_url}\E/users/(.+)/repos\?page=\d+\z", 1
    )
    stars = aggregate(
        "repos",
        lit(0.0),
        lambda acc, repo: acc + zeroifnull(json_number(repo, "$.stargazers_count")),
    )
    pages = with_parsed_json(
        filter_successful(fetches, "repos"), "body", "array<variant>", "repos"
    ).select(
        "url",
        "fetched_at",
        "fetch_id",
        size("repos").alias("n_repos"),
        stars.alias("stars"),
    )
    per_user = get_latest_fetches(pages).groupBy(handle.alias("handle"))
    return per_user.agg(
        F.sum("n_repos").alias("n_repos"), F.sum("stars").alias("stars")
    )


def build_contributor_ranking(fetches: DataFrame, host_url: str) -> DataFrame:
    """Rank each page's users by mean stars per repository. Users with no repositories score 0."""
    contributors = materialize(_extract_contributors(fetches))
    users = skew_aware_join(
        contributors, _stars_per_user(fetches, host_url), "handle", "left"
    )
    scored = users.withColumn("mean_stars", zeroifnull(rate("stars", "n_repos")))
    page_window = Window.partitionBy("fetch_id").orderBy(
        desc("mean_stars"), "first_row"
    )
    return scored.select(
        "fetch_id",
        "handle",
        "name",
        zeroifnull("n_repos").alias("n_repos"),
        "mean_stars",
        row_number().over(page_window).alias("position"),
    )


def compute_town_distances(
    fetches: DataFrame, places: DataFrame, n_towns: int = 10
) -> DataFrame:
    """Compute pairwise distances in `km` between the first `n_towns` towns of each list.

    The header row is skipped, and each name resolves to the most populous matching place.
    Pairs are generated from one array per list, which holds at most `n_towns` entries.
    """
    cells = extract_list_cells(fetches, "cities")
    name_cells = cells.filter(
        (col("col_no") == 2) & col("row_no").between(2, n_towns + 1)
    )
    valid_places = places.filter(is_valid_coordinate(col("lat"), col("lon")))
    most_populous = keep_first_per_key(
        valid_places, ["name"], [desc_nulls_last("population"), "place_id"]
    )
    towns = skew_aware_join(
        name_cells.select("fetch_id", before_footnote("cell").alias("name")),
        most_populous.select("name", "lat", "lon"),
        "name",
    )
    sorted_towns = sort_array(collect_set(struct("name", "lat", "lon")))
    pairs = (
        towns.groupBy("fetch_id")
        .agg(sorted_towns.alias("towns"))
        .select("*", posexplode("towns").alias("place", "a"))
        .withColumn("b", explode(F.slice("towns", col("place") + 2, n_towns)))
    )
    return pairs.select(
        "fetch_id",
        col("a.name").alias("city_a"),
        col("b.name").alias("city_b"),
        distance_km(*map(col, ("a.lat", "a.lon", "b.lat", "b.lon"))).alias("km"),
    )
