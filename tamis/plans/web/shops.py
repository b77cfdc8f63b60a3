"""Extract plans from pricing pages and beers from product pages."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    posexplode,
    substring_index,
    when,
)

from tamis.functions.html import find_after_label, find, find_all, extract_text
from tamis.functions.json import json_string
from tamis.functions.numbers import euros, parse_integer, quantity, rate
from tamis.functions.text import matches_fully
from tamis.operators.joins import skew_aware_join
from tamis.operators.pages import Record, extract_records, with_parsed_json
from tamis.plans.web.responses import get_latest_fetches, filter_successful

BEER_COLUMNS = ["name", "price", "volume_cl", "rating", "ebc_pct"]
VOLUME_LABEL = "Contenu"


def _null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def _first_word(text: str) -> Column:
    return _null_if_empty(substring_index(text, " ", 1))


def _parse_pricing_page(page: Element) -> Iterator[Record]:
    for plan in find_all(page, "div", "pricing-table"):
        title = find(find(plan, "div", "pricing-table-header"), "h2")
        price = find(plan, "span", "pricing-table-price")
        features = list(find_all(find(plan, "ul", "pricing-table-list"), "li"))
        yield [extract_text(element) for element in (title, price, *features[3:5])]


def extract_plans(fetches: DataFrame) -> DataFrame:
    """Extract one row per plan from each pricing page.

    Storage and database count are read from the plan's fourth and fifth features.
    """
    pages = filter_successful(fetches, "pricing").select("fetch_id", "body")
    fields = ["title", "price", "storage", "databases"]
    databases = _first_word("databases")
    return extract_records(
        pages, "body", _parse_pricing_page, fields, "plan_no"
    ).select(
        "fetch_id",
        "plan_no",
        _null_if_empty("title").alias("title"),
        _first_word("price").alias("price"),
        _first_word("storage").alias("storage"),
        when(matches_fully(databases, r"\d{1,9}"), databases.try_cast("int")).alias(
            "n_databases"
        ),
    )


def _parse_beer_page(page: Element) -> Iterator[Record]:
    stars = find(page, "div", "stars")
    ebc_scale = find(page, "div", "ebc")
    steps = list(find_all(ebc_scale, "div"))
    active_step = find(ebc_scale, "div", "active")
    yield (
        extract_text(find(page, "h1")),
        extract_text(find(page, "span", "price")),
        extract_text(find_after_label(page, "dt", VOLUME_LABEL)),
        None if stars is None else stars.get("data-percent"),
        None if active_step is None else str(steps.index(active_step)),
        str(len(steps)),
    )


def extract_beers(fetches: DataFrame) -> DataFrame:
    """Extract one record per product page.

    `ebc_pct` is the position of the active step on the EBC colour scale, as a percentage.
    """
    pages = filter_successful(fetches, "beer").select(
        "fetch_id", "url", "fetched_at", "body"
    )
    fields = ["name", "price", "volume", "rating", "step", "steps"]
    return extract_records(pages, "body", _parse_beer_page, fields).select(
        "fetch_id",
        "url",
        "fetched_at",
        _null_if_empty("name").alias("name"),
        euros("price").alias("price"),
        quantity("volume", "cl").alias("volume_cl"),
        parse_integer("rating", "int").alias("rating"),
        rate("step", col("steps").cast("int"), 100).alias("ebc_pct"),
    )


def resolve_beer_lists(fetches: DataFrame, shop_url: str) -> DataFrame:
    """Left join each search result to the details from its latest stored product page."""
    schema = "struct<items: array<variant>>"
    responses = with_parsed_json(
        filter_successful(fetches, "beer_list"), "body", schema, "sent"
    )
    search_results = responses.select("fetch_id", posexplode("sent.items")).select(
        "fetch_id",
        (col("pos") + 1).alias("item_no"),
        concat(lit(shop_url), json_string(col("col"), "$.contentReference")).alias(
            "url"
        ),
    )
    details = get_latest_fetches(extract_beers(fetches))
    details = details.select(
        "url", col("fetch_id").alias("detail_fetch_id"), *BEER_COLUMNS
    )
    return skew_aware_join(search_results, details, "url", "left")
