"""Build the link graph of a stored wiki and compute shortest path lengths in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, when

from tamis.operators.graphs import shortest_hops_from, shortest_hops_to
from tamis.operators.pages import with_link_targets
from tamis.plans.web.responses import get_latest_fetches, filter_successful
from tamis.sources.tables import create_literal_df

ARTICLE_PATH = "/wiki/"


def extract_article_links(fetches: DataFrame, site_url: str) -> DataFrame:
    """Extract distinct `src, dst` links between articles from the latest version of each page.

    Relative links containing a colon point to categories or other special pages and are excluded.
    Pages are reduced to their link targets before the only shuffle.
    """
    pages = filter_successful(fetches, "wiki").select(
        "url", "fetched_at", "fetch_id", "body"
    )
    latest_pages = get_latest_fetches(with_link_targets(pages, "body", "targets"))
    href = col("href")
    is_relative = href.startswith(ARTICLE_PATH) & ~href.contains(":")
    dst = when(is_relative, concat(lit(site_url), href)).otherwise(href)
    links = (
        latest_pages.withColumn("href", explode("targets"))
        .select("url", dst)
        .toDF("src", "dst")
    )
    return links.filter(col("dst").startswith(site_url + ARTICLE_PATH)).distinct()


def _stored_page_urls(fetches: DataFrame) -> DataFrame:
    return filter_successful(fetches, "wiki").select("url").distinct()


def _urls_to_df(fetches: DataFrame, urls: Sequence[str]) -> DataFrame:
    return create_literal_df(
        fetches.sparkSession, [(url,) for url in urls], "url string"
    )


def compute_hops_to_target(
    fetches: DataFrame, site_url: str, target: str, max_depth: int
) -> DataFrame:
    """Return each stored page with its minimum `hops` to the target, or null beyond `max_depth`."""
    distances = shortest_hops_to(
        extract_article_links(fetches, site_url),
        _urls_to_df(fetches, [target]),
        max_depth,
    )
    return _stored_page_urls(fetches).join(
        distances.withColumnRenamed("node", "url"), "url", "left"
    )


def find_reachable_pages(
    fetches: DataFrame, site_url: str, start_urls: Sequence[str], max_depth: int
) -> DataFrame:
    """Return each URL within `max_depth` links of a start URL, with `hops` and a `stored` flag."""
    reachable = shortest_hops_from(
        extract_article_links(fetches, site_url),
        _urls_to_df(fetches, start_urls),
        max_depth,
    )
    stored_pages = _stored_page_urls(fetches).withColumn("stored", lit(True))
    return (
        reachable.withColumnRenamed("node", "url")
        .join(stored_pages, "url", "left")
        .fillna(False)
    )
