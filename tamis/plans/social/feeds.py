"""Build feeds for all users from the original posts of the authors they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from tamis.operators.graphs import count_children
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranking import SortOrder, top_k_per_group

FEED_LENGTH = 10


def _follow_edges(friendships: DataFrame) -> DataFrame:
    """Return the distinct directed `viewer, author` edges."""
    edges = friendships.select(
        col("user_from").alias("viewer"), col("user_to").alias("author")
    )
    return edges.dropna().distinct()


def _original_posts(posts: DataFrame) -> DataFrame:
    originals = posts.filter("parent_id IS NULL AND user_id IS NOT NULL")
    return originals.withColumnsRenamed({"id": "post_id", "user_id": "author"})


def build_full_feeds(posts: DataFrame, friendships: DataFrame) -> DataFrame:
    """Return one row per viewer and post in their feed."""
    originals = _original_posts(posts).select("post_id", "author", "post_date")
    feeds = skew_aware_join(_follow_edges(friendships), originals, "author")
    return feeds.select("viewer", *originals.columns)


def _top_k_per_feed(
    candidates: DataFrame, friendships: DataFrame, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` candidate posts for each viewer.

    A post outside its author's top `k` cannot be in any viewer's top `k`. Pruning those first
    limits the join fan-out to `k` rows per edge, however many posts the author has.
    """
    top_per_author = top_k_per_group(candidates, ["author"], order_by, k).drop(
        "position"
    )
    feeds = skew_aware_join(_follow_edges(friendships), top_per_author, "author")
    top_per_viewer = top_k_per_group(feeds, ["viewer"], order_by, k)
    return top_per_viewer.select("viewer", "position", *candidates.columns)


def top_replied_posts(
    posts: DataFrame, friendships: DataFrame, k: int = FEED_LENGTH
) -> DataFrame:
    """Return each feed's top `k` posts by direct reply count, excluding posts with no replies."""
    reply_counts = count_children(posts).toDF("post_id", "replies")
    replied_posts = (
        _original_posts(posts).select("post_id", "author").join(reply_counts, "post_id")
    )
    return _top_k_per_feed(replied_posts, friendships, [desc("replies"), "post_id"], k)


def top_liked_posts(
    posts: DataFrame, friendships: DataFrame, k: int = FEED_LENGTH
) -> DataFrame:
    """Return each feed's top `k` posts by likes."""
    originals = _original_posts(posts).select("post_id", "author", "likes", "post_date")
    return _top_k_per_feed(
        originals, friendships, [desc_nulls_last("likes"), "post_id"], k
    )
