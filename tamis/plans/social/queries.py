"""Feed, thread and ranking queries over the `posts` and `friendships` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.graphs import compute_tree_sizes
from tamis.plans.social import feeds
from tamis.plans.social.posts import rank_posts_by_priority
from tamis.sources.tables import read_table


def _read_social_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(
        spark, data_dir, "friendships"
    )


def friend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed of every user."""
    return feeds.build_full_feeds(*_read_social_tables(spark, data_dir))


def most_replied_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts with the most direct replies in each user's feed."""
    return feeds.top_replied_posts(*_read_social_tables(spark, data_dir))


def most_liked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most liked posts in each user's feed."""
    return feeds.top_liked_posts(*_read_social_tables(spark, data_dir))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct reply count, total reply count and thread depth of each original post."""
    sizes = compute_tree_sizes(read_table(spark, data_dir, "posts"))
    return sizes.toDF("post_id", "direct_replies", "total_replies", "depth")


def posts_priority_sort(
    spark: SparkSession, data_dir: str, prefix: str = "x"
) -> DataFrame:
    """Rank all posts by text, with those that start with `prefix` first."""
    return rank_posts_by_priority(read_table(spark, data_dir, "posts"), prefix)
