"""Rank posts and append new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit

from tamis.operators.ranking import with_global_row_number
from tamis.sources.warehouse import Warehouse


def rank_posts_by_priority(posts: DataFrame, prefix: str) -> DataFrame:
    """Assign each post a `position` by text, ranking posts that start with `prefix` first."""
    is_priority = coalesce(col("text").startswith(prefix), lit(False))
    flagged = posts.select("id", is_priority.alias("is_priority"), "text")
    return with_global_row_number(
        flagged, [desc("is_priority"), "text", "id"], drop=["text"]
    )


def append_posts(warehouse: Warehouse, table: str, batch: DataFrame) -> DataFrame:
    """Append posts, oldest first, with consecutive ids starting after the table's maximum id.

    Returns the batch with its `source_id` and `new_id`. Other columns are written unchanged.
    Only one writer may append to a table at a time.
    """
    max_id = warehouse.read(table).agg(F.max("id")).first()[0] or 0
    order_by = [asc_nulls_last("post_date"), "source_id"]
    new_posts = batch.withColumnRenamed("id", "source_id")
    numbered = with_global_row_number(new_posts, order_by, "new_id", start=max_id + 1)
    warehouse.insert(
        table, numbered.drop("source_id").withColumnRenamed("new_id", "id")
    )
    return numbered
