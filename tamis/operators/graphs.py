"""Shortest paths in directed graphs and reply tree sizes. Every iteration is materialized."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tamis.operators.joins import skew_aware_join
from tamis.workspace import (
    SizedDataFrame,
    as_table,
    materialize,
    materialize_with_metrics,
    measure,
)

_ITERATIONS_PER_TABLE = 9
_POINTER_BYTES = 48


def shortest_hops_from(
    edges: DataFrame, sources: DataFrame, max_depth: int
) -> DataFrame:
    """Return each `node` within `max_depth` edges of a source, with its minimum number of `hops`.

    `edges` has `src` and `dst` columns; `sources` has a single column. The search is
    breadth-first, so each iteration follows only the outgoing edges of the current frontier.
    """
    adjacency = materialize(edges.select(col("src").alias("node"), "dst"))
    frontier = measure(sources.toDF("node").distinct())
    visited = frontier.rows.withColumn("hops", lit(0))
    for hops in range(1, max_depth + 1):
        out_edges = skew_aware_join(adjacency, frontier, "node", "left_semi")
        neighbors = out_edges.select(col("dst").alias("node")).dropna().distinct()
        frontier = measure(neighbors.join(visited, "node", "left_anti"))
        if frontier.n_rows == 0:
            break
        visited = visited.union(frontier.rows.withColumn("hops", lit(hops)))
    return visited


def shortest_hops_to(edges: DataFrame, targets: DataFrame, max_depth: int) -> DataFrame:
    """Return each node that reaches a target within `max_depth` edges, using one reverse search."""
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    return shortest_hops_from(reversed_edges, targets, max_depth)


def count_children(nodes: DataFrame) -> DataFrame:
    """Count the `children` of each `id` that is referenced as a `parent_id`."""
    children = nodes.filter(col("parent_id").isNotNull())
    return children.groupBy(col("parent_id").alias("id")).agg(
        count("*").alias("children")
    )


def compute_tree_sizes(nodes: DataFrame) -> DataFrame:
    """Compute `children`, `descendants` and `depth` for each root of an `id, parent_id` forest.

    Leaves are aggregated into their parent's child count up front, so only internal nodes are
    traversed. Nodes under a missing parent or in a cycle are excluded.
    """
    internal_nodes = materialize(
        nodes.select("id", "parent_id").join(count_children(nodes), "id")
    )
    trees = _find_roots(internal_nodes).groupBy(col("above").alias("id"))
    sizes = trees.agg(
        F.max(when(col("steps") == 0, col("children"))).alias("children"),
        F.sum("children").alias("descendants"),
        (F.max("steps") + 1).cast("int").alias("depth"),
    )
    roots = nodes.filter(col("parent_id").isNull()).select("id")
    return roots.join(sizes, "id", "left").fillna(0)


def _find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root (`above`) and its distance (`steps`) in log2(depth) iterations.

    Uses pointer jumping: each iteration replaces a node's pointer with its target's pointer.
    Tree depths are contiguous, so if an iteration resolves no new nodes, the remaining ones
    cannot reach a root, e.g. because of a cycle.
    """
    is_root = col("parent_id").isNull()
    pointers = nodes.select(
        "id",
        "children",
        coalesce("parent_id", "id").alias("above"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("rooted"),
    )
    resolved = pointers.filter("rooted")
    pending = pointers.filter("NOT rooted")
    n_nodes = nodes.count()
    for iteration in itertools.count(1):
        if iteration % _ITERATIONS_PER_TABLE == 0:
            # Reset the size estimate. Checkpoints preserve it and every self-join squares it,
            # until the arithmetic on the estimate alone takes minutes.
            pointers = as_table(resolved.union(pending))
            resolved = pointers.filter("rooted")
            pending = pointers.filter("NOT rooted")
        targets = resolved.union(pending).select(
            col("id").alias("above"), struct("above", "steps", "rooted").alias("target")
        )
        sized_targets = SizedDataFrame(targets, n_nodes, n_nodes * _POINTER_BYTES)
        updated = skew_aware_join(
            pending, sized_targets, "above", "left", spread_by=["id"]
        )
        updated = updated.filter("target IS NOT NULL").select(
            "id",
            "children",
            "target.above",
            (col("steps") + col("target.steps")).alias("steps"),
            "target.rooted",
        )
        updated, counts = materialize_with_metrics(
            updated, all=count("*"), rooted=count_if("rooted")
        )
        resolved = resolved.union(updated.filter("rooted"))
        pending = updated.filter("NOT rooted")
        if counts["rooted"] in (0, counts["all"]):
            return resolved
