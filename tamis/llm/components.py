"""Connected components for skewed graphs, where one component may contain most of the nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from tamis.operators.joins import skew_aware_join
from tamis.workspace import SizedDataFrame, as_table_with_metrics

_FOREST_SCHEMA = "node long, root long, at_home boolean"
_EDGES_PER_TASK = 1 << 20
_LABEL_BYTES = 24


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node reachable over one task's edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(input_edges_df: DataFrame) -> SizedDataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no row.

    `input_edges_df` has two ID columns. Each iteration co-locates a node's edges to smaller nodes,
    contracts each partition into stars, and repoints every edge to its root's root (pointer
    jumping). Edges are partitioned by their larger endpoint and each task emits at most one edge
    per such endpoint, so a high-degree node's edges are never concentrated in a single task.
    """
    parallelism = input_edges_df.sparkSession.sparkContext.defaultParallelism
    stars_df = input_edges_df.toDF("node", "root").mapInArrow(
        _contract_to_stars, _FOREST_SCHEMA
    )
    edges_df, metrics = as_table_with_metrics(
        stars_df.drop("at_home"), links=count("*")
    )
    while metrics["links"]:
        n_tasks = max(parallelism, math.ceil(metrics["links"] / _EDGES_PER_TASK))
        forest_df, metrics = as_table_with_metrics(
            edges_df.repartition("node")
            .coalesce(n_tasks)
            .mapInArrow(_contract_to_stars, _FOREST_SCHEMA),
            links=count("*"),
            away=count_if(~col("at_home")),
        )
        size = metrics["links"], metrics["links"] * _LABEL_BYTES
        parents_df = (
            forest_df.filter("at_home").select("node", "root").toDF("root", "above")
        )
        joined_df = skew_aware_join(
            forest_df,
            SizedDataFrame(parents_df, *size),
            "root",
            "left",
            spread_by=["node"],
        )
        if not metrics["away"] and joined_df.filter(col("above").isNotNull()).isEmpty():
            return SizedDataFrame(forest_df.drop("at_home"), *size)
        edges_df = joined_df.select("node", coalesce("above", "root").alias("root"))
    return SizedDataFrame(edges_df, 0, 0)


def with_component_id(df: DataFrame, key: str, components: SizedDataFrame) -> DataFrame:
    """Add the `component_id` of the node in column `key`. Isolated nodes use their own ID."""
    labels = components._replace(rows=components.rows.toDF(key, "component_id"))
    labelled_df = skew_aware_join(df, labels, key, "left")
    return labelled_df.withColumn("component_id", coalesce("component_id", key))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars. `at_home` marks IDs in the input `node` column."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_components(len(nodes), left, right)]
    is_source = np.bincount(left, minlength=len(nodes)) > 0
    yield pa.record_batch({"node": nodes, "root": roots, "at_home": is_source}).filter(
        nodes != roots
    )
