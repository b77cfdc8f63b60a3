"""Cluster near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the plane
spill into both children (Liu, Moore, Gray and Yang, 2004). Vectors are compared exactly within
each leaf, and the matches from all trees are merged. The planes pass through the origin and are
derived from the seed, so no tree is stored and recall for a pair depends only on its angle and
the tree depth: each level separates a pair at the threshold with a probability of about 2%.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    hypot,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tamis.llm.arrays import sizes_to_offsets, mix64
from tamis.llm.components import (
    connected_components,
    find_local_components,
    with_component_id,
)
from tamis.llm.corpus import deduplicate_by_key
from tamis.llm.expressions import let
from tamis.operators.joins import skew_aware_join
from tamis.workspace import as_table, materialize, repartition_small_input

_N_PROJECTIONS = 1024
# A node id stores the tree index from this bit up. The lower bits hold a 1 followed by the path.
_TREE_SHIFT = 48
_MAX_DEPTH = 40


class ForestConfig(NamedTuple):
    """Parameters of the spill tree forest.

    `spill` is the overlap on each side of a split, as a fraction of the distance between unit
    vectors at the threshold. Tree depth is chosen so that leaves average `leaf_size` vectors.
    Leaves larger than `tile_size` are split into tiles and still compared exhaustively.
    """

    n_trees: int = 8
    spill: float = 0.4
    leaf_size: int = 256
    tile_size: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each `vec_id` with its match count `n_links`, `component_id` and `kept` flag.

    Vectors with the same `label` and dimension match if they share a leaf and their cosine
    similarity, in double precision, is at least `min_cosine`. The smallest id in a component is
    its `component_id` and is kept. Matches are counted in the tasks that find them, so the full
    list of pairs is never materialized.

    A row never matches if its label is null or its `embedding` is null, empty, all zeros or has a
    null or non-finite element. Identical vectors match each other. Rows with the same `vec_id` are
    deduplicated to the greatest one. Rows with a null `vec_id` never match, get a null component
    and are kept. Other columns are ignored, and empty input produces an empty result.
    """
    rows = deduplicate_by_key(embeddings, "vec_id", "label", "embedding")
    digests = [xxhash64(lit(salt), "label", "embedding") for salt in range(2)]
    rows = rows.withColumn("copy_key", when(_is_valid_embedding(), array(digests)))
    points = (
        repartition_small_input(rows)
        .filter(col("copy_key").isNotNull())
        .groupBy("copy_key")
    )
    points = points.agg(
        F.min("vec_id").alias("point"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("label", "embedding")),
    )
    points = as_table(points.withColumn("length", size("embedding")))

    tiles = _assign_tiles(points, min_cosine, forest).groupBy(
        "family", "leaf", "row_part", "column_part"
    )
    matches = tiles.applyInArrow(
        lambda tile: _find_tile_matches(tile, min_cosine),
        "point long, root long, n_links long",
    )
    matches = materialize(matches)
    duplicate_counts = points.select(
        "point", (col("copies") - 1).alias("n_links"), "copy_key"
    )
    totals = duplicate_counts.unionByName(
        matches.drop("root"), allowMissingColumns=True
    ).groupBy("point")
    totals = totals.agg(
        F.sum("n_links").alias("n_links"), F.max("copy_key").alias("copy_key")
    )
    totals = with_component_id(
        totals, "point", connected_components(matches.select("point", "root"))
    )

    rows = rows.select("vec_id", "copy_key")
    component = coalesce("component_id", "vec_id")
    return skew_aware_join(
        rows, totals, "copy_key", "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    return (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )


def _build_vector_groups(
    points: DataFrame, leaf_size: int, overlap: float
) -> DataFrame:
    """Return a group id (`family`) and tree `depth` for each label and dimension.

    Vectors that point in similar directions are separated less often and need deeper trees.
    """
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    unit_vector = let(
        norm, lambda magnitude: transform("embedding", lambda x: x / magnitude)
    )
    coordinates = points.select("label", "length", "point", posexplode(unit_vector))
    means = coordinates.groupBy("label", "length", "pos").agg(
        avg("col").alias("mean"), count("*").alias("n"), F.min("point").alias("family")
    )
    mean_cosine = least(F.sum(col("mean") ** 2), lit(0.8))
    spill_prob = min(math.erf(overlap / math.sqrt(2)), 0.2)
    collision_prob = (1 - acos(mean_cosine) / math.pi) * (1 + spill_prob)
    depth = ceil(log(leaf_size / F.max("n")) / log(collision_prob))
    return means.groupBy("label", "length").agg(
        F.min("family").alias("family"), least(depth, lit(_MAX_DEPTH)).alias("depth")
    )


def _assign_tiles(
    points: DataFrame, min_cosine: float, forest: ForestConfig
) -> DataFrame:
    """Assign each point to leaves and replicate it to every tile that covers its `part` of a leaf."""
    overlap = forest.spill * math.sqrt(2 - 2 * min_cosine)

    @arrow_udf("array<long>")
    def assign_leaves_udf(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        return _assign_leaves(vectors, depths.to_numpy(), overlap, forest)

    groups = _build_vector_groups(points, forest.leaf_size, overlap)
    assigned = skew_aware_join(points, groups, ["label", "length"], spread_by=["point"])
    assigned = assigned.withColumn("leaves", assign_leaves_udf("embedding", "depth"))
    assigned = as_table(
        assigned.select("family", "point", "copies", "embedding", "leaves")
    )
    leaf_points = assigned.withColumn("leaf", explode("leaves"))
    n_parts = ceil(count("*") / forest.tile_size).alias("n_parts")
    large_leaves = (
        leaf_points.groupBy("family", "leaf").agg(n_parts).filter("n_parts > 1")
    )
    n_parts = coalesce("n_parts", lit(1))
    return (
        skew_aware_join(
            leaf_points, large_leaves, ["family", "leaf"], "left", spread_by=["point"]
        )
        .withColumn("part", pmod(xxhash64("point"), n_parts))
        .withColumn("other_part", explode(sequence(lit(0), n_parts - 1)))
        .withColumn("row_part", least("part", "other_part"))
        .withColumn("column_part", greatest("part", "other_part"))
        .drop("n_parts", "other_part")
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaves(
    vectors: pa.Array, depths: np.ndarray, overlap: float, forest: ForestConfig
) -> pa.Array:
    """Return the leaf ids for each vector, traversing every tree level by level."""
    dims = pc.list_value_length(vectors).to_numpy()
    leaf_rows, leaves = [], []
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        unit_vectors = _normalize_rows(vectors.take(rows))
        directions = np.random.default_rng(forest.seed).standard_normal(
            (_N_PROJECTIONS, dim)
        )
        for tree in range(forest.n_trees):
            active = np.arange(len(rows))
            paths = np.ones(len(rows), np.uint64)
            level = 0
            while len(active):
                nodes = paths | tree << _TREE_SHIFT
                is_leaf = depths[rows[active]] <= level
                leaf_rows.append(rows[active[is_leaf]])
                leaves.append(nodes[is_leaf])
                projection = np.einsum(
                    "ij,ij->i",
                    unit_vectors[active],
                    directions[mix64(nodes) % _N_PROJECTIONS],
                )
                left = ~is_leaf & (projection < overlap)
                right = ~is_leaf & (projection >= -overlap)
                active = np.append(active[left], active[right])
                level = level + 1
                paths = np.append(2 * paths[left], 2 * paths[right] + 1)
    leaf_rows = np.concatenate(leaf_rows)
    leaves = np.concatenate(leaves).view(np.int64)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(leaf_rows)), leaves[np.argsort(leaf_rows)]
    )


def _find_tile_matches(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the matched points in a tile, counting each pair only in its first shared leaf."""
    points, copies, part = (
        tile[name].to_numpy() for name in ("point", "copies", "part")
    )
    rows = np.flatnonzero(part == tile["row_part"][0].as_py())
    columns = np.flatnonzero(part == tile["column_part"][0].as_py())
    unit_vectors = _normalize_rows(tile["embedding"])
    is_match = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
    if np.array_equal(rows, columns):
        is_match = np.triu(is_match, 1)
    if is_match.any():
        leaves = pc.list_flatten(tile["leaves"]).to_numpy()
        is_earlier = leaves < tile["leaf"][0].as_py()
        leaf_ids, leaf_indices = np.unique(leaves[is_earlier], return_inverse=True)
        membership = np.zeros((len(tile), len(leaf_ids)), np.float32)
        membership[
            pc.list_parent_indices(tile["leaves"]).to_numpy()[is_earlier], leaf_indices
        ] = 1
        is_match &= membership[rows] @ membership[columns].T == 0
    row, column = np.nonzero(is_match)
    left, right = rows[row], columns[column]
    n_links = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    roots = points[find_local_components(len(tile), left, right)]
    result = pa.table(
        {"point": points, "root": roots, "n_links": n_links.astype(np.int64)}
    )
    return result.filter(n_links > 0)
