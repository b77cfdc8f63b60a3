"""Tests for spill-tree embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tamis.llm import expected_sql, queries
from tamis.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tamis.sources.tables import create_literal_df
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

SCHEMA = "vec_id long, embedding array<double>, label int"


def _make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each input vector, return a random unit vector with the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.embedding_dedup(spark, input_dir),
        expected_sql.EMBEDDING_DEDUP,
        input_dir,
    )


@pytest.mark.parametrize("lean", [0, 1], ids=["centred", "leaning one way"])
def test_deep_trees_and_tiled_leaves_find_each_pair_once(spark, lean):
    rng = np.random.default_rng(lean)
    base = rng.standard_normal((600, 32)) + lean
    dense_cluster = _make_vectors_at_cosine(rng, np.tile(base[0], (300, 1)), 0.99)
    above_threshold = _make_vectors_at_cosine(rng, base[:200], 0.9801)
    below_threshold = _make_vectors_at_cosine(rng, base[200:400], 0.9799)
    vectors = np.vstack(
        [
            base,
            3 * above_threshold,
            below_threshold,
            dense_cluster,
            np.tile(dense_cluster[:2], (40, 1)),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]

    df = create_literal_df(spark, zip(roots, vectors.tolist(), labels.tolist()), SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, 0.98, ForestConfig(leaf_size=40, tile_size=64)),
        expected,
    )


def test_handles_edge_case_vectors_labels_and_ids(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1.0, 2.0], 1),
    ]
    rows += [(4, [1.0, 2.0], 2), (5, [1.0, 2.0], None), (6, [1.0, 2.0], None)]
    rows += [(7, [1.0, 2.0, 0.0], 1), (8, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    singletons = [(n, 0, n, True) for n in [*range(4, 9), *range(100, 112), None]]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    )
    assert_rows_equal(
        actual, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)), []
    )
