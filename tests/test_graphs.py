"""Tests for shortest-path hop counts and reply tree sizes."""

import random

from pyspark.sql.functions import spark_partition_id

from tamis.operators import graphs
from tamis.operators.graphs import (
    shortest_hops_from,
    shortest_hops_to,
    compute_tree_sizes,
)
from tamis.sources.tables import create_literal_df
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    assert_rows_equal,
    settings,
)


def _make_edges_df(spark):
    edges = [
        "ab",
        "ab",
        "aa",
        "bc",
        "cd",
        "ca",
        "de",
        "az",
        "zd",
        "ef",
        ("a", None),
        (None, "q"),
    ]
    return create_literal_df(spark, map(tuple, edges), "src string, dst string")


def _make_nodes_df(spark, names):
    return create_literal_df(spark, [(name,) for name in names], "name string")


def test_shortest_hops_from_returns_min_distance_within_max_depth(spark, either_join):
    hops_df = shortest_hops_from(_make_edges_df(spark), _make_nodes_df(spark, "a"), 3)
    assert_rows_equal(
        hops_df, [("a", 0), ("b", 1), ("z", 1), ("c", 2), ("d", 2), ("e", 3)]
    )


def test_shortest_hops_from_multiple_sources_including_unknown_node(spark):
    assert_rows_equal(
        shortest_hops_from(_make_edges_df(spark), _make_nodes_df(spark, "eex"), 99),
        [("e", 0), ("x", 0), ("f", 1)],
    )


def test_shortest_hops_to_target(spark):
    assert_rows_equal(
        shortest_hops_to(_make_edges_df(spark), _make_nodes_df(spark, "e"), 2),
        [("e", 0), ("d", 1), ("c", 2), ("z", 2)],
    )


def test_tree_sizes_with_deep_chain_cycles_and_orphans(spark):
    rng = random.Random(3)
    parents = {-1000: None, **{n: n - 1 for n in range(-999, 300)}}
    parents |= {
        n: rng.choice([None, 300, rng.randrange(300, n)]) for n in range(301, 700)
    }
    parents |= {
        300: None,
        900: 901,
        901: 902,
        902: 900,
        903: 902,
        910: 910,
        920: 999,
        921: 920,
    }

    depths_by_root = {node: [] for node, parent in parents.items() if parent is None}
    for node in parents:
        depth = 0
        while parents.get(node) is not None and depth <= len(parents):
            node, depth = parents[node], depth + 1
        if node in depths_by_root and depth:
            depths_by_root[node].append(depth)

    sizes_df = compute_tree_sizes(
        create_literal_df(spark, parents.items(), "id bigint, parent_id bigint")
    )
    assert_rows_equal(
        sizes_df,
        [
            (root, depths.count(1), len(depths), max(depths, default=0))
            for root, depths in depths_by_root.items()
        ],
    )


def test_find_roots_spreads_hot_ancestor_across_partitions(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id", "if(id = 0, NULL, 0L) parent_id", "1 children"
    )
    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        roots_df = graphs._find_roots(nodes_df)
        partition_sizes = [
            size for _, size in roots_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 7_000


def test_tree_sizes_for_root_without_children(spark):
    assert_rows_equal(
        compute_tree_sizes(
            create_literal_df(spark, [(1, None)], "id int, parent_id int")
        ),
        [(1, 0, 0, 0)],
    )
