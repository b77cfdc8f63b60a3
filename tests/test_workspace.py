"""Tests for checkpointing, size measurement and repartitioning of intermediate results."""

from types import SimpleNamespace

import pytest

from tamis import workspace
from tamis.sources.tables import create_literal_df, read_table
from tests.support import data_dir, get_physical_plan


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.make_temp_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    materialized_df = workspace.materialize(spark.range(3))
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_measure_counts_string_size_in_bytes(spark):
    stats = workspace.measure(
        create_literal_df(spark, [(1, "é" * 500), (2, None)], "n int, s string")
    )
    assert stats.n_rows == 2 and 1000 < stats.n_bytes < 1100


def test_measure_returns_zeros_for_empty_dataframe(spark):
    assert workspace.measure(spark.range(5).filter("id < 0"))[1:] == (0, 0)


def test_repartitions_only_input_with_few_files(spark, tmp_path):
    posts_df = read_table(spark, data_dir("sf0.001"), "posts")
    assert "Exchange" in get_physical_plan(workspace.repartition_small_input(posts_df))
    posts_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/many"
    )
    assert "Exchange" not in get_physical_plan(
        workspace.repartition_small_input(spark.read.parquet(f"{tmp_path}/many"))
    )
