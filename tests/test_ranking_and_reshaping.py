"""Tests for row numbering, top-k and reshaping operators."""

import random
from collections import Counter

from pyspark.sql.functions import col, desc, lit, sha1

from tamis.operators import ranking, reshaping
from tamis.operators.columns import with_columns_once
from tamis.sources.tables import create_literal_df
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_rows_equal,
    get_physical_plan,
    settings,
)


def test_global_row_number_is_consecutive_across_partitions(spark):
    rows = [(random.Random(n).choice([None, 1, 1, 1, 2, n]), n) for n in range(500)]
    df = create_literal_df(spark, rows, "value int, id int").repartition(5)
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = ranking.with_global_row_number(df, ["value", "id"], start=2**40)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered_df, [(*row, 2**40 + index) for index, row in enumerate(sorted_rows)]
    )


def test_global_row_number_on_empty_input(spark):
    assert_rows_equal(
        ranking.with_global_row_number(spark.range(3).filter("id < 0"), ["id"]), []
    )


def test_top_k_with_fewer_than_k_rows(spark):
    assert_rows_equal(ranking.top_k(spark.range(2), [desc("id")], 50), [(1, 1), (0, 2)])


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["key"], [desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_count_array_elements_avoids_shuffle(spark):
    arrays = [list("abacabaé"), ["x"], [], None, ["b", "b"]]
    df = create_literal_df(spark, enumerate(arrays), "id int, items array<string>")
    counts_df = reshaping.count_array_elements(df, ["id"], col("items"), "item")
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df,
        [
            (n, *pair)
            for n, items in enumerate(arrays)
            for pair in Counter(items).items()
        ],
    )


def test_multi_hot_encoding_and_flag_groups_cover_every_element(spark):
    df = create_literal_df(
        spark, [(1, ["b", "a.`c"]), (2, [])], "id int, items array<string>"
    )
    encoded_df = reshaping.multi_hot_encode(df, col("items"), "has_").drop("items")
    assert encoded_df.columns == ["id", "has_a.`c", "has_b"]
    assert_rows_equal(encoded_df, [(1, True, True), (2, False, False)])
    groups = reshaping.iter_flag_column_groups(df, col("items"), "has_", group_size=1)
    assert [df.select(group).columns for group in groups] == [["has_a.`c"], ["has_b"]]


def test_subtotals_distinguish_null_detail_from_total(spark):
    df = create_literal_df(
        spark,
        [("n", "a", 1), ("n", "a", 2), ("n", None, 4)],
        "k string, d string, v int",
    )
    assert_rows_equal(
        reshaping.with_subtotals(df, ["k"], "d", ["v"], lit("all")),
        [("n", "a", False, 3), ("n", None, False, 4), ("n", "all", True, 7)],
    )


def test_group_percentage_is_null_for_zero_total(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 3), ("a", None), ("z", 0)], "k string, v int"
    )
    assert_rows_equal(
        reshaping.with_group_percentage(df, ["k"], "v", "share"),
        [("a", 1, 25.0), ("a", 3, 75.0), ("a", None, None), ("z", 0, None)],
    )


def test_pivot_sum_round_trips_through_unpivot(spark):
    long_rows = [("k", "a", 1), ("k", "b", 2), ("m", "a", 3)]
    df = create_literal_df(spark, long_rows, "key string, name string, v int")
    wide_df = reshaping.pivot_sum(df, ["key"], "name", col("v"), {"a": "a", "b": "b"})
    assert_rows_equal(
        wide_df.unpivot("key", ["a", "b"], "name", "v").dropna(), long_rows
    )


def test_filter_does_not_recompute_expensive_column(spark):
    hashed_df = with_columns_once(spark.range(3), {"h": sha1(col("id").cast("string"))})
    assert (
        get_physical_plan(hashed_df.filter("h > 'a' AND h < 'c'")).count("sha1(") == 1
    )
