"""Tests for skew-aware joins and the relational operators built on them."""

import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from tamis.operators import joins, relational
from tamis.plans.products.queries import ip_currency_lookup
from tamis.plans.web.queries import rank_contributors
from tamis.sources.tables import create_literal_df
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    data_dir,
    get_physical_plan,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, either_join, how):
    left_df = create_literal_df(
        spark,
        [(1, 0)] * 30 + [(n % 7, n) for n in range(40)] + [(None, 1)],
        "k int, a int",
    )
    right_df = create_literal_df(
        spark, [(1, n) for n in range(9)] + [(2, 5), (None, 0), (9, 9)], "k int, b int"
    )
    assert_rows_equal(
        joins.skew_aware_join(left_df, right_df, "k", how),
        left_df.join(right_df, "k", how).collect(),
    )


def test_join_keys_match_across_integer_types(spark, either_join):
    left_df = create_literal_df(spark, [(1, n) for n in range(50)], "k int, a int")
    right_df = create_literal_df(spark, [(1, "one")], "k bigint, b string")
    assert joins.skew_aware_join(left_df, right_df, "k").count() == 50


def test_broadcasts_only_within_size_threshold(spark):
    left_df = spark.range(100)
    right_df = spark.range(100).withColumn("text", repeat(lit("x"), 100))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.skew_aware_join(left_df, right_df, "id")
    )
    with settings(spark, {joins.BROADCAST_BYTES_CONFIG_KEY: "4096"}):
        assert "SortMergeJoin" in get_physical_plan(
            joins.skew_aware_join(left_df, right_df, "id")
        )


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_hot_key_is_spread_across_partitions(spark, payload):
    facts_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", f"{payload} AS v"
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.skew_aware_join(facts_df, spark.range(30_000).toDF("k"), "k")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 9_000


def test_salts_are_deterministic_on_stage_recomputation(spark):
    facts_df = spark.range(0, 600, 1, 6).selectExpr("id % 2 AS k", "id")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        first_run, second_run = (
            joins.skew_aware_join(facts_df, spark.range(2).toDF("k"), "k")
            .select("id", spark_partition_id())
            .collect()
            for _ in range(2)
        )
    assert sorted(first_run) == sorted(second_run)


def test_salted_join_spreads_single_partition_hot_key_by_given_columns(spark):
    facts_df = spark.range(0, 8000, 1, 1).selectExpr("0L AS k", "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(
            facts_df, spark.range(99).toDF("k"), "k", spread_by=["id"]
        )
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 3000
        )


def test_join_supports_map_columns_on_both_sides(spark, either_join):
    left_df, right_df = (
        spark.range(9).selectExpr("1 AS k", f"map('a', id) AS {alias}")
        for alias in "xy"
    )
    assert (
        joins.skew_aware_join(left_df, right_df, "k").filter("x['a'] = y['a']").count()
        == 9
    )


def test_column_pruning_applies_to_both_join_strategies(spark, either_join):
    plan = get_physical_plan(ip_currency_lookup(spark, data_dir("sf0.001")))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<row_no:bigint,ip_address:string>"
    ]


def test_join_does_not_reparse_pages(spark, either_join):
    assert "ArrowEvalPython" not in get_physical_plan(
        rank_contributors(spark, data_dir("sf0.001"))
    )


def test_rejects_full_join_and_natural_join_without_common_columns(spark):
    with pytest.raises(ValueError):
        joins.skew_aware_join(spark.range(1), spark.range(1), "id", "full")
    with pytest.raises(ValueError):
        joins.natural_join(spark.range(1), spark.range(1).toDF("other"))


@pytest.mark.parametrize("excluded", [[], [1], [1, None]])
def test_null_aware_anti_join_matches_sql_not_in(spark, excluded):
    left_df = create_literal_df(spark, [(1,), (2,), (None,)], "k int")
    right_df = create_literal_df(spark, [(value,) for value in excluded], "k int")
    expected_df = spark.sql(
        "SELECT k FROM {a} WHERE k NOT IN (SELECT k FROM {b})", a=left_df, b=right_df
    )
    assert_rows_equal(
        joins.null_aware_anti_join(left_df, right_df, "k"), expected_df.collect()
    )


def test_map_codes_to_labels_applies_unknown_code_policy(spark):
    df = create_literal_df(spark, [("a", "z"), (None, "a")], "x string, y string")
    labels_df = create_literal_df(spark, [("a", "Alpha")], "code string, label string")
    assert_rows_equal(
        joins.map_codes_to_labels(df, ["x", "y"], labels_df),
        [("Alpha", None), (None, "Alpha")],
    )
    assert_rows_equal(
        joins.map_codes_to_labels(df, ["y"], labels_df, "keep"),
        [("a", "z"), (None, "Alpha")],
    )
    with pytest.raises(SparkRuntimeException, match="Unlisted code in y: z"):
        joins.map_codes_to_labels(df, ["y"], labels_df, "raise").collect()


@pytest.fixture
def bought(spark):
    pairs = [
        ("all", 1),
        ("all", 2),
        ("all", 3),
        ("twice", 1),
        ("twice", 1),
        ("unsure", None),
    ]
    return create_literal_df(spark, pairs, "who string, item int")


def test_relational_divide_counts_distinct_items(spark, bought):
    divisor_df = create_literal_df(spark, [(1,), (2,), (2,), (None,)], "item int")
    assert_rows_equal(
        relational.relational_divide(bought, divisor_df, "who", "item"), [("all", 2)]
    )
    assert_rows_equal(
        relational.relational_divide(bought, divisor_df.filter("false"), "who", "item"),
        [],
    )


def test_keys_with_all_values_ignores_duplicates(bought):
    assert_rows_equal(
        relational.keys_with_all_values(bought, "who", "item", [1, 2]), [("all",)]
    )


def test_keys_with_only_matches_requires_at_least_one_match(bought):
    assert_rows_equal(
        relational.keys_with_only_matches(bought, "who", col("item") == 1), [("twice",)]
    )


def test_update_where_preserves_row_count(spark, bought):
    keys_df = create_literal_df(spark, [("twice",), ("twice",), (None,)], "who string")
    updated_df = relational.update_where(
        bought, keys_df, "who", {"item": col("item") + 10}
    )
    assert_rows_equal(
        updated_df.filter("who != 'all'"),
        [("twice", 11), ("twice", 11), ("unsure", None)],
    )


def test_find_changed_values_excludes_new_keys_and_nulls(spark):
    old_df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "k int, v string"
    )
    new_df = create_literal_df(
        spark, [(1, "z"), (2, "b"), (3, "c"), (4, "d")], "k int, v string"
    )
    assert_rows_equal(
        relational.find_changed_values(old_df, new_df, "k", ["v"]), [(1, "a", "z")]
    )
