"""Tests for functional dependency discovery, keys, constraints and normalization."""

import itertools
import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import rand

from tamis.operators import dependencies
from tamis.operators.constraints import (
    ForeignKey,
    NotNull,
    PrimaryKey,
    check_constraints,
)
from tamis.operators.dependencies import FunctionalDependency
from tamis.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from tamis.operators.normalization import decompose, find_approximate_dependencies
from tamis.plans.profiling.normal_form import write_normalized_tables
from tamis.plans.profiling.queries import normalize_by_discovery
from tamis.sources.tables import create_literal_df, read_table
from tests.support import (
    FAST_HYPOTHESIS_SETTINGS,
    assert_rows_equal,
    data_dir,
    settings,
    measure_shuffle_bytes,
)

CELL_STRATEGY = st.sampled_from([None, "", "x", "X"])


def _dependency_holds(rows, lhs, rhs):
    pairs = itertools.combinations([dict(zip("abcd", row)) for row in rows], 2)
    return all(
        p[rhs] == q[rhs] for p, q in pairs if all(p[name] == q[name] for name in lhs)
    )


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY),
        max_size=12,
    )
)
def test_discover_dependencies_matches_brute_force(spark, rows):
    column_sets = dependencies.enumerate_column_sets("abcd", 3)
    valid_fds = [
        (lhs, rhs)
        for lhs in column_sets
        for rhs in "abcd"
        if rhs not in lhs and _dependency_holds(rows, lhs, rhs)
    ]
    expected = [
        (
            ",".join(lhs),
            rhs,
            len(lhs),
            not any(r == rhs and set(s) < set(lhs) for s, r in valid_fds),
        )
        for lhs, rhs in valid_fds
    ]
    df = create_literal_df(spark, rows, "a string, b string, c string, d string")
    assert_rows_equal(dependencies.discover_dependencies(df), expected)


@pytest.fixture
def discounts(spark):
    """Discount rows in which cru determines wine type and (wine type, client) determines discount."""
    wine_types = {"Chenas": "red", "Medoc": "red", "Riesling": "white"}
    rates = {
        ("red", 1): 3,
        ("red", 2): 5,
        ("red", 3): 5,
        ("white", 1): 3,
        ("white", 2): 4,
        ("white", 3): 4,
    }
    rows = [
        (cru, wine_type, n, rates[wine_type, n])
        for cru, wine_type in wine_types.items()
        for n in (1, 2, 3)
    ]
    return create_literal_df(
        spark, rows * 2, "cru string, `wine type` string, client int, discount int"
    )


def test_compute_attribute_closures(discounts):
    closures_df = dependencies.compute_attribute_closures(
        discounts, [("cru",), ("client",)]
    )
    assert_rows_equal(
        closures_df, [("cru", "cru"), ("cru", "wine type"), ("client", "client")]
    )


def test_discover_keys_returns_all_superkeys(discounts):
    assert_rows_equal(
        dependencies.discover_keys(discounts, max_width=4),
        [
            ("client,cru", 2, True),
            ("client,cru,discount", 3, False),
            ("client,cru,wine type", 3, False),
            ("client,cru,discount,wine type", 4, False),
        ],
    )


def test_candidate_key_is_minimal_superkey(discounts):
    assert_rows_equal(
        dependencies.check_keys(
            discounts, [("cru",), ("cru", "client"), ("cru", "client", "discount")]
        ),
        [
            ("cru", 3, 9, False, False),
            ("cru,client", 9, 9, True, True),
            ("cru,client,discount", 9, 9, True, False),
        ],
    )


def test_key_is_not_minimal_with_single_distinct_row(spark):
    df = create_literal_df(spark, [(1, 2), (1, 2)], "a int, b int")
    assert_rows_equal(dependencies.check_keys(df, [("a",)]), [("a", 1, 1, True, False)])


def test_check_dependencies_treats_null_as_value_in_lhs_and_rhs(spark):
    df = create_literal_df(
        spark, [(None, 1, None), (None, None, 1), (1, 2, 2)], "k int, a int, b int"
    )
    result_df = dependencies.check_dependencies(
        df, [FunctionalDependency(("k",), ("a", "b"))]
    )
    assert_rows_equal(result_df, [("k", "a,b", 2, 1, False)])


def test_discover_keys_normalizes_signed_zeros_and_nans(spark):
    rows = [(1, 0.0), (1, -0.0), (2, math.nan), (2, -math.nan)]
    df = create_literal_df(spark, rows, "k int, v double").coalesce(1)
    assert_rows_equal(
        dependencies.discover_keys(df, 1), [("k", 1, True), ("v", 1, True)]
    )


def test_check_constraints_counts_violating_rows(spark):
    tables = {
        "child": create_literal_df(
            spark, [(1, 1), (1, 9), (1, 9), (2, None)], "id int, ref int"
        ),
        "parent": create_literal_df(spark, [(1,), (1,)], "ref int"),
        "empty": create_literal_df(spark, [], "id int"),
    }
    constraints = [
        PrimaryKey("child", ("id",)),
        ForeignKey("child", ("ref",), "parent"),
        NotNull("child", ("ref",)),
        PrimaryKey("empty", ("id",)),
    ]
    assert_rows_equal(
        check_constraints(tables, constraints),
        [
            ("child", "primary_key", "id", 4, 3, False),
            ("child", "foreign_key", "ref", 4, 2, False),
            ("child", "not_null", "ref", 4, 1, False),
            ("empty", "primary_key", "id", 0, 0, True),
        ],
    )


def test_decomposition_finds_transitive_and_composite_dependencies(spark):
    rng = random.Random(0)
    fees = {(shop, size): rng.randrange(7) for shop in range(8) for size in range(6)}
    rows = []
    for trip_id in range(3000):
        car, shop, size = rng.randrange(120), rng.randrange(8), rng.randrange(6)
        rows.append(
            (
                trip_id,
                car,
                f"model {car % 20}",
                f"make {car % 4}",
                shop,
                size,
                fees[shop, size],
            )
        )
    violating_rows = [
        (-1, 0, "misspelt", "make 0", 0, 0, fees[0, 0]),
        (-2, None, "model 1", None, 0, 0, 99),
    ]
    rows += [*violating_rows, rows[0], (None,) * 7]
    schema = "trip int, car int, model string, make string, shop int, size int, fee int"

    decomposition = decompose(create_literal_df(spark, rows, schema))
    assert {d.key: d.attributes for d in decomposition.dimensions} == {
        ("car",): ["model"],
        ("model",): ["make"],
        ("shop", "size"): ["fee"],
    }
    assert decomposition.facts.columns == ["trip", "car", "shop", "size"]
    assert_rows_equal(decomposition.exceptions, violating_rows)
    assert_rows_equal(decomposition.restore(), rows)


@pytest.mark.parametrize("n_rows", [100, 10_000])
def test_finds_approximate_dependency_regardless_of_row_count(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id % 7 AS k", "if(id % 50 = 0, -id - 1, id % 7) AS v"
    )
    assert FunctionalDependency(("k",), ("v",)) in find_approximate_dependencies(
        df, [("k",)], 0.1
    )


def test_discovery_ignores_row_order_partitions_and_batch_size(spark):
    clustered_df = spark.range(200_000).selectExpr(
        "if(id < 40000, 0, id DIV 4) AS k",
        "if(id < 12000, -id, if(id < 40000, 0, id DIV 4)) AS v",
    )
    expected = {FunctionalDependency(("k",), ("v",)): pytest.approx(11_999 / 159_999)}
    assert find_approximate_dependencies(clustered_df, [("k",)], 0.1) == expected
    shuffled_df = clustered_df.orderBy(rand(1)).repartition(3)
    for batch_size in ("500", "100000"):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert find_approximate_dependencies(shuffled_df, [("k",)], 0.1) == expected


def test_finds_approximate_dependency_regardless_of_other_columns(spark):
    purchases_df = read_table(spark, data_dir("sf0.1"), "wine_purchases")
    fds = find_approximate_dependencies(
        purchases_df.select("nb", "nom", "prenom", "type"), [("nb",)], 0.1
    )
    assert sorted(rhs for _, (rhs,) in fds) == ["nom", "prenom", "type"]


def test_empty_table_is_not_decomposed(spark, warehouse):
    report_df = write_normalized_tables(
        warehouse, "t", create_literal_df(spark, [], "a int, b string")
    )
    assert_rows_equal(
        report_df.select("role", "table_columns", "n_rows"),
        [("facts", "a,b", 0), ("exceptions", "a,b", 0)],
    )


def test_purchases_normalize_into_wines_clients_places_and_sales(spark):
    report_df = normalize_by_discovery(spark, data_dir("sf0.001")).filter(
        "role != 'exceptions'"
    )
    assert_rows_equal(
        report_df.select("key_columns", "table_columns"),
        [
            ("", "nv,dates,lieu,qte,nb"),
            ("nv", "nv,cru,degre,mill"),
            ("nb", "nb,nom,prenom,type"),
            ("lieu", "lieu,region"),
        ],
    )


def test_false_dependencies_on_high_cardinality_key_avoid_full_shuffle(spark):
    noise_exprs = [f"xxhash64(id, {n}) AS noise_{n}" for n in range(8)]
    df = spark.range(60_000, numPartitions=3).selectExpr(
        "id", "id % 20000 AS k", "if(id < 400, -1, id % 20000) AS v", *noise_exprs
    )
    fds, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_approximate_dependencies(df, [("id",), ("k",)], 0.1)
    )
    assert fds == {FunctionalDependency(("k",), ("v",)): 400 / 40_000}
    assert shuffle_bytes < 200 * 60_000


def test_wide_rows_are_not_shuffled_when_dimension_exceeds_broadcast_threshold(spark):
    df = spark.range(20_000).selectExpr(
        "sha2(string(id), 256) AS note",
        "id % 2000 AS k",
        "if(id = 7, -1, id % 50) AS v",
    )
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONFIG_KEY: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        decomposition = decompose(df, max_width=1)
        violating_rows, shuffle_bytes = measure_shuffle_bytes(
            spark, decomposition.exceptions.collect
        )
    assert [(row.k, row.v) for row in violating_rows] == [(7, -1)]
    assert shuffle_bytes == 0


def test_check_keys_shuffles_full_rows_once_for_multiple_keys(spark):
    df = spark.range(20_000).selectExpr(
        "id", "id % 100 AS a", "id DIV 100 AS b", "sha2(string(id), 512) AS note"
    )
    keys = [("id",), ("a", "b"), ("id", "a"), ("a",)]
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: dependencies.check_keys(df, keys)
    )
    assert_rows_equal(
        result_df,
        [
            ("id", 20_000, 20_000, True, True),
            ("a,b", 20_000, 20_000, True, True),
            ("id,a", 20_000, 20_000, True, False),
            ("a", 100, 20_000, False, False),
        ],
    )
    assert shuffle_bytes < 2 * 128 * 20_000
