"""Compare feeds, regional reports and the normalization audit with hand-computed results."""

import datetime

import pytest

from tamis.plans.health import regions
from tamis.plans.social import feeds
from tamis.plans.wine import schema
from tests.support import assert_rows_equal, make_lookup_table, make_raw_table


@pytest.fixture
def network(spark):
    """Posts and friendships: user 1 follows 2 (duplicated) and 3, 2 follows 3, and 1 has no followers."""
    follow_edges = [(1, 2), (1, 2), (1, 3), (2, 3), (None, 2), (4, None)]
    original_posts = [(10, 1, 99), (20, 2, 5), (21, 2, None), (30, 3, 5), (31, 3, 7)]
    replies = enumerate([20, 30, 30, 10, 40], start=40)
    posts = [
        {"id": n, "user_id": author, "likes": likes}
        for n, author, likes in original_posts
    ]
    posts += [
        {"id": n, "user_id": 2, "likes": 50, "parent_id": parent}
        for n, parent in replies
    ]
    friendships = [
        {"user_from": viewer, "user_to": author} for viewer, author in follow_edges
    ]
    return make_raw_table(spark, "posts", posts), make_raw_table(
        spark, "friendships", friendships
    )


def test_feed_contains_deduplicated_original_posts_from_followed_users(network):
    feed_df = feeds.build_full_feeds(*network).select("viewer", "post_id")
    assert_rows_equal(feed_df, [(1, 20), (1, 21), (1, 30), (1, 31), (2, 30), (2, 31)])


def test_top_replied_posts_counts_direct_replies(network):
    feed_df = feeds.top_replied_posts(*network).select(
        "viewer", "position", "post_id", "replies"
    )
    assert_rows_equal(feed_df, [(1, 1, 30, 2), (1, 2, 20, 1), (2, 1, 30, 2)])


def test_top_liked_posts_breaks_ties_by_id(network):
    feed_df = feeds.top_liked_posts(*network, k=2).select(
        "viewer", "position", "post_id"
    )
    assert_rows_equal(feed_df, [(1, 1, 31), (1, 2, 20), (2, 1, 31), (2, 2, 30)])


@pytest.fixture
def sheets(spark):
    """Regional lookup data: North has 200,000 inhabitants (half in Upland) and South has 50,000."""
    return make_lookup_table(
        spark,
        region_names=["Upland;North"],
        region_codes=["1;North", "2;North", "3;South"],
        population=["North;20 000;20000;20000;20000;20000", "Upland;100000;0;0;0;0"]
        + ["South;50000;0;0;0;0", "South;9;nc;9;9;9"],
        doctors=["North;100;50;1;1;1", "Upland;30;20;1;1;1", "South;100;50;1;1;1"],
        fees_general=[
            "01- Family;11- Upland;10;0;300;0;900",
            "01- Family;North;30;0;500;0;1100",
        ]
        + ["02- Night;North;10;0;200;0;400", "TOTAL;North;50;0;1000;0;2400"],
        fees_special=[
            "Eyes;South;5;0;100;0;600",
            "Ears;South;nc;0;1;0;1",
            "Eyes;Moon;1;0;1;0;1",
        ],
    )


def test_fees_are_aggregated_by_region_with_subtotals(sheets):
    assert_rows_equal(
        regions.fees_by_region(sheets).drop("sheet", "population"),
        [
            ("North", "Family", False, 40, 800.0, 2000.0, 400.0, 20.0, 20.0),
            ("North", "Night", False, 10, 200.0, 400.0, 100.0, 20.0, 5.0),
            (
                "North",
                "Total Généralistes",
                True,
                50,
                1000.0,
                2400.0,
                500.0,
                20.0,
                25.0,
            ),
            ("South", "Eyes", False, 5, 100.0, 600.0, 200.0, 20.0, 10.0),
            ("South", "Total Spécialistes", True, 5, 100.0, 600.0, 200.0, 20.0, 10.0),
        ],
    )


def test_linear_regression_of_excess_fees_and_doctor_density(spark, sheets):
    excess_fees = [
        (1, 30.0),
        (2, 10.0),
        (3, 40.0),
        (3, -10.0),
        (3, float("nan")),
        (9, 1e6),
        (None, 1e6),
    ]
    claims = [
        {"ben_res_reg": region_code, "prs_dep_mnt": excess}
        for region_code, excess in excess_fees
    ]
    assert_rows_equal(
        regions.density_and_excess(
            make_raw_table(spark, "health_claims", claims), sheets
        ),
        [
            ("North", 200_000, 40.0, 100.0, 20.0, 0.2, 0.0, 20.0),
            ("South", 50_000, 30.0, 300.0, 60.0, 0.2, 0.0, 60.0),
        ],
    )


def test_audit_classifies_rejoin_outcome_of_each_purchase(spark, either_join):
    wines = [{"nv": 1, "cru": "Oak"}, {"nv": 2, "cru": "Elm"}, {"nv": 2, "cru": "Ash"}]
    base_record = {
        "nv": 1,
        "cru": "Oak",
        "nb": 1,
        "dates": datetime.date(1980, 1, 1),
        "lieu": "Dijon",
    }
    overrides = [{}, {"cru": "Fir"}, {"nv": 2}, {"nv": 9}, {"nb": 2, "type": "petit"}]
    overrides += [{"nb": 2, "type": "gros", "dates": None}]
    records = [
        {**base_record, **override, "qte": 1 << n}
        for n, override in enumerate(overrides)
    ]
    purchases_df = make_raw_table(spark, "wine_purchases", records)
    tables = schema.normalize(
        make_raw_table(spark, "wine_harvests", wines), purchases_df
    )
    assert_rows_equal(
        schema.audit_rejoin_outcomes(purchases_df, tables),
        [
            ("restored", 1, 1),
            ("altered", 1, 2),
            ("multiplied", 2, 20),
            ("unknown_wine", 1, 8),
            ("not_a_sale", 1, 32),
        ],
    )
