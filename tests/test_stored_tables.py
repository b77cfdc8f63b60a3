"""Tests for catalog tables, views, snapshots and updates."""

import datetime
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tamis.plans.health.claims import REGION_COLUMNS, ingest_claims, read_claim_lines
from tamis.plans.social.posts import append_posts
from tamis.plans.wine import clients, queries, schema
from tamis.sources.tables import create_literal_df, read_table
from tamis.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, data_dir, make_lookup_table, make_raw_table

SAMPLE_DATE = datetime.date(1983, 12, 31)


@pytest.fixture
def cellar(spark, warehouse):
    """Return a wine warehouse where client 1 bought 100 bottles, client 2 bought 101 and client 3 none."""
    sale = {"nv": 7, "dates": SAMPLE_DATE, "lieu": "Dijon"}
    purchases = [
        *(
            {**sale, "nb": 1, "type": "moyen", "qte": quantity}
            for quantity in (60, 60, -20, None)
        ),
        {**sale, "nb": 2, "type": "petit", "qte": 100},
        {**sale, "nb": 2, "type": "moyen", "qte": 1},
        {"nb": 3, "type": "petit", "qte": 500},
    ]
    harvests_df = make_raw_table(spark, "wine_harvests", [{"nv": 7, "cru": "Pommard"}])
    tables = schema.normalize(
        harvests_df, make_raw_table(spark, "wine_purchases", purchases)
    )
    for _ in range(2):
        schema.store_tables(warehouse, tables)
        clients.create_buyer_views(warehouse)
    return warehouse


def test_views_reflect_inserts_but_snapshots_do_not(spark, cellar):
    totals_view = clients.create_place_totals_view(cellar, 1983)
    cellar.store("frozen", cellar.read("non_buyers"))
    assert_rows_equal(cellar.read(totals_view), [("Dijon", "Pommard", 201)])

    cellar.insert(
        "vente",
        create_literal_df(
            spark, [(7, 3, SAMPLE_DATE, "Dijon", 4)], schema.SALES.schema
        ),
    )
    assert_rows_equal(cellar.read("non_buyers"), [])
    assert_rows_equal(cellar.read("buyers").select("nb"), [(1,), (2,), (2,), (3,)])
    assert_rows_equal(cellar.read(totals_view), [("Dijon", "Pommard", 205)])
    assert_rows_equal(cellar.read("frozen").select("nb"), [(3,)])


def test_append_to_snapshot_does_not_affect_source_view(spark, cellar):
    new_client_df = create_literal_df(
        spark,
        [("petit", 9, "B", "A")],
        "type string, nb int, prenom string, nom string",
    )
    for _ in range(2):
        combined_df = clients.snapshot_and_append(cellar, "non_buyers", new_client_df)
    assert_rows_equal(
        combined_df.select("origin", "nb", "nom"),
        [("copy", 3, None), ("copy", 9, "A"), ("view", 3, None)],
    )


def test_promotion_requires_over_100_bottles_and_is_idempotent(cellar):
    for _ in range(2):
        clients.promote(cellar, cellar.read("vente"))
        assert_rows_equal(
            cellar.read("good_buyers").select("nb", "type"),
            [(1, "moyen"), (2, "gros"), (2, "gros")],
        )


def test_failed_update_preserves_existing_rows_and_retry_succeeds(cellar):
    original_rows = cellar.read("client").collect()
    failing_expr = when(col("nb") == 3, raise_error("stopped")).otherwise("gros")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        cellar.rewrite("client", cellar.read("client").withColumn("type", failing_expr))
    assert_rows_equal(cellar.read("client"), original_rows)

    def simulate_new_session():
        cellar.drop_table("client")
        cellar.attach("client", schema.CLIENTS.schema)

    simulate_new_session()
    assert_rows_equal(cellar.read("client"), original_rows)
    clients.promote(cellar, cellar.read("vente"))
    simulate_new_session()
    assert cellar.read("client").filter("type = 'gros'").count() == 2


def test_describe_reads_catalog_metadata(spark, tmp_path):
    warehouse = Warehouse(spark, "described", f"{tmp_path}/it's here")
    warehouse.create_table("t", "a int DEFAULT 5, b string, c date", key=["c", "a"])
    assert_rows_equal(
        warehouse.describe(["t"]).drop("table_name", "not_null"),
        [
            (0, "a", "int", "5", 2),
            (1, "b", "string", None, 0),
            (2, "c", "date", None, 1),
        ],
    )
    warehouse.insert(
        "t",
        create_literal_df(spark, [(1, "x", SAMPLE_DATE)], "a int, b string, c date"),
    )
    warehouse.create_view("v", f"SELECT a FROM {warehouse.full_name('t')}")
    warehouse.drop_view("v")
    warehouse.drop_table("t")
    assert spark.sql("SHOW TABLES IN described").filter("NOT isTemporary").isEmpty()
    assert list((tmp_path / "it's here").rglob("*.parquet"))


def test_schema_report_lists_all_22_columns(spark):
    report_df = queries.wine_schema_report(spark, data_dir("sf0.001"))
    sales_schema_df = report_df.filter("table_name = 'vente'").select(
        "position", "column_name", "data_type", "key_position"
    )
    assert report_df.count() == 22
    assert_rows_equal(
        sales_schema_df,
        [
            (0, "nv", "bigint", 1),
            (1, "nb", "bigint", 2),
            (2, "dates", "date", 3),
            (3, "lieu", "string", 4),
            (4, "qte", "bigint", 0),
        ],
    )


def test_preview_returns_subset_of_table_rows(spark, rough_dir):
    preview_counts = Counter(queries.harvests_preview(spark, rough_dir).collect())
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        read_table(spark, rough_dir, "wine_harvests").collect()
    )


def test_appended_posts_get_sequential_ids(spark, warehouse):
    batch_df = make_raw_table(
        spark,
        "posts",
        [
            {"id": 1},
            {"id": 8, "post_date": SAMPLE_DATE},
            {"id": 5, "post_date": SAMPLE_DATE},
        ],
    )
    warehouse.store("posts", batch_df.filter("false"))
    for max_id in (0, 3):
        appended_df = append_posts(warehouse, "posts", batch_df).select(
            "source_id", "new_id"
        )
        assert_rows_equal(
            appended_df, [(5, max_id + 1), (8, max_id + 2), (1, max_id + 3)]
        )
    assert_rows_equal(warehouse.read("posts").select("id"), [(n,) for n in range(1, 7)])


def test_claims_are_accepted_or_quarantined(spark, warehouse):
    valid_claim = dict.fromkeys(REGION_COLUMNS, 99) | {"flx_ann_moi": 201801}
    invalid_claims = [
        valid_claim | {"etp_reg_cod": 4},
        valid_claim | {"ben_res_reg": None},
    ]
    lookup_df = make_lookup_table(
        spark,
        region_codes=["99;Not stated", "099;Second line", "4;"],
        claim_columns=["ben_res_reg;home_region", "absent;ignored"],
    )
    ingest_claims(
        make_raw_table(
            spark, "health_claims", [valid_claim, valid_claim, *invalid_claims]
        ),
        lookup_df,
        warehouse,
    )
    accepted_df = warehouse.read("claims")
    assert len(accepted_df.columns) == 19
    assert_rows_equal(
        accepted_df.select("home_region", "etp_reg_cod"),
        [("Not stated", "Not stated")] * 2,
    )
    quarantined_df = warehouse.read("claims_quarantine")
    assert_rows_equal(
        quarantined_df.drop("reason"),
        make_raw_table(spark, "health_claims", invalid_claims).collect(),
    )


def test_malformed_claim_lines_are_quarantined_with_raw_values(
    spark, warehouse, tmp_path
):
    columns = make_raw_table(spark, "health_claims", []).columns
    row_overrides = [{}, {"ben_res_reg": "2A"}, {"prs_dep_mnt": "12,50"}]
    lines = [
        columns,
        *(
            [overrides.get(column, "99") for column in columns]
            for overrides in row_overrides
        ),
    ]
    (tmp_path / "claims.csv").write_text("\n".join(map(";".join, [*lines, ["99"] * 9])))
    lookup_df = make_lookup_table(spark, region_codes=["99;Not stated"])
    ingest_claims(read_claim_lines(spark, str(tmp_path)), lookup_df, warehouse)
    assert_rows_equal(
        warehouse.read("claims").select("prs_nat", "prs_dep_mnt"), [(99, 99.0)]
    )
    selected_columns = "reason", "ben_res_reg", "prs_dep_mnt", "misshapen_record"
    assert_rows_equal(
        warehouse.read("claims_quarantine").select(*selected_columns),
        [
            ("unreadable ben_res_reg", "2A", "99", None),
            ("unreadable prs_dep_mnt", "99", "12,50", None),
            ("wrong number of fields", "99", None, ";".join(["99"] * 9)),
        ],
    )


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    warehouse.store("t", spark.range(5))
    failing_expr = when(col("id") == 3, raise_error("stopped")).otherwise(col("id"))
    for column in ("id", "renamed"):
        with pytest.raises(SparkRuntimeException, match="stopped"):
            warehouse.store("t", spark.range(9).select(failing_expr.alias(column)))
        assert warehouse.read("t").count() == 5
    warehouse.store("t", warehouse.read("t").filter("id < 2"))
    warehouse.store("t", warehouse.read("t").selectExpr("id + 1 AS next"), key=["next"])
    assert_rows_equal(warehouse.read("t").select("next"), [(1,), (2,)])


def test_reports_can_read_existing_warehouse(spark, cellar):
    totals_df = queries.place_cru_totals(spark, "no raw tables", warehouse=cellar)
    assert_rows_equal(
        totals_df.select("lieu", "cru", "bottles"), [("Dijon", "Pommard", 201)]
    )
