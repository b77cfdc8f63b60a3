"""Tests for streaming upserts across micro-batches, failures and restarts. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tamis.plans.people.contacts import CONTACT_COLUMNS, parse_contacts
from tamis.sources.tables import create_literal_df
from tamis.streaming import expected_sql, jobs
from tamis.streaming.upsert import UpsertTable
from tests.support import assert_matches_sql, assert_rows_equal, make_raw_table

STREAMS = {
    "documents": (jobs.running_word_counts, expected_sql.WORD_COUNT_STREAM),
    "health_claims": (jobs.running_excess_fees, expected_sql.CLAIMS_EXCESS_STREAM),
    "wine_purchases": (jobs.running_buyer_totals, expected_sql.BUYER_TOTALS_STREAM),
    "people": (jobs.running_contacts, expected_sql.PEOPLE_UPSERT_STREAM),
}


def _inject_failure_after_write(upsert_table, last_batch):
    """Make the stream fail after `last_batch` is written but before it is committed to the checkpoint."""
    original_upsert = upsert_table.upsert

    def upsert_then_fail(batch_df, batch_id):
        original_upsert(batch_df, batch_id)
        if batch_id == last_batch:
            raise InterruptedError("stopped")

    upsert_table.upsert = upsert_then_fail
    return upsert_table


@pytest.mark.parametrize("table", STREAMS)
def test_late_files_and_restart_do_not_affect_result(spark, tmp_path, rough_dir, table):
    job, sql = STREAMS[table]
    rows = pq.read_table(f"{rough_dir}/{table}.parquet")
    chunk_size = len(rows) // 3
    (tmp_path / "in").mkdir()

    def build_job():
        stream_df = jobs.read_file_stream(
            spark, f"{tmp_path}/in", table, files_per_batch=1
        )
        return job(stream_df, f"{tmp_path}/table")

    pq.write_table(rows.slice(2 * chunk_size), tmp_path / "in" / "last.parquet")
    pq.write_table(
        rows.slice(chunk_size, chunk_size), tmp_path / "in" / "middle.parquet"
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        _inject_failure_after_write(build_job(), last_batch=1).catch_up()
    pq.write_table(rows.slice(0, chunk_size), tmp_path / "in" / "first.parquet")

    result_df = build_job().catch_up()
    assert_matches_sql(
        result_df.select(*CONTACT_COLUMNS) if table == "people" else result_df,
        sql,
        rough_dir,
    )


def test_upsert_handles_replayed_batches_compaction_and_partial_writes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    table = jobs.running_contacts(
        jobs.read_file_stream(spark, f"{tmp_path}/in", "people"), f"{tmp_path}/t"
    )
    table.compact_every = 2
    assert_rows_equal(table.read(), [])

    def upsert_batch(batch_id, *people):
        records = [
            {
                "row_no": row_no,
                "first_name": "A",
                "email_address": f"{username}@mail.example",
                "age": age,
            }
            for row_no, username, age in people
        ]
        table.upsert(parse_contacts(make_raw_table(spark, "people", records)), batch_id)

    upsert_batch(0, (5, "a", "50"), (6, "a", "60"), (7, "b", "70"))
    upsert_batch(1, (2, "a", None), (9, "b", "90"))
    upsert_batch(1, (2, "a", None), (9, "b", "90"))
    assert len(list((tmp_path / "t" / "data").glob("*snapshot*"))) == 1
    partial_snapshot_dir = tmp_path / "t" / "data" / "000000000002_snapshot_unfinished"
    partial_snapshot_dir.mkdir()
    (partial_snapshot_dir / "part-0.parquet").write_text("cut off")
    upsert_batch(2, (5, "a", "50"), (8, "c", "80"))
    assert_rows_equal(
        table.read().select("row_no", "age"), [(2, None), (7, 70.0), (8, 80.0)]
    )


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    schema = "word string, n long"
    stream_df = spark.readStream.schema(schema).parquet(str(tmp_path))
    table = UpsertTable(stream_df, f"{tmp_path}/t", ["word"], buckets=8)
    batches = [{f"w{n}": 1 for n in range(200)} | {None: 1}, {"w7": 2}, {}, {None: 3}]
    expected = {}
    for batch_id, counts in enumerate(batches):
        expected |= counts
        table.upsert(create_literal_df(spark, counts.items(), schema), batch_id)
        assert_rows_equal(table.read(), list(expected.items()))
        table.compact()
        assert_rows_equal(table.read(), list(expected.items()))

    table.compact()
    snapshots = sorted((tmp_path / "t" / "data").glob("*snapshot*"))
    assert [len(list(snapshot.glob("_bucket*"))) for snapshot in snapshots] == [
        8,
        1,
        0,
        1,
    ]
    assert len(table.live_paths()) == 8
    with pytest.raises(ValueError, match="not kept in 16 buckets"):
        UpsertTable(stream_df, f"{tmp_path}/t", ["word"], buckets=16).read()
