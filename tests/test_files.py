"""Tests for reading and writing text and delimited files. All records are synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import regexp_replace

from tamis.plans.health.claims import read_claim_files
from tamis.plans.health.regions import read_regional_counts
from tamis.plans.listings.files import ingest_listing_export
from tamis.plans.listings.queries import listings_prepare
from tamis.plans.words.files import count_words_in_files
from tamis.sources.filesystem import replace_output
from tamis.sources.lookups import (
    Sheet,
    get_first_record_per_key,
    parse_lookup_file,
    read_lookup_lines,
)
from tamis.sources.quoted_lines import strip_doubled_quotes
from tamis.sources.tables import read_table
from tests.support import NO_PARTITION_COALESCING, assert_rows_equal, data_dir, settings

TINY_SPLITS = {**NO_PARTITION_COALESCING, "spark.sql.files.maxPartitionBytes": "400"}
CSV_EDGE_CASES = [
    'say "hi"',
    '"',
    '""',
    "a,\0b",
    "one\ntwo\n\n",
    "back\\",
    '\\"',
    " pad ",
    "NA",
    "#1",
    "é😀",
]


def _read_part_files(output_dir: Path) -> list[str]:
    return [part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))]


def _count_written_lines(output_dir: Path) -> Counter:
    return Counter("".join(_read_part_files(output_dir)).splitlines())


def _to_csv(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def _make_records(count: int) -> list[tuple]:
    rng = random.Random(2)
    records = [
        (n, rng.choice(CSV_EDGE_CASES), rng.choice(CSV_EDGE_CASES))
        for n in range(count)
    ]
    records[count // 2] = (-1, "a value that spans several splits\n" * 60, "end")
    return records


def test_word_count_end_to_end(spark, tmp_path):
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("Oak Elm Fir\nAsh, Ash fir")
    (tmp_path / "in" / "more" / "b.txt").write_text("Oak!Ash\r\n\r\nl'été")
    count_words_in_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = ["Ash 3", "Oak 2", "Elm 1", "Fir 1", "fir 1", "l 1", "été 1"]
    assert _count_written_lines(tmp_path / "out") == Counter(expected)

    (tmp_path / "out" / "part-left-by-a-stopped-run").write_text("Oak 99\n")
    count_words_in_files(spark, f"{tmp_path}/in/a.txt", f"{tmp_path}/out", lower=True)
    assert _count_written_lines(tmp_path / "out") == Counter(
        ["fir 2", "oak 1", "elm 1", "ash 1", "ash, 1"]
    )


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    replace_output(
        spark, f"{tmp_path}/out", spark.range(1).selectExpr("'old'").write.text
    )

    def write_then_fail(path: str) -> None:
        spark.range(1).selectExpr("'half'").write.text(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replace_output(spark, f"{tmp_path}/out", write_then_fail)
    assert _count_written_lines(tmp_path / "out") == Counter(["old"])


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        count_words_in_files(spark, f"{tmp_path}/notes.txt", str(tmp_path))


def test_rejects_output_path_inside_input_path(spark, tmp_path):
    with pytest.raises(ValueError):
        count_words_in_files(spark, str(tmp_path), f"{tmp_path}/counts")


def test_read_claim_files_handles_extra_columns_and_uppercase_header(spark, tmp_path):
    claims_df = read_table(spark, data_dir("sf0.001"), "health_claims")
    rows = claims_df.collect()
    lines = [
        ("LIBELLÉ", *map(str.upper, claims_df.columns)),
        *(("Soin à 5€", *row) for row in rows),
    ]
    (tmp_path / "claims.csv").write_bytes(
        _to_csv(lines, delimiter=";").encode("cp1252")
    )
    assert_rows_equal(read_claim_files(spark, str(tmp_path), "cp1252"), rows)


def test_ingested_listing_export_matches_source_table_after_preparation(
    spark, tmp_path
):
    listings_df = read_table(spark, data_dir("sf0.001"), "listings")
    (tmp_path / "export.csv").write_bytes(
        _to_csv([listings_df.columns, *listings_df.collect()]).encode()
    )
    ingested_df = ingest_listing_export(spark, f"{tmp_path}/export.csv", str(tmp_path))
    assert ingested_df.schema == listings_df.schema
    expected_df = listings_prepare(spark, data_dir("sf0.001"))
    expected_df = expected_df.withColumn("text", regexp_replace("text", "\r\n?", "\n"))
    assert_rows_equal(listings_prepare(spark, str(tmp_path)), expected_df.collect())


@pytest.mark.parametrize("single_file", [False, True])
def test_strip_doubled_quotes_keeps_multiline_records_intact(
    spark, tmp_path, single_file, either_join
):
    records = [_to_csv([row], lineterminator="\n") for row in _make_records(150)]
    (tmp_path / "export.csv").write_text("".join(records))
    with settings(spark, TINY_SPLITS):
        strip_doubled_quotes(
            spark, f"{tmp_path}/export.csv", f"{tmp_path}/out", single_file
        )

    expected_records = [record.replace('""', "") for record in records]
    parts = _read_part_files(tmp_path / "out")
    assert parts == ["".join(expected_records)] if single_file else len(parts) > 1
    assert _count_written_lines(tmp_path / "out") == Counter(
        "".join(expected_records).splitlines()
    )
    assert all(
        any(f"\n{record}" in f"\n{part}" for part in parts)
        for record in expected_records
    )


def test_unbalanced_quote_does_not_collapse_file_into_one_partition(spark, tmp_path):
    lines = ['1,32" tv', *(f'{n},"a ""b"""' for n in range(2, 900))]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with settings(spark, TINY_SPLITS):
        strip_doubled_quotes(
            spark, f"{tmp_path}/export.csv", f"{tmp_path}/o", max_record_bytes=999
        )
    assert _count_written_lines(tmp_path / "o") == Counter(
        line.replace('""', "") for line in lines
    )
    assert (
        max(part.count("\n") for part in _read_part_files(tmp_path / "o"))
        < len(lines) / 3
    )


def test_lookup_maps_columns_by_position_and_keeps_first_record_per_key(
    spark, tmp_path
):
    (tmp_path / "currencies.csv").write_text(
        "any;heading\nNA;NAD,ZAR\nNA;USD\nAQ\nAQ;EUR\n"
    )
    (tmp_path / "unrelated.txt").write_text("a\nb\n")
    records_df = parse_lookup_file(
        read_lookup_lines(spark, str(tmp_path)), "currencies.csv"
    )
    assert_rows_equal(
        get_first_record_per_key(records_df, "country_code", "codes"),
        [("NA", "NAD,ZAR"), ("AQ", None)],
    )


def test_read_regional_counts_decodes_cp1252_and_keeps_all_rows(spark, tmp_path):
    text = 'Région,a,b,c,d,e\n"Côte, Œ",1\xa0000, 2 ,nc,,1234567890123456789\n,7\n'
    (tmp_path / "sheet").write_bytes(text.encode("cp1252"))
    counts_df = read_regional_counts(
        spark, {"doctors.csv": Sheet(f"{tmp_path}/sheet", ",", "cp1252")}
    )
    assert counts_df.count() == 10
    assert_rows_equal(
        counts_df.dropna(subset="raw_value").drop("file_name"),
        [
            ("Côte, Œ", "generalists", "1\xa0000", 1000),
            ("Côte, Œ", "specialists", " 2 ", 2),
            ("Côte, Œ", "surgeons", "nc", None),
            ("Côte, Œ", "paediatricians", "1234567890123456789", None),
            (None, "generalists", "7", 7),
        ],
    )
