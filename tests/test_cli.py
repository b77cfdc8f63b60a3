"""Tests for the CLI, run in-process against the shared test Spark session."""

import csv

import pytest

from tamis.cli import find_queries, main
from tamis.sources.tables import read_table
from tests.support import assert_rows_equal, data_dir

CENSUS_CSV = """\
commune_id,commune,Code département,Code région,variable,value
1,A,01,84,Population totale,100
"""


def test_list_does_not_require_spark(capsys):
    main(["list"])
    assert "The most frequent words." in capsys.readouterr().out


def test_query_accepts_known_parameters_and_rejects_unknown(spark, tmp_path):
    main(
        [
            "query",
            "top_words",
            data_dir("sf0.001"),
            "--param",
            "k=3",
            "--into",
            f"{tmp_path}/o",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/o").count() == 3
    with pytest.raises(SystemExit, match="no parameter"):
        main(["query", "top_words", data_dir("sf0.001"), "--param", "size=3"])


def test_imported_files_are_queryable(spark, tmp_path):
    (tmp_path / "lookups").mkdir()
    (tmp_path / "lookups" / "areas.csv").write_text("any;three;headings\n01;Forêt;4\n")
    (tmp_path / "communes.csv").write_text(CENSUS_CSV)
    tables_dir = f"{tmp_path}/tables"
    main(["import", "lookup_lines", f"{tmp_path}/lookups", tables_dir])
    main(
        [
            "import",
            "communes",
            f"{tmp_path}/communes.csv",
            tables_dir,
            "--param",
            "separator=,",
        ]
    )
    main(["query", "population_report", tables_dir, "--into", f"{tmp_path}/o"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/o").select("dept_name", "density"),
        [("Forêt", 25.0)],
    )


def test_census_report_reads_cp1252_files(spark, tmp_path):
    (tmp_path / "communes").write_bytes(CENSUS_CSV.encode("cp1252"))
    (tmp_path / "areas").write_bytes(
        "nom,surf_km2,code_insee\nForêt,4,01\n".encode("cp1252")
    )
    path_args = [f"{tmp_path}/communes", f"{tmp_path}/areas", "--into", f"{tmp_path}/o"]
    main(["census-report", *path_args, "--param", "encoding=cp1252"])
    report_df = spark.read.parquet(f"{tmp_path}/o")
    assert_rows_equal(
        report_df.select("dept_code", "dept_name", "density"), [("01", "Forêt", 25.0)]
    )


@pytest.mark.parametrize(
    ("report", "query"),
    [("doctors", "doctor_density_long"), ("overbilling", "density_vs_overbilling")],
)
def test_regional_report_from_cp1252_csv_matches_table_query(
    spark, tmp_path, report, query
):
    input_dir = data_dir("sf0.001")
    options = ["--into", f"{tmp_path}/o"]
    lines = sorted(read_table(spark, input_dir, "lookup_lines").collect())
    for filename, separator in (("population.csv", ";"), ("doctors.csv", ",")):
        rows = [
            line.replace("\u202f", "\xa0").split(";")
            for file, _, line in lines
            if file == filename
        ]
        with open(tmp_path / filename, "w", encoding="cp1252", newline="") as csv_file:
            csv.writer(csv_file, delimiter=separator).writerows(rows)
        options += ["--sheet", filename, f"{tmp_path}/{filename}", separator, "cp1252"]
    main(["regional-report", report, input_dir, *options])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/o"),
        find_queries()[query](spark, input_dir).collect(),
    )


def test_repair_csv_and_word_count_commands(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text('1,"to ""be"" or not to be"\n')
    main(["repair-csv", f"{tmp_path}/in.csv", f"{tmp_path}/repaired", "--single-file"])
    (repaired_file,) = tmp_path.glob("repaired/part-*")
    assert repaired_file.read_text() == '1,"to be or not to be"\n'
    main(["word-count", f"{tmp_path}/repaired", f"{tmp_path}/counts", "--top", "1"])
    assert "|1       |be  |2  |" in capsys.readouterr().out


def test_load_and_promote_commands(spark, tmp_path):
    main(["load-claims", data_dir("sf0.001"), "shop", str(tmp_path)])
    assert (
        spark.table("shop.claims").count()
        > spark.table("shop.claims_quarantine").count()
    )
    main(["load-wine", data_dir("sf0.001"), "shop", str(tmp_path)])
    count_before = spark.table("shop.good_buyers").filter("type = 'gros'").count()
    main(["promote", "shop", str(tmp_path)])
    assert (
        spark.table("shop.good_buyers").filter("type = 'gros'").count() > count_before
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    main(["stream", "wine_purchases", f"{data_dir('sf0.001')}/wine_p*", str(tmp_path)])
    assert "is_big" in capsys.readouterr().out
