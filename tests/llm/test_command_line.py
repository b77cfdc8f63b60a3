"""Tests for the corpus query CLI, run in the shared test Spark session."""

import pytest

from tamis.llm.__main__ import main
from tamis.llm.token_store import TokenStore
from tests.support import data_dir


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "jaccard_join" in capsys.readouterr().out


def test_query_accepts_options_and_writes_result(spark, tmp_path):
    output_args = ["--output", f"{tmp_path}/tokens", "--into", f"{tmp_path}/report"]
    main(["token_store", data_dir("sf0.001"), *output_args])
    row = spark.read.parquet(f"{tmp_path}/report").first()
    assert len(TokenStore(spark, f"{tmp_path}/tokens").get(row.doc_id)) == row.n_tokens
