"""Tests for each stage of the corpus pipeline. The injected insults are synthetic test data."""

import random
from collections import Counter

import corpus_pipeline
from tamis.llm.tables import read_table
from tamis.sources.tables import SCHEMAS, create_literal_df, write_table
from tamis.workspace import as_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    load_sample_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import data_dir


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    rng = random.Random(1)
    clean_text = generate_random_text(rng, 200)
    benchmark_text = load_sample_rows("sf0.01", "benchmark")[0]["text"]
    injected_texts = {
        -1: f"{generate_random_text(rng, 60)} you stupid idiot, worthless moron",
        -2: replace_random_words(rng, clean_text, 2),
        -3: clean_text,
        -4: clean_text,
        -5: f"{generate_random_text(rng, 80)} {replace_random_words(rng, benchmark_text, 2)}",
    }
    edge_cases = [
        (None, "no id"),
        (-6, "twice"),
        (-6, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 5000),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), *edge_cases]
    ]
    sample_df = read_table(spark, input_dir, "documents")
    docs = with_conflicting_columns(
        sample_df.union(create_literal_df(spark, rows, SCHEMAS["documents"]))
    )

    columns = [docs.columns]
    counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        docs = as_table(stage(spark, docs, input_dir))
        columns.append(docs.columns)
        counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    assert columns[1:5] == [columns[0]] * 4
    injected_ids = {doc_id for doc_id, *_ in rows}
    dropped_ids = [
        injected_ids & (before - after).keys()
        for before, after in zip(counts, counts[1:4])
    ]
    assert dropped_ids == [{-1}, {-2, -3}, {-5}]
    assert counts[3].total() > 0.65 * counts[0].total()
    assert {counts[4][doc_id] / n for doc_id, n in counts[3].items()} == {0, 1, 2}
    assert counts[5] == counts[4]
    token_ranges = sorted(docs.select("start", "n_tokens").collect())
    assert [start for start, _ in token_ranges] == [0, *map(sum, token_ranges[:-1])]


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        write_table(
            read_table(spark, data_dir("sf0.001"), name).limit(0), str(tmp_path), name
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
