"""Tests for counting characters in long texts."""

import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tamis.operators.text import count_characters
from tamis.sources.tables import create_literal_df
from tests.support import assert_rows_equal

SCHEMA = "lang string, text string"


def test_counts_multibyte_characters_in_long_text(spark):
    rows = [
        ("fr", "aé€😀" * 300_000),
        (None, "e\u0301e"),
        ("fr", None),
        ("en", ""),
        ("fr", "a "),
    ]
    expected = Counter((lang, char) for lang, text in rows for char in text or "")
    counts_df = count_characters(
        create_literal_df(spark, rows, SCHEMA).coalesce(1), "lang"
    )
    assert_rows_equal(counts_df, [(*key, n) for key, n in expected.items()])


@pytest.mark.parametrize("n_texts", [1, 3200])
def test_peak_memory_stays_below_twice_batch_size(spark, monkeypatch, n_texts):
    df = create_literal_df(spark, [], SCHEMA)
    captured_funcs = []

    def fake_map_in_arrow(_, func, schema):
        captured_funcs.append(func)
        return create_literal_df(spark, [], schema)

    monkeypatch.setattr(type(df), "mapInArrow", fake_map_in_arrow)
    count_characters(df, "lang")
    batch_bytes = 32_000_000
    batch = pa.record_batch(
        {"lang": ["en"] * n_texts, "text": ["a" * (batch_bytes // n_texts)] * n_texts}
    )
    tracemalloc.start()
    try:
        total_chars = sum(
            n
            for output_batch in captured_funcs[0]([batch])
            for n in output_batch["n"].to_pylist()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_chars == batch_bytes
    assert peak_bytes < 2 * batch_bytes
