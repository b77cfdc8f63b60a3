"""Tests for source mixing: targets match a bisection reference, and samples meet the targets."""

import itertools
import random
from collections import Counter

import pytest

from tamis.llm import queries
from tamis.llm.mixing import mix_sources
from tamis.sources.tables import create_literal_df
from tests.llm.support import load_sample_rows, with_conflicting_columns, words
from tests.support import assert_rows_equal, data_dir

SCHEMA = "doc_id long, text string, source string"


def _compute_expected_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    def compute_targets(scale: float) -> dict:
        return {
            name: min(max_epochs * size, scale * weights[name])
            for name, size in sizes.items()
        }

    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        is_under_budget = sum(compute_targets(mid).values()) < volume * sum(
            sizes.values()
        )
        low, high = (mid, high) if is_under_budget else (low, mid)
    return compute_targets(high)


def test_query_meets_source_targets_within_tolerance(spark):
    documents = {row["doc_id"]: row for row in load_sample_rows("sf0.01", "documents")}
    actual = queries.source_mix(spark, data_dir("sf0.01")).toPandas()
    actual["source"] = [documents[n]["source"] for n in actual.doc_id]
    assert actual["size"].tolist() == [
        len(words(documents[n]["text"])) for n in actual.doc_id
    ]
    assert len(actual) == len(documents) and set(actual.taken / actual["size"]) == {
        0,
        1,
        2,
    }
    sizes = actual.groupby("source")["size"].sum().to_dict()
    targets = _compute_expected_targets(
        sizes, dict(zip(sorted(sizes), itertools.cycle([3, 1, 2]))), 1.5, 2
    )
    for source, group in actual.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert group.target.unique() == pytest.approx([targets[source]])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 140, "c": 850, "unlisted": 1000}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    mix = mix_sources(
        create_literal_df(spark, rows, SCHEMA), {"a": 2, "b": 1, "c": 1}, 0.5, 2
    )
    expected = [("a", 20.0), ("b", 280.0), ("c", 700.0), ("unlisted", 0.0)]
    assert_rows_equal(mix.sources.select("source", "target"), expected)


def test_skewed_source_is_sampled_deterministically(spark, either_join):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randrange(9), f"s{n % 7 * (n % 2)}") for n in range(5000)]
    df = create_literal_df(spark, rows, SCHEMA)
    first_mix, second_mix = (
        mix_sources(df.repartition(n), [1, 2], 1.3, 2.5) for n in (2, 7)
    )
    shares = first_mix.shares.toPandas()
    for _, group in shares.groupby("source"):
        assert abs(group["size"] @ group.repeats - group.target.iloc[0]) <= 4
    repeats = Counter(dict(zip(shares.doc_id, shares.repeats)))
    assert Counter(row.doc_id for row in second_mix.documents.collect()) == repeats


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c " * 100_000, "é"),
        (3, None, ""),
    ]
    rows += [(4, "d", "Z"), (5, " ", "Z"), (6, "e", "😀"), (7, "f", "￿")]
    documents = with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    mix = mix_sources(documents, [1, 2, 3, 4, 5, 6], volume=9, max_epochs=2)
    sizes = {"": 0, "Z": 1, "é": 100_000, "￿": 1, "😀": 1, None: 4}
    expected = [
        (name, n, i + 1.0, 2.0 * n) for i, (name, n) in enumerate(sizes.items())
    ]
    assert_rows_equal(mix.sources, expected)
    assert mix.documents.columns == documents.columns
    sampled_df = mix.documents.select("doc_id", "text", "source")
    assert_rows_equal(sampled_df, [row for row in rows if row[2] != ""] * 2)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert all(df.isEmpty() for df in mix_sources(empty_df, [1]))
    with pytest.raises(ValueError):
        mix_sources(empty_df, [-1])
