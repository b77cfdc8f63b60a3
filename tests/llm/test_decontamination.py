"""Tests for spaced-seed matching against brute-force alignment of documents and benchmark items."""

import itertools
import random

import numpy as np
import pytest

from tamis.llm import queries
from tamis.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    load_sample_rows,
    load_sample_texts,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, data_dir


def _make_benchmark_df(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def _max_window_matches(text: str, item: str, window: int = 13) -> int:
    matches = np.pad(np.array(words(text))[:, None] == np.array(words(item)), window)
    return int(
        sum(np.roll(matches, (-i, -i), (0, 1)).astype(int) for i in range(window)).max()
    )


def test_query_flags_documents_containing_benchmark_text(spark):
    def get_ngrams(text: str, n: int) -> set:
        tokens = words(text.lower().replace(".", " ").replace(",", " "))
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    def find_overlapping_ids(n: int) -> set:
        items = load_sample_rows("sf0.01", "benchmark")
        benchmark_ngrams = set().union(*(get_ngrams(item["text"], n) for item in items))
        return {
            doc_id
            for doc_id, text in texts.items()
            if get_ngrams(text, n) & benchmark_ngrams
        }

    texts = load_sample_texts("sf0.01")
    actual = queries.decontamination(spark, data_dir("sf0.01")).collect()
    assert len(actual) == len(texts) and len(find_overlapping_ids(11)) > 10
    assert (
        find_overlapping_ids(11)
        <= {row.doc_id for row in actual if row.contaminated}
        <= find_overlapping_ids(4)
    )


def test_detects_overlap_with_two_substitutions_at_any_position(spark):
    item = words(generate_random_text(random.Random(1), 13))
    edit_positions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join("x" if i in edits else word for i, word in enumerate(item))
        for edits in edit_positions
    ]
    benchmark = _make_benchmark_df(spark, {7: " ".join(item)})
    actual = find_benchmark_overlaps(corpus(spark, enumerate(texts)), benchmark)
    assert_rows_equal(actual.drop("first_word"), [(n, 7, 11) for n in range(78)])


def test_overlaps_match_brute_force_alignment(spark, either_join):
    rng = random.Random(2)
    items = {
        n: generate_random_text(rng, size, 9)
        for n, size in enumerate([6, 7, 9, 11, 12, 13, 20, 40] * 2)
    }
    variants = [
        replace_random_words(rng, item, n_edits)
        for item in items.values()
        for n_edits in range(6)
    ]
    texts = dict(
        enumerate(
            f"{generate_random_text(rng, 5, 9)} {variant} {generate_random_text(rng, 5, 9)}"
            for variant in variants
        )
    )
    expected = [
        (doc_id, item_id, n_matches)
        for (doc_id, text), (item_id, item) in itertools.product(
            texts.items(), items.items()
        )
        if (n_matches := _max_window_matches(text, item))
        >= np.clip(len(words(item)), 7, 11)
    ]
    actual = find_benchmark_overlaps(
        corpus(spark, texts), _make_benchmark_df(spark, items)
    )
    assert_rows_equal(actual.drop("first_word"), expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    item = generate_random_text(rng, 16)
    halves = " ".join(words(item)[:8]), " ".join(words(item)[8:])
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, *halves]), (3, "one")]
    contaminated_rows = [
        (20, f"{generate_random_text(rng, 100_000)} {item}"),
        (21, item.replace(" w", ",\nW")),
        (21, item),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*clean_rows, *contaminated_rows, (None, item)]).coalesce(1)
    )
    items = [(1, item), (1, item), (None, item), (2, None)]
    benchmark = with_conflicting_columns(_make_benchmark_df(spark, items))
    expected = [(n, False, 0) for n in range(9)] + [
        (n, True, 2) for n in (20, 21, None)
    ]
    assert_rows_equal(build_contamination_report(documents, benchmark), expected)
    filtered_df = drop_contaminated(documents, benchmark)
    assert filtered_df.columns == documents.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), [*clean_rows, (None, item)])


def test_handles_empty_input(spark):
    texts = {1: generate_random_text(random.Random(4), 20)}
    assert_rows_equal(
        build_contamination_report(corpus(spark, texts), _make_benchmark_df(spark, [])),
        [(1, False, 0)],
    )
    assert_rows_equal(
        build_contamination_report(corpus(spark, []), _make_benchmark_df(spark, texts)),
        [],
    )


def test_rejects_lossy_seed_masks():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(substitutions=3).require_lossless()
