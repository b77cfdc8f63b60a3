"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from tamis.llm import expected_sql, jaccard_join, queries
from tamis.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    corpus,
    replace_random_words,
    lower,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, data_dir


def _build_shingle_sets_and_edges(
    texts: dict, width: int, percent: int
) -> tuple[dict, list[tuple]]:
    def get_shingles(tokens: list[str]) -> set:
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        return {tuple(tokens[i : i + width]) for i in starts}

    shingles = {
        doc_id: get_shingles(words(lower(texts[doc_id]))) for doc_id in sorted(texts)
    }
    return shingles, [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if x and (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]


def _brute_force_clusters(
    texts: dict, width: int = 5, percent: int = 75
) -> list[tuple]:
    shingles, edges = _build_shingle_sets_and_edges(texts, width, percent)
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def _assign_random_ids(texts: list, seed: int = 0) -> dict:
    return dict(zip(random.Random(seed).sample(range(-9, 10**4), len(texts)), texts))


def test_query_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.jaccard_join(spark, input_dir), expected_sql.JACCARD_JOIN, input_dir
    )


def test_clusters_duplicates_edit_chains_boilerplate_and_edge_case_texts(
    spark, either_join
):
    rng = random.Random(3)
    base = generate_random_text(rng, 120)
    footer = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 60_000)
    edit_chain = itertools.accumulate(
        range(25), lambda text, _: replace_random_words(rng, text, 2), initial=base
    )
    texts = [
        *edit_chain,
        *[base] * 20,
        base.replace("w", "W"),
        base.replace(" ", "\r\n"),
        base.upper(),
    ]
    texts += [
        f"{generate_random_text(rng, rng.randrange(12))} {footer}" for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 900),
        long_text[:200_000] + generate_random_text(rng, 30_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = _assign_random_ids(texts)
    assert_rows_equal(
        cluster_near_duplicates(corpus(spark, texts)), _brute_force_clusters(texts)
    )


def test_threshold_is_inclusive(spark):
    rng = random.Random(4)
    first = words(generate_random_text(rng, 104))
    second = words(generate_random_text(rng, 104))
    texts = dict(enumerate(map(" ".join, [first, first[:79], second, second[:78]])))
    expected = [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)]
    assert_rows_equal(cluster_near_duplicates(corpus(spark, texts)), expected)


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 60)])
def test_handles_large_groups_from_small_vocabulary(spark, monkeypatch, width, percent):
    # Lower the probe budget to force multiple passes.
    monkeypatch.setattr(jaccard_join, "_FIRST_PROBES", 0.5)
    rng = random.Random(percent)
    texts = _assign_random_ids(
        [
            generate_random_text(rng, rng.randrange(4, 12), 16 // width**2)
            for _ in range(250)
        ]
    )
    expected = _brute_force_clusters(texts, width, percent)
    assert 10 < len({root for *_, root in expected}) < 240
    assert_rows_equal(
        cluster_near_duplicates(corpus(spark, texts), width, percent / 100), expected
    )


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    base = generate_random_text(rng, 150)
    texts = _assign_random_ids(
        [replace_random_words(rng, base, rng.randrange(6)) for _ in range(900)]
    )
    assert_rows_equal(
        cluster_near_duplicates(corpus(spark, texts)), _brute_force_clusters(texts)
    )
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (5, 75)])
def test_similar_pairs_and_counts_match_brute_force(spark, either_join, width, percent):
    rng = random.Random(width)
    base = generate_random_text(rng, 120)
    texts = [
        generate_random_text(rng, rng.randrange(4, 12), 14) for _ in range(200)
    ] + [base] * 9
    texts += [
        replace_random_words(rng, base, rng.randrange(5)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    texts = _assign_random_ids(texts)
    shingles, edges = _build_shingle_sets_and_edges(texts, width, percent)
    canonical_ids = {
        a: next((b for b in shingles if x and shingles[b] == x), None)
        for a, x in shingles.items()
    }
    canonical_edges = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))
    assert len(canonical_edges) > 100

    pairs = find_similar_pairs(corpus(spark, texts), width, percent / 100)
    assert_rows_equal(
        pairs.copies, [(a, len(shingles[a]), canonical_ids[a]) for a in shingles]
    )
    assert_rows_equal(pairs.links, canonical_edges)
    assert_rows_equal(
        count_similar_documents(pairs), [(a, degrees[a]) for a in shingles]
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  b"), (3, "a b"), (3, "z"), (None, "a b")]
    documents = with_conflicting_columns(corpus(spark, rows))
    expected = [(1, 1, 1), (2, 1, 1), (3, 1, 3), (None, 1, None)]
    assert_rows_equal(cluster_near_duplicates(documents), expected)
    assert_rows_equal(
        count_similar_documents(find_similar_pairs(documents)),
        [(1, 1), (2, 1), (3, 0), (None, 0)],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [row for row in rows if row[0] != 2]
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert_rows_equal(cluster_near_duplicates(corpus(spark, [])), [])
    assert_rows_equal(
        count_similar_documents(find_similar_pairs(corpus(spark, []))), []
    )
    with pytest.raises(ValueError):
        cluster_near_duplicates(corpus(spark, []), threshold=0)
