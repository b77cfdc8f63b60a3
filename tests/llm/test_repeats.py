"""Tests for byte- and word-level deduplication against brute-force sliding-window references."""

import hashlib
import itertools
import os
import random
from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tamis.llm import expected_sql, passages, queries
from tamis.llm.substring_dedup import (
    SuffixArrayIndex,
    find_duplicate_spans,
    remove_repeated_words,
)
from tamis.llm.suffix_dedup import (
    compute_bounded_lcp,
    find_later_occurrences,
    remove_repeated_bytes,
)
from tamis.llm.texts import to_text_buffer, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    load_sample_texts,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

THOROUGH_HYPOTHESIS_SETTINGS = hypothesis.settings(
    deadline=None, derandomize=True, database=None
)


def _reference_byte_dedup(texts: dict, window_size: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                removed_mask[i : i + window_size] = True
            seen.add(data[i : i + window_size])
        n_spans = sum(
            bool(is_removed) for is_removed, _ in itertools.groupby(removed_mask)
        )
        rows.append(
            (doc_id, len(data), n_spans, bytes(itertools.compress(data, ~removed_mask)))
        )
    return rows


def _reference_word_dedup(texts: dict, window_size: int) -> list[tuple]:
    def get_ngrams(tokens: list[str]) -> list[tuple]:
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    counts = Counter(
        ngram for text in texts.values() for ngram in get_ngrams(words(text))
    )
    rows = []
    for doc_id, tokens in zip(texts, map(words, texts.values())):
        removed_mask = np.zeros(len(tokens), bool)
        for i, ngram in enumerate(get_ngrams(tokens)):
            removed_mask[i : i + window_size] |= counts[ngram] > 1
        deduped_text = " ".join(itertools.compress(tokens, ~removed_mask))
        rows.append((doc_id, len(tokens), int(removed_mask.sum()), deduped_text))
    return rows


def _run_byte_dedup(documents, window_size: int):
    deduped_df = remove_repeated_bytes(documents, window_size)
    return deduped_df.select("doc_id", "n_bytes", F.size("spans"), "kept")


def _make_adversarial_texts() -> dict:
    """Build a corpus with duplicates, a common passage and line, periodic runs and a long text."""
    rng = random.Random(6)
    passage, line, base_text, long_text = (
        generate_random_text(rng, size) for size in (60, 14, 200, 30_000)
    )
    texts = [
        f"{generate_random_text(rng, 9, 3)} {passage} {generate_random_text(rng, 20, 3)}"
        for _ in range(300)
    ]
    texts += [
        f"{generate_random_text(rng, 25, 2)} {line}\n{generate_random_text(rng, 25, 2)}"
        for _ in range(300)
    ]
    texts += [replace_random_words(rng, base_text, 3) for _ in range(12)] + [
        base_text,
        base_text.replace(" ", " \n"),
    ] * 2
    texts += [
        "ab " * 3000,
        "=" * 9000,
        f"{long_text} {long_text[50_000:90_000]}",
        long_text[-700:],
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-50, 10**5), len(texts)), texts))


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.text("abc\0", min_size=1, max_size=40).map(str.encode), st.integers(1, 12)
)
def test_bounded_lcp_from_bwt_matches_brute_force(data, limit):
    rotations = sorted((data[i:] + data[:i]) * limit for i in range(len(data)))
    lcp = [len(os.path.commonprefix(pair)) for pair in itertools.pairwise(rotations)]
    bwt = np.array([rotation[-1] for rotation in rotations], np.uint8)
    assert compute_bounded_lcp(bwt, limit).tolist() == [0, *np.minimum(lcp, limit)]


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(st.text("ab", min_size=1, max_size=60), min_size=1), st.integers(1, 9)
)
def test_finds_later_occurrences_in_single_block(texts, window_size):
    block = to_text_buffer(pa.array(texts))
    removed_offsets = [
        offset
        for span in zip(*find_later_occurrences(block, window_size))
        for offset in range(*span)
    ]
    expected = _reference_byte_dedup(dict(enumerate(texts)), window_size)
    assert np.delete(block.data, removed_offsets).tobytes() == b"".join(
        row[3] for row in expected
    )


def test_factorization_is_greedy():
    index = SuffixArrayIndex(np.array([1, 2, 3, 9, 3, 4, 8, 1, 2, 3, 4, 0]))
    assert index.factor_starts().tolist() == [0, 3, 4, 6, 7, 10, 11]


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(st.text("ab", min_size=1, max_size=60), min_size=1), st.integers(1, 9)
)
def test_finds_duplicate_spans_in_single_block(letter_sequences, window_size):
    texts = [" ".join(letters) for letters in letter_sequences]
    block = to_text_buffer(pa.array(texts))
    removed_offsets = {
        offset
        for span in zip(*find_duplicate_spans(block, window_size))
        for offset in range(*span)
    }
    remaining_words = [
        chr(block.data[offset])
        for offset in split_words(block).starts
        if offset not in removed_offsets
    ]
    expected = _reference_word_dedup(dict(enumerate(texts)), window_size)
    assert remaining_words == [word for row in expected for word in row[3].split()]


def test_suffix_dedup_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduped in _reference_byte_dedup(
            load_sample_texts("sf0.01"), 100
        )
    ]
    assert_rows_equal(queries.suffix_dedup(spark, data_dir("sf0.01")), expected)


def test_substring_dedup_query_matches_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        queries.substring_dedup(spark, input_dir),
        expected_sql.SUBSTRING_DEDUP,
        input_dir,
    )


@pytest.fixture(params=["usual blocks", "tiny blocks"])
def any_blocks(request, monkeypatch):
    if request.param == "tiny blocks":
        for name, size in {
            "_BLOCK_BYTES": 3000,
            "_REGION_BYTES": 256,
            "_MEETING_SIZE": 3,
        }.items():
            monkeypatch.setattr(passages, name, size)


def test_byte_dedup_matches_reference_on_adversarial_texts(spark, any_blocks):
    texts = _make_adversarial_texts()
    assert_rows_equal(
        _run_byte_dedup(corpus(spark, texts), 100), _reference_byte_dedup(texts, 100)
    )


def test_word_dedup_matches_reference_on_adversarial_texts(spark, any_blocks):
    texts = _make_adversarial_texts()
    deduped_df = remove_repeated_words(corpus(spark, texts), 24).drop("spans")
    assert_rows_equal(deduped_df, _reference_word_dedup(texts, 24))


def test_passage_shared_by_all_documents_does_not_skew_blocks(spark):
    rng = random.Random(7)
    passage = generate_random_text(rng, 100)
    texts = {
        doc_id: f"{generate_random_text(rng, 20)} {passage} {generate_random_text(rng, 20)}"
        for doc_id in range(3000)
    }
    documents = corpus(spark, texts).withColumn("text", col("text").cast("binary"))
    blocks_df = passages._build_blocks(
        documents, documents, passages.WindowConfig(100, of_words=False)
    )
    block_sizes = [
        size
        for _, size in blocks_df.groupBy("block").agg(F.sum(length("text"))).collect()
    ]
    assert max(block_sizes) < 2 * passages._BLOCK_BYTES < sum(block_sizes) / 8


def test_byte_dedup_can_split_multibyte_character(spark):
    deduped_df = _run_byte_dedup(
        corpus(spark, {1: "abcé", 2: "abcè", 3: "ab", 4: "cé"}), 4
    )
    assert_rows_equal(deduped_df.filter("doc_id = 2"), [(2, 5, 1, b"\xa8")])


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a"),
        (2, "x y z"),
        (3, "x y !"),
        (None, "x y z"),
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    assert_rows_equal(
        _run_byte_dedup(documents, 3),
        [
            (1, 5, 0, b"a b c"),
            (2, 5, 0, b"x y z"),
            (3, 5, 1, b"!"),
            (None, 5, 0, b"x y z"),
        ],
    )
    assert_rows_equal(
        remove_repeated_words(documents, 2).drop("spans"),
        [(1, 3, 0, "a b c"), (2, 3, 2, "z"), (3, 3, 2, "!"), (None, 3, 0, "x y z")],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert_rows_equal(remove(corpus(spark, [])), [])
