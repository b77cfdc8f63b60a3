"""Tests for language model scoring: exact counts, normalized probabilities and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tamis.llm import language_model, log_bilinear, queries
from tamis.llm.language_model import score_documents, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_texts,
    lower,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, data_dir


def _compute_reference_scores(train_texts: list, rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, token count, in-vocabulary token count and unigram base score."""

    def tokenize(text: str | None) -> list:
        return [*words(lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    normalizer = counts.total() + len(counts) + 1
    doc_freqs = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((n + 1) / normalizer) for n in freqs),
        )
        for doc_id, freqs in doc_freqs
    ]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_data(spark):
    texts = load_sample_texts("sf0.01")
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    expected = _compute_reference_scores(
        [texts[n] for n in texts.keys() - held_out_ids], texts.items()
    )
    actual = queries.lm_scores(spark, data_dir("sf0.01")).cache()
    assert_rows_equal(
        actual.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    test_pdf = actual.where("held_out").toPandas()
    assert set(test_pdf.doc_id) == held_out_ids
    assert set(test_pdf.train_tokens) == {
        sum(row[1] for row in expected if row[0] not in held_out_ids)
    }
    assert (
        test_pdf.score.sum() - test_pdf.base_score.sum()
    ) / test_pdf.n_tokens.sum() > 0.15


def test_probabilities_sum_to_one_for_large_logits():
    weights = log_bilinear.initialize_weights(9, 2, 4, seed=1)
    prior = np.arange(1, 10) / 45
    histories = np.tile([3, 9], (9, 1))
    for scale in (5, 200):
        scaled_weights = weights.refilled(scale * weights.flat())
        log_probs = log_bilinear.log_probabilities(
            scaled_weights, prior, histories, np.arange(9)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    template = log_bilinear.initialize_weights(5, 2, 3, seed=0)
    params = 0.5 * rng.standard_normal(len(template.flat()))
    histories, classes, noise = (rng.integers(0, 5, shape) for shape in ((7, 2), 7, 4))

    def objective(values: np.ndarray) -> float:
        context, mixing, target, bias = template.refilled(values)
        odds = np.exp(
            context[histories].reshape(7, -1) @ mixing @ target.T + bias
        ) / len(noise)
        positive_odds = odds[np.arange(7), classes]
        return (
            np.log(positive_odds / (1 + positive_odds)).sum()
            - np.log1p(odds[:, noise]).sum()
        )

    steps = 1e-5 * np.eye(len(params))
    expected = [
        (objective(params + step) - objective(params - step)) / 2e-5 for step in steps
    ]
    actual = log_bilinear.compute_nce_gradient(
        template.refilled(params), histories, classes, noise
    )
    np.testing.assert_allclose(actual.flat(), expected, atol=1e-5)


def test_shard_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TRAINING_SHARD", 20_000)
    texts = {n: " ".join(f"w{(n + i) % 23}" for i in range(200)) for n in range(400)}
    shuffled_text = " ".join(random.Random(1).sample(words(texts[0]), 200))
    eval_df = corpus(spark, {0: texts[0], 1: shuffled_text})
    models = [train_language_model(corpus(spark, texts).repartition(n)) for n in (2, 5)]
    first_scores, second_scores = (
        score_documents(eval_df, model).orderBy("doc_id") for model in models
    )
    ordered, shuffled = first_scores.collect()
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )
    assert_rows_equal(second_scores, [ordered, shuffled])
    vocabulary = models[0].vocabulary
    n_oov_classes = language_model._N_WORD_SHAPES
    assert (
        vocabulary.mass.sum()
        == vocabulary.n_tokens + vocabulary.n_distinct + n_oov_classes
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "One two"),
        (9, "two É " * 200_000),
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    model = train_language_model(documents.where("doc_id != 5"), n_common=2)
    actual = score_documents(documents, model)
    train_texts = [text for doc_id, text in rows if doc_id not in (5, None)]
    assert_rows_equal(
        actual.drop("score"), _compute_reference_scores(train_texts, rows)
    )
    assert all(-math.inf < row.score < 0 for row in actual.collect())


def test_handles_empty_input(spark):
    model = train_language_model(corpus(spark, []))
    assert_rows_equal(score_documents(corpus(spark, []), model), [])
    assert_rows_equal(
        score_documents(corpus(spark, {1: "new"}), model).drop("score"),
        [(1, 2, 0, 0.0)],
    )
