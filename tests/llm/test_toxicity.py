"""Tests for toxicity features and model quality on held-out rows. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tamis.llm import queries, recipe
from tamis.llm.tables import read_table
from tamis.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tamis.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features
from tamis.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def _make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts whose only insults are words with a made-up stem."""
    rng = random.Random(1)
    insults = {
        doc_id: f"grub{rng.choice('abcdefgh')} " * 2 * (doc_id % 5 == 0)
        for doc_id in range(400)
    }
    texts = {
        doc_id: f"{generate_random_text(rng, 20)} {insult}{generate_random_text(rng, 20)}"
        for doc_id, insult in insults.items()
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*texts.items(), (2, None), (None, "x")])
    )
    return train_toxicity_model(
        documents, with_conflicting_columns(_make_labels_df(spark, labels)), n_trees=4
    )


def test_features_match_hand_computed_values():
    texts = [
        "You are an 1d10t, STOP!!",
        "moron",
        "you snarfle m.o.r.o.n snarfle 2024",
        None,
    ]
    lexicon = Lexicon(["snarf"], np.array([[0.5]]))
    feature_matrix = extract_features(pa.array(texts), np.zeros(4, int), lexicon)
    features = dict(zip(FEATURE_NAMES, feature_matrix.T.tolist()))
    assert features["insult_density"] == [1 / 5, 1, 1 / 5, 0]
    assert features["lexicon_density"] == [1 / 5, 1, 3 / 5, 0]
    assert features["n_distinct_hits"] == [1, 1, 2, 0]
    assert features["second_person_proximity"] == [1 / 3, 0, 1, 0]
    assert features["obfuscation_rate"] == [1 / 5, 0, 1 / 5, 0]
    assert features["shouted_rate"] == [1 / 5, 0, 0, 0]
    assert features["capitals_rate"] == [5 / 24, 0, 0, 0]
    assert features["punctuation_rate"] == [3 / 24, 0, 4 / 34, 0]


def test_toxicity_query_is_accurate_and_calibrated_on_holdout(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("sf0.1", "labels")
    }
    predictions = queries.toxicity(spark, data_dir("sf0.1")).toPandas()
    assert len(predictions) == 10_000 and predictions.score.between(0, 1).all()
    assert (predictions.predicted == (predictions.score >= 0.3)).all()
    holdout = (
        predictions[predictions.held_out]
        .assign(toxic=predictions.doc_id.map(true_labels))
        .dropna()
    )
    assert (
        2
        * holdout.predicted
        @ holdout.toxic
        / (holdout.predicted.sum() + holdout.toxic.sum())
        > 0.88
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)


def test_scores_are_independent_of_holdout_labels_and_partitioning(spark):
    documents, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    flipped_label = when(recipe.is_toxicity_model_holdout(), 1 - col("toxic"))
    corrupted_labels = labels.withColumn("toxic", flipped_label.otherwise(col("toxic")))
    baseline_model = recipe.build_toxicity_model(documents, labels)
    perturbed_model = recipe.build_toxicity_model(
        documents.repartition(5), corrupted_labels
    )
    assert_rows_equal(
        score_toxicity(documents, perturbed_model),
        score_toxicity(documents, baseline_model).collect(),
    )


def test_detects_learned_stem_in_unseen_and_obfuscated_words(spark, model):
    filler = generate_random_text(random.Random(2), 40)
    texts = {1: filler, 2: f"{filler} Grubzz, grubyy!", 3: f"g.r.u.b.a GRUBB {filler}"}
    scores = dict(score_toxicity(corpus(spark, texts), model).collect())
    assert scores[1] < 0.1 and min(scores[2], scores[3]) > 0.9


def test_handles_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (8, "fine words " * 500_000),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*clean_rows, (None, "gruba grubb")])
    )
    filtered_df = drop_toxic(documents, model, 0.3)
    assert filtered_df.columns == documents.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    assert_rows_equal(score_toxicity(corpus(spark, []), model), [])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    documents = corpus(spark, {1: "a", 2: None})
    constant_model = train_toxicity_model(documents, _make_labels_df(spark, labels))
    assert_rows_equal(
        score_toxicity(documents, constant_model), [(1, score), (2, score)]
    )


def test_trains_on_two_examples(spark):
    documents = corpus(spark, {1: "you idiot", 2: None})
    tiny_model = train_toxicity_model(
        documents, _make_labels_df(spark, [(1, 1), (2, 0)]), n_trees=2
    )
    assert_rows_equal(score_toxicity(documents, tiny_model), [(1, 1.0), (2, 0.0)])
