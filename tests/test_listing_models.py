"""Compare held-out accuracy of the listing models with training mean and mode baselines."""

import dataclasses

import numpy as np
import pytest
from tamis.plans.listings import prediction, pricing, queries
from tamis.sources.tables import read_table
from tests.support import assert_rows_equal, data_dir


def _rmse(labels, predictions) -> float:
    return np.sqrt(np.mean((labels - predictions) ** 2))


def _get_test_rows_and_baseline_rmse(predictions_df, label_col):
    """Return the scored test rows and the RMSE of predicting the training mean for them."""
    pdf = predictions_df.toPandas()
    test_pdf = pdf[pdf.split == "test"].dropna()
    return test_pdf, _rmse(
        test_pdf[label_col], pdf[pdf.split == "train"][label_col].mean()
    )


@pytest.fixture(scope="module", params=["price", "score"])
def regression(request, spark):
    model_query = {"price": queries.price_model, "score": queries.score_model}[
        request.param
    ]
    label_col = {"price": "weekly_price", "score": "mean_score"}[request.param]
    return (
        request.param,
        label_col,
        *_get_test_rows_and_baseline_rmse(
            model_query(spark, data_dir("sf0.01")), label_col
        ),
    )


def test_linear_and_forest_models_beat_mean_baseline(regression):
    _, label_col, test_pdf, baseline_rmse = regression
    for model in ("linear", "forest"):
        (reported_rmse,) = test_pdf[f"rmse_{model}"].unique()
        assert reported_rmse == pytest.approx(
            _rmse(test_pdf[label_col], test_pdf[f"pred_{model}"])
        )
        assert reported_rmse < baseline_rmse


def test_suggest_prices_returns_nulls_without_training_data(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    listings_df, lookups_df = (
        read_table(spark, input_dir, t) for t in ("listings", "lookup_lines")
    )
    pricing.train_and_save_price_models(
        listings_df.limit(0), lookups_df, f"{tmp_path}/m"
    )
    suggestions_df = pricing.suggest_prices(listings_df, f"{tmp_path}/m").drop(
        "id", "weekly_price"
    )
    assert_rows_equal(suggestions_df.distinct(), [(False, None, None)])


def test_rating_model_beats_mean_baseline(spark):
    test_pdf, baseline_rmse = _get_test_rows_and_baseline_rmse(
        queries.rating_model(spark, data_dir("sf0.01")), "rating"
    )
    assert test_pdf.rmse.unique() == pytest.approx(
        [_rmse(test_pdf.rating, test_pdf.prediction)]
    )
    assert test_pdf.rmse.max() < 0.85 * baseline_rmse


def test_score_classifier_beats_majority_class_baseline(spark):
    pdf = queries.score_class_model(spark, data_dir("sf0.01")).toPandas()
    test_pdf = pdf[pdf.split == "test"].dropna()
    majority_share = np.mean(
        test_pdf.score_cat == pdf[pdf.split == "train"].score_cat.mode()[0]
    )
    assert (
        test_pdf.weighted_f1.min()
        > majority_share * 2 * majority_share / (1 + majority_share) + 0.1
    )
    assert test_pdf.weighted_recall.unique() == pytest.approx(
        [np.mean(test_pdf.score_cat == test_pdf.predicted_cat)]
    )

    confusion_counts = test_pdf.groupby(["score_cat", "predicted_cat"]).size()
    expected = [
        (int(label), int(predicted), n)
        for (label, predicted), n in confusion_counts.items()
    ]
    assert_rows_equal(
        queries.score_class_model_confusion(spark, data_dir("sf0.01")), expected
    )


def test_features_have_no_target_leakage():
    assert not {"price", "weekly_price"} & set(prediction.PRICE_TARGET.numbers)
    for target in (
        prediction.PRICE_TARGET,
        prediction.SCORE_TARGET,
        prediction.SCORE_CLASS_TARGET,
        prediction.RAW_RATING_TARGET,
    ):
        assert not any("review" in name or "score" in name for name in target.numbers)
