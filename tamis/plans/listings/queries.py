"""Preparation, feature and model queries over the `listings` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.text import join_fields, tag_list, terms
from tamis.plans.listings import prediction, preparation, pricing
from tamis.plans.listings.prediction import PRICE_TARGET, SCORE_TARGET, TargetSpec
from tamis.plans.listings.preparation import (
    CATEGORICAL_COLUMNS,
    RATING_COLUMN,
    SIZE_DEFAULTS,
    TEXT_COLUMNS,
)
from tamis.sources.tables import read_table
from tamis.workspace import make_temp_path, repartition_small_input

PREPARED_COLUMNS = [
    *("id", "text", *CATEGORICAL_COLUMNS, "amenities", *SIZE_DEFAULTS),
    *("price", "weekly_price", "cleaning_fee", "mean_score", "score_cat"),
]


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_lines")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_listings(spark, data_dir), _read_lookups(spark, data_dir)


def _tokenize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    text_df = repartition_small_input(
        _read_listings(spark, data_dir).select("id", *TEXT_COLUMNS)
    )
    return text_df.select("id", terms(join_fields(TEXT_COLUMNS)).alias("terms"))


def listings_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, fully scored listings with mean score and class, excluding price outliers."""
    return preparation.prepare_listings(_read_listings(spark, data_dir)).select(
        *PREPARED_COLUMNS
    )


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weekly prices with an elastic net and a random forest; report test RMSE for each."""
    return prediction.compare_regressions(*_read_inputs(spark, data_dir), PRICE_TARGET)


def stored_model_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, save and reload both price models, then predict a weekly price for every listing."""
    model_dir = model_dir or make_temp_path(spark, "price_models")
    pricing.train_and_save_price_models(*_read_inputs(spark, data_dir), model_dir)
    return pricing.suggest_prices(_read_listings(spark, data_dir), model_dir)


def score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mean scores with an elastic net and a random forest; report test RMSE for each."""
    return prediction.compare_regressions(*_read_inputs(spark, data_dir), SCORE_TARGET)


def score_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict score classes with a random forest; report test precision, recall and F1."""
    predictions_df, _ = prediction.classify_scores(*_read_inputs(spark, data_dir))
    return predictions_df


def score_class_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set confusion matrix of the random forest score classifier."""
    _, confusion_df = prediction.classify_scores(*_read_inputs(spark, data_dir))
    return confusion_df


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict raw ratings with a random forest over all frequent terms; report test RMSE."""
    return prediction.predict_ratings(*_read_inputs(spark, data_dir))


def weekly_price_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of 7x the nightly price against the stated weekly price, per room type."""
    return prediction.evaluate_weekly_price_rule(_read_listings(spark, data_dir))


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of score class against the class of the overall rating."""
    return prediction.evaluate_rating_rule(_read_listings(spark, data_dir))
