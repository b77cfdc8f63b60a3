"""Models that predict a listing's weekly price, mean score, score class and rating."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tamis.functions.numbers import dollars
from tamis.functions.text import tag_list, terms
from tamis.learning import models
from tamis.learning.evaluation import confusion_matrix, rmse, weighted_class_metrics
from tamis.learning.features import FeatureSpec
from tamis.learning.tuning import ForestGrid, Grid, LinearGrid, grid_search
from tamis.operators.joins import with_totals
from tamis.plans.listings import preparation
from tamis.plans.listings.preparation import (
    CATEGORICAL_COLUMNS,
    RATING_COLUMN,
    SIZE_DEFAULTS,
    prepare_listings,
)
from tamis.sources.lookups import parse_lookup_file
from tamis.workspace import materialize


@dataclass(frozen=True)
class TargetSpec:
    """A model's label column and the only numeric columns it may use as features."""

    label: str
    numbers: tuple[str, ...]


PRICE_TARGET = TargetSpec("weekly_price", (*SIZE_DEFAULTS, "cleaning_fee"))
SCORE_TARGET = TargetSpec(
    "mean_score", (*SIZE_DEFAULTS, "weekly_price", "cleaning_fee")
)
SCORE_CLASS_TARGET = TargetSpec("score_cat", SCORE_TARGET.numbers)
RAW_RATING_TARGET = TargetSpec("rating", (*SIZE_DEFAULTS, "price", "cleaning_fee"))

L1_RATIOS = (0.01, 0.1, 0.5, 0.8)
REG_PARAMS = (0.1, 0.15, 0.2, 0.25, 0.3)
TREE_DEPTHS = range(2, 11, 2)
PRICE_VOCAB_SIZES = range(50, 501, 50)
SCORE_VOCAB_SIZES = range(30, 91, 15)
PRICE_LINEAR_GRID = LinearGrid(L1_RATIOS, REG_PARAMS, PRICE_VOCAB_SIZES)
PRICE_FOREST_GRID = ForestGrid(TREE_DEPTHS, range(50, 851, 200), PRICE_VOCAB_SIZES)
SCORE_LINEAR_GRID = LinearGrid(L1_RATIOS, REG_PARAMS, SCORE_VOCAB_SIZES)
SCORE_FOREST_GRID = ForestGrid(TREE_DEPTHS, range(10, 161, 50), SCORE_VOCAB_SIZES)


def stop_words(lookup_lines: DataFrame, languages: Sequence[str] = ()) -> DataFrame:
    """Return the stop words for the given languages, or for all languages by default."""
    words_df = parse_lookup_file(lookup_lines, "stop_words.csv")
    return (
        words_df.filter(col("lang").isin(*languages)) if languages else words_df
    ).select("word")


def build_feature_spec(
    target: TargetSpec, stop_words_df: DataFrame, **vocab_options
) -> FeatureSpec:
    """Build the spec for text (minus stop words), categorical, amenity and numeric features."""
    return FeatureSpec(
        "terms",
        CATEGORICAL_COLUMNS,
        "tags",
        target.numbers,
        stop_words_df,
        **vocab_options,
    )


def prepare_model_input(parsed_df: DataFrame, target: TargetSpec) -> DataFrame:
    """Select the model input columns and materialize them so that tokenization runs only once."""
    return materialize(
        parsed_df.select(
            *("id", target.label, *CATEGORICAL_COLUMNS, *target.numbers),
            terms("text").alias("terms"),
            tag_list("amenities").alias("tags"),
            models.split_of("id").alias("split"),
        )
    )


def _with_test_errors(
    predictions_df: DataFrame, label_col: str, rmse_aliases: dict[str, str]
) -> DataFrame:
    rmse_exprs = [
        rmse(label_col, prediction_col).alias(name)
        for prediction_col, name in rmse_aliases.items()
    ]
    return with_totals(
        predictions_df, predictions_df.filter(models.IS_TEST).agg(*rmse_exprs)
    )


def build_default_regressors() -> dict[str, Predictor]:
    """Return an untuned elastic net and random forest, keyed by prediction column."""
    return {
        "pred_linear": models.elastic_net(),
        "pred_forest": models.regression_forest(),
    }


def compare_regressions(
    listings: DataFrame, lookup_lines: DataFrame, target: TargetSpec
) -> DataFrame:
    """Fit an elastic net and a random forest on raw listings; return predictions and test RMSE."""
    input_df = prepare_model_input(prepare_listings(listings), target)
    spec = build_feature_spec(target, stop_words(lookup_lines))
    predictions_df = models.fit_and_predict(
        input_df, "id", target.label, spec, build_default_regressors()
    )
    rmse_aliases = {"pred_linear": "rmse_linear", "pred_forest": "rmse_forest"}
    return _with_test_errors(predictions_df, target.label, rmse_aliases)


def tune_hyperparameters(
    listings: DataFrame,
    lookup_lines: DataFrame,
    target: TargetSpec,
    grid: Grid,
    output_path: str,
) -> DataFrame:
    """Run a grid search on raw listings and write the best test predictions to `output_path`."""
    input_df = prepare_model_input(prepare_listings(listings), target)
    spec = build_feature_spec(target, stop_words(lookup_lines))
    return grid_search(input_df, "id", target.label, spec, grid, output_path)


def classify_scores(
    listings: DataFrame, lookup_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return predicted score classes with test metrics, and the test set confusion matrix."""
    label_col = SCORE_CLASS_TARGET.label
    input_df = prepare_model_input(prepare_listings(listings), SCORE_CLASS_TARGET)
    input_df = input_df.withColumn(
        label_col, models.class_label(label_col, preparation.N_CLASSES)
    )
    spec = build_feature_spec(SCORE_CLASS_TARGET, stop_words(lookup_lines))
    estimators = {"predicted_cat": models.classification_forest()}
    predictions_df = models.fit_and_predict(input_df, "id", label_col, spec, estimators)
    predictions_df = predictions_df.withColumn(
        "predicted_cat", col("predicted_cat").cast("int")
    )
    confusion_df = confusion_matrix(
        predictions_df.filter(models.IS_TEST), label_col, "predicted_cat"
    )
    return (
        with_totals(predictions_df, weighted_class_metrics(confusion_df).drop("n")),
        confusion_df,
    )


def predict_ratings(
    listings: DataFrame, lookup_lines: DataFrame, min_doc_freq: int = 50
) -> DataFrame:
    """Predict raw ratings with a random forest for all rated, priced listings, outliers included.

    Also uses the `space` text, and keeps every term found in at least `min_doc_freq` listings.
    """
    parsed_df = preparation.parse_listings(
        listings, (*preparation.TEXT_COLUMNS, "space")
    )
    rated_df = parsed_df.dropna(subset=["price", RATING_COLUMN]).withColumnRenamed(
        RATING_COLUMN, RAW_RATING_TARGET.label
    )
    stop_words_df = stop_words(lookup_lines, ["en"])
    spec = build_feature_spec(
        RAW_RATING_TARGET, stop_words_df, vocab_size=None, min_doc_freq=min_doc_freq
    )
    estimators = {"prediction": models.regression_forest()}
    input_df = prepare_model_input(rated_df, RAW_RATING_TARGET)
    predictions_df = models.fit_and_predict(
        input_df, "id", RAW_RATING_TARGET.label, spec, estimators
    )
    return _with_test_errors(
        predictions_df, RAW_RATING_TARGET.label, {"prediction": "rmse"}
    )


def evaluate_weekly_price_rule(listings: DataFrame) -> DataFrame:
    """Compute the RMSE of 7x the nightly price against the stated weekly price, per room type.

    This measures the error of the rule used to impute missing weekly prices.
    """
    prices_df = preparation.fill_missing_categories(listings).select(
        "room_type",
        dollars("weekly_price").alias("stated"),
        (preparation.NIGHTS_PER_WEEK * dollars("price")).alias("assumed"),
    )
    by_room_type = prices_df.dropna().groupBy("room_type")
    return by_room_type.agg(
        count("*").alias("n"), rmse("stated", "assumed").alias("rmse")
    )


def evaluate_rating_rule(listings: DataFrame) -> DataFrame:
    """Return the confusion matrix for classifying prepared listings by overall rating alone."""
    baseline_df = prepare_listings(listings).withColumn(
        "guess", preparation.score_class(col(RATING_COLUMN))
    )
    return confusion_matrix(baseline_df, SCORE_CLASS_TARGET.label, "guess")
