"""Train and save the weekly price models, and load them for batch inference in a later run."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tamis.learning import models
from tamis.learning.features import Encoder, fit_encoder
from tamis.learning.forests import ForestModel
from tamis.operators.relational import with_membership_flag
from tamis.plans.listings.prediction import (
    PRICE_TARGET,
    build_feature_spec,
    prepare_model_input,
    build_default_regressors,
    stop_words,
)
from tamis.plans.listings.preparation import prepare_listings, parse_listings
from tamis.sources.filesystem import require_path_absent


def train_and_save_price_models(
    listings: DataFrame, lookup_lines: DataFrame, model_dir: str
) -> None:
    """Fit the feature encoder and both models on raw listings and save them to a new directory.

    The training ids are written last, so they also serve as a completion marker.
    """
    require_path_absent(listings.sparkSession, model_dir)
    train_df = prepare_model_input(prepare_listings(listings), PRICE_TARGET).filter(
        models.IS_TRAINING
    )
    if not train_df.isEmpty():
        encoder = fit_encoder(
            train_df, build_feature_spec(PRICE_TARGET, stop_words(lookup_lines))
        )
        encoder.save(f"{model_dir}/features")
        encoded_df = encoder.transform(train_df, "id", PRICE_TARGET.label)
        for name, model in models.fit_models(
            encoded_df, "id", PRICE_TARGET.label, build_default_regressors()
        ).items():
            model.save(f"{model_dir}/{name}")
    train_df.select("id").write.parquet(f"{model_dir}/training_ids")


def suggest_prices(listings: DataFrame, model_dir: str) -> DataFrame:
    """Score every raw listing with both saved models, even if it has no reviews or price.

    Nothing is refitted. Unseen terms and tags are ignored, and a listing with an unseen category
    gets no prediction. `in_training` indicates whether the listing was in the training set.
    """
    spark = listings.sparkSession
    training_ids = spark.read.parquet(f"{model_dir}/training_ids")
    input_df = prepare_model_input(parse_listings(listings), PRICE_TARGET)
    if training_ids.isEmpty():
        predictions_df = input_df.withColumns(
            {name: lit(None).cast("double") for name in build_default_regressors()}
        )
    else:
        loaded_models = {
            "pred_linear": LinearRegressionModel.load(f"{model_dir}/pred_linear"),
            "pred_forest": ForestModel.load(
                spark, f"{model_dir}/pred_forest", "pred_forest"
            ),
        }
        encoded_df = Encoder.load(spark, f"{model_dir}/features").transform(
            input_df, "id", PRICE_TARGET.label
        )
        predictions_df = models.with_predictions(encoded_df, loaded_models)
    flagged_df = with_membership_flag(predictions_df, training_ids, "id", "in_training")
    return flagged_df.select(
        "id", "in_training", PRICE_TARGET.label, *build_default_regressors()
    )
