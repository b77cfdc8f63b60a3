"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Stage outputs are materialized as Parquet and read back, so no stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.llm import recipe
from tamis.llm.decontamination import drop_contaminated
from tamis.llm.jaccard_join import drop_near_duplicates
from tamis.llm.tables import read_table
from tamis.llm.toxicity import drop_toxic
from tamis.session import SMALL_ARROW_BATCHES, apply_default_settings
from tamis.workspace import as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    model = recipe.build_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero to two rows per document."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return recipe.build_source_mix(docs).documents


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token IDs of every row and return each row's location and checksum."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return recipe.round_trip_token_store(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
