"""Production settings for the operators, shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from tamis.llm.mixing import MixResult, mix_sources
from tamis.llm.token_store import write_token_store
from tamis.llm.toxicity import ToxicityModel, train_toxicity_model
from tamis.workspace import make_temp_path

TOXICITY_THRESHOLD = 0.3


def _is_held_out(n_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def is_language_model_holdout() -> Column:
    """Return a predicate that selects a seventh of the documents by hashing `doc_id`."""
    return _is_held_out(7)


def is_toxicity_model_holdout() -> Column:
    """Return a predicate that selects a quarter of the documents by hashing `doc_id`."""
    return _is_held_out(4)


def build_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the holdout documents."""
    return train_toxicity_model(documents, labels.filter(~is_toxicity_model_holdout()))


def build_source_mix(documents: DataFrame) -> MixResult:
    """Mix sources to 1.5x the corpus size, cycling through weights 3, 1, 2, for at most 2 epochs."""
    return mix_sources(documents, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def round_trip_token_store(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write a token store, read each document back by key, and return its offset and checksum.

    By default the store is written to the shared directory, and the tokenizer is loaded from
    `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    store = write_token_store(
        documents,
        output_dir or make_temp_path(documents.sparkSession, "tokens"),
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=0,
    )
    stored_df = store.fetch(store.keys())
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
