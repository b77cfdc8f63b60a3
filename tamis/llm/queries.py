"""Queries that run each operator on a full table in `data_dir` and summarise the result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tamis.llm import recipe
from tamis.llm.decontamination import build_contamination_report
from tamis.llm.embedding_dedup import find_near_duplicate_vectors
from tamis.llm.jaccard_join import cluster_near_duplicates
from tamis.llm.language_model import score_documents, train_language_model
from tamis.llm.pii import find_personal_data
from tamis.llm.pii_labelers import BASE_ENTITY_TYPES
from tamis.llm.substring_dedup import remove_repeated_words
from tamis.llm.suffix_dedup import remove_repeated_bytes
from tamis.llm.tables import read_table
from tamis.llm.toxicity import score_toxicity
from tamis.session import SMALL_ARROW_BATCHES, apply_default_settings


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return read_table(spark, data_dir, "documents")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a Jaccard similarity of 0.75 over five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir), 5, 0.75)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at a cosine similarity of 0.98 and pick one to keep per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = _read_documents(spark, data_dir)
    is_holdout = recipe.is_language_model_holdout()
    model = train_language_model(documents.filter(~is_holdout))
    return score_documents(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    shares_df = recipe.build_source_mix(_read_documents(spark, data_dir)).shares
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return shares_df.select("doc_id", "size", "source_size", "target", sampled_words)


def token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Store all documents as token ids, read them back, and return their offsets and checksums."""
    return recipe.round_trip_token_store(
        _read_documents(spark, data_dir), output, tokenizer
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 3/4 of the labels."""
    documents = _read_documents(spark, data_dir)
    model = recipe.build_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        recipe.is_toxicity_model_holdout().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that also occur earlier."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), 100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word sequences that also occur elsewhere."""
    return remove_repeated_words(_read_documents(spark, data_dir), 35).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phones, and list all its PII spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_ENTITY_TYPES),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares 11 of 13 consecutive words with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(_read_documents(spark, data_dir), benchmark)
