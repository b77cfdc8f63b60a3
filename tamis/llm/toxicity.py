"""Toxicity scoring using gradient-boosted trees with isotonic calibration.

The trees use dense features: densities of lexicon words, their proximity to second-person words,
and rates of capitalization, punctuation and obfuscation. The lexicon combines a list of English
insults with stems learned from the labelled texts, in any language.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tamis.llm.texts import iter_row_slices
from tamis.llm.toxicity_features import (
    STEM_LENGTHS,
    Lexicon,
    distinct_words,
    extract_features,
)
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranking import top_k_per_group
from tamis.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_small_input,
)

# Training features use an out-of-fold version of the lexicon (the `edition` column), so the trees
# see how it performs on unseen texts. One more version, learned from all folds, is used for scoring.
_N_FOLDS = 5
_CALIBRATION_FOLD = 0
# A stem's strength is the toxic fraction of its occurrences, after adding this clean pseudo-count.
_STRENGTH_SMOOTHING = 2
_MIN_STRENGTH = 0.55
# Clean word counts are reweighted to this ratio of words in clean texts to words in toxic texts.
_CLEAN_PER_TOXIC = 9
_STEMS_PER_TEXT = 3
_EXAMPLES_PER_TASK = 5000
_TEXT_BYTES_PER_STEP = 2 << 20


class ToxicityModel(NamedTuple):
    """The lexicon and the calibrated trees. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: PipelineModel | None = None


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 12,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a seeded sample of up to `max_examples` documents whose `toxic` label is 0 or 1.

    Labels that are null or match no document are ignored. Identical texts are deduplicated, and
    conflicting labels resolve to toxic. The model is constant unless both classes are present.
    """
    examples, counts = materialize_with_metrics(
        _sample_training_examples(documents, labels, max_examples, seed),
        n=count("*"),
        n_toxic=count_if("toxic"),
        n_apart=count_if(col("fold") == _CALIBRATION_FOLD),
        n_toxic_apart=count_if(col("toxic") & (col("fold") == _CALIBRATION_FOLD)),
    )
    base_rate = counts["n_toxic"] / max(counts["n"], 1)
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)
    stems, strengths = _learn_lexicon(examples)
    features = _build_feature_vector(
        col("text"), col("fold"), Lexicon(stems, strengths)
    )
    features_df = examples.select(
        "key", "fold", col("toxic").cast("double").alias("label"), features
    )
    # Tree training depends on row order, so sort to make it deterministic.
    features_df = features_df.orderBy("key").limit(max_examples)
    features_df = materialize(
        features_df.repartition(math.ceil(counts["n"] / _EXAMPLES_PER_TASK))
    )

    is_holdout = col("fold") == _CALIBRATION_FOLD
    n_clean, n_clean_holdout = (
        counts[f"n{suffix}"] - counts[f"n_toxic{suffix}"] for suffix in ("", "_apart")
    )
    can_split = (
        0 < counts["n_toxic_apart"] < counts["n_toxic"]
        and 0 < n_clean_holdout < n_clean
    )
    train_df, calibration_df = (
        (features_df.filter(~is_holdout), features_df.filter(is_holdout))
        if can_split
        else (features_df, features_df)
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        seed=seed,
        predictionCol="",
    )
    # Small leaves would overfit to the unusual style of a few mislabelled texts.
    trees = classifier.setMinInstancesPerNode(math.isqrt(counts["n"])).fit(train_df)
    calibrator = IsotonicRegression(featuresCol="probability", featureIndex=1)
    calibrator = calibrator.setPredictionCol("score").fit(
        trees.transform(calibration_df)
    )
    lexicon = Lexicon(stems, strengths[:, _N_FOLDS:])
    return ToxicityModel(base_rate, lexicon, PipelineModel([trees, calibrator]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the calibrated probability that `text` is toxic.

    Each text is scored in full, and a null text is treated as empty. Duplicate rows and null ids
    are scored like any other row. Other columns are ignored, and empty input gives an empty result.
    """
    return _apply_model(documents, col("doc_id"), model).toDF("doc_id", "score")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    scored = _apply_model(documents, struct("*"), model)
    return scored.filter(col("score") < threshold).select("kept.*")


def _apply_model(
    documents: DataFrame, passthrough: Column, model: ToxicityModel
) -> DataFrame:
    passthrough = passthrough.alias("kept")
    if model.trees is None:
        return documents.select(passthrough, lit(model.base_rate).alias("score"))
    features_df = repartition_small_input(documents).select(
        passthrough, _build_feature_vector(col("text"), lit(0), model.lexicon)
    )
    return model.trees.transform(features_df).select("kept", "score")


def _build_feature_vector(
    text: Column, lexicon_version: Column, lexicon: Lexicon
) -> Column:
    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array, versions: pa.Array) -> pa.Array:
        slices = iter_row_slices(texts, _TEXT_BYTES_PER_STEP)
        matrix = np.vstack(
            [
                extract_features(texts[s], versions[s].to_numpy(), lexicon)
                for s in slices
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    return array_to_vector(features_udf(make_valid_utf8(text), lexicon_version)).alias(
        "features"
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample distinct labelled texts, each with a `key` and `fold` derived from the text's hash."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        skew_aware_join(texts, sampled_labels, "doc_id")
        .groupBy(xxhash64(lit(seed), "text").alias("key"))
        .agg(F.max("toxic").alias("toxic"), first("text").alias("text"))
        .withColumn("fold", pmod("key", lit(_N_FOLDS)))
        .repartition(n_cores)
    )


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon from the most predictive stems of each toxic example.

    Keeping only the top stems per text excludes the rare, harmless words of a toxic text that has
    many near-duplicates. It also bounds the lexicon size by the number of examples.
    """

    @arrow_udf("array<string>")
    def distinct_words_udf(texts: pa.Array) -> pa.Array:
        slices = iter_row_slices(texts, _TEXT_BYTES_PER_STEP)
        return pa.concat_arrays([distinct_words(texts[s]) for s in slices])

    is_toxic = col("toxic")
    fold = col("fold")
    n_words = size("words")
    texts, word_totals = materialize_with_metrics(
        examples.withColumn("words", distinct_words_udf(make_valid_utf8("text"))).drop(
            "text"
        ),
        toxic=F.sum(when(is_toxic, n_words)),
        clean=F.sum(when(~is_toxic, n_words)),
    )
    words = texts.select("key", "fold", "toxic", explode("words").alias("word"))
    padded_word = concat("word", lit(" "))
    stems = [
        when(length(padded_word) >= n, left(padded_word, lit(n))) for n in STEM_LENGTHS
    ]
    stem = explode(array(stems)).alias("stem")

    conditions = {
        f"{name}_{version}": in_class & (fold != version)
        for name, in_class in (("toxic", is_toxic), ("clean", ~is_toxic))
        for version in range(_N_FOLDS + 1)
    }
    by_word = words.groupBy("word").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    by_stem = by_word.select(stem, *conditions).dropna(subset="stem").groupBy("stem")
    by_stem = by_stem.agg(*(F.sum(name).alias(name) for name in conditions))
    counts_per_version = [
        struct(
            col(f"toxic_{version}").alias("n"), col(f"clean_{version}").alias("clean")
        )
        for version in range(_N_FOLDS + 1)
    ]
    clean_weight = (
        _CLEAN_PER_TOXIC * word_totals["toxic"] / max(word_totals["clean"], 1)
    )
    strength = col("seen.n") / (
        col("seen.n") + clean_weight * col("seen.clean") + _STRENGTH_SMOOTHING
    )
    candidates = (
        by_stem.select(
            "stem", posexplode(array(counts_per_version)).alias("edition", "seen")
        )
        .filter(strength >= _MIN_STRENGTH)
        .select("stem", "edition", strength.alias("strength"), col("seen.n"))
    )

    scored_stem = struct(
        (col("n") * col("strength") ** 4).alias("merit"), "stem", "strength"
    )
    occurrences = words.filter(is_toxic).select("key", "fold", "word", stem)
    occurrences = skew_aware_join(
        occurrences, candidates, "stem", where=fold != col("edition")
    )
    best_stems = occurrences.groupBy("key", "edition", "word").agg(
        F.max(scored_stem).alias("best")
    )
    best_stems = best_stems.select("key", "edition", "best").distinct()
    top_stems = top_k_per_group(
        best_stems, ["key", "edition"], [desc("best")], _STEMS_PER_TEXT
    )
    lexicon_rows = (
        top_stems.select("best.stem", "edition", "best.strength").distinct().collect()
    )

    stem_to_index = {
        stem: index
        for index, stem in enumerate(sorted({row.stem for row in lexicon_rows}))
    }
    strengths = np.zeros((len(stem_to_index), _N_FOLDS + 1))
    for row in lexicon_rows:
        strengths[stem_to_index[row.stem], row.edition] = row.strength
    return Lexicon(list(stem_to_index), strengths)
