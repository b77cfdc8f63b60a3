"""Text scoring with a class-based neural language model over the full corpus vocabulary.

Tokens are words with ASCII letters lowercased, plus an end token after each text. A token's
probability is the probability of its class given the preceding classes, from a log-bilinear
network, times its probability within the class, from exact counts. The most frequent tokens each
get their own class, and the rest are assigned a class by their first two bytes. This keeps the
network small and its softmax exact, while the counts, which grow with the corpus, stay in a table
that is joined and never collected. Tokens are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, posexplode, xxhash64

from tamis.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    coalesce_arrays,
    offsets_to_segment_ids,
    find_runs,
)
from tamis.llm.corpus import total_text_bytes
from tamis.llm.log_bilinear import (
    Weights,
    initialize_weights,
    log_probabilities,
    train_epoch,
)
from tamis.llm.packing import (
    PACKED_SCHEMA,
    build_records,
    estimate_bucket_count,
    pack_records,
    unpack_records,
)
from tamis.llm.texts import (
    LOWERCASE_TABLE,
    split_batches,
    to_text_buffer,
    hash_words,
    split_words,
)
from tamis.workspace import materialize, repartition_small_input

_END_TOKEN = 0
# The low bits of a token hold its word shape, a hash of its first two bytes.
_N_WORD_SHAPES = 128
_TOKENS_PER_COUNT_BATCH = 1 << 22
_TOKENS_PER_TRAINING_SHARD = 1 << 20
_BYTES_PER_SCORING_SHARD = 8 << 20
_BYTES_PER_DISTINCT_TOKEN = 32
_FIRST_RATE, _LATER_RATE = 0.02, 0.005

_COUNT_DTYPE = np.dtype([("token", "<i8"), ("n", "<i8")])
_LOOKUP_REQUEST_DTYPE = np.dtype([("token", "<i8"), ("shard", "<i4")])
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class Vocabulary(NamedTuple):
    """The packed `counts` of all training tokens, with the summary statistics the network needs.

    `common` holds the tokens that have their own class. `mass` is each class's total token count
    with add-one smoothing, plus one in the classes that unknown tokens can map to.
    """

    counts: DataFrame
    n_buckets: int
    n_tokens: int
    n_distinct: int
    common: np.ndarray
    mass: np.ndarray


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    weights: Weights


def train_language_model(
    documents: DataFrame,
    n_common: int = 256,
    history: int = 3,
    width: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in the `text` column and train the network on them.

    The network conditions on the previous `history` tokens, using embeddings of dimension `width`.
    Rows are sharded by `doc_id` and text. One shard is trained first and all others warm-start
    from its weights, which allows their results to be averaged.

    Null text is treated as empty and yields only the end token. Duplicate rows are each counted.
    If the input is empty, every token is unknown. Other columns are ignored.
    """
    texts = repartition_small_input(documents.select("text"))
    vocabulary = _build_vocabulary(texts, total_text_bytes(documents), n_common)
    weights = initialize_weights(len(vocabulary.mass), history, width, seed)
    common_tokens = vocabulary.common
    prior = vocabulary.mass / vocabulary.mass.sum()
    if not vocabulary.n_tokens:
        return LanguageModel(vocabulary, weights)

    def encode_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, offsets = _tokenize([batch])
            classes = to_binary_array(
                _assign_token_classes(tokens, common_tokens), offsets
            )
            yield pa.record_batch({"shard": batch["shard"], "classes": classes})

    n_shards = math.ceil(vocabulary.n_tokens / _TOKENS_PER_TRAINING_SHARD)
    sharded = repartition_small_input(documents.select(_shard_id(n_shards), "text"))
    sequences = materialize(
        sharded.mapInArrow(encode_classes, "shard long, classes binary")
    )
    weights = _train_and_average(
        sequences.filter("shard = 0"), weights, prior, _FIRST_RATE, seed
    )
    if n_shards > 1:
        weights = _train_and_average(
            sequences.filter("shard > 0"), weights, prior, _LATER_RATE, seed
        )
    return LanguageModel(vocabulary, weights)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text, and `base_score` is the same under a unigram
    model with add-one smoothing. A token is known if it appeared in training; unknown tokens are
    treated as one extra token in their class. Null text is treated as empty. Duplicate rows and
    null ids are scored normally, other columns are ignored, and empty input gives an empty result.
    """
    (counts, n_buckets, n_tokens, n_distinct, common_tokens, class_mass), weights = (
        model
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        4 * parallelism,
        math.ceil(total_text_bytes(documents) / _BYTES_PER_SCORING_SHARD),
    )
    shards = documents.select(_shard_id(n_shards), col("doc_id").cast("long"), "text")

    def build_requests(shard: pa.Table) -> pa.Table:
        tokens = np.sort(_tokenize(shard.to_batches())[0])
        tokens = tokens[find_runs(tokens)[0]]
        requests = build_records(
            _LOOKUP_REQUEST_DTYPE, token=tokens, shard=shard["shard"][0].as_py()
        )
        return pa.table(pack_records(requests, _bucket(tokens, n_buckets)))

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, offsets = _tokenize(shard.to_batches())
        token_counts = _lookup_counts(tokens, unpack_records(responses, _COUNT_DTYPE))
        classes = _assign_token_classes(tokens, common_tokens)
        histories = _build_histories(classes, offsets, weights)
        class_log_probs = log_probabilities(
            weights, class_mass / class_mass.sum(), histories, classes
        ) / math.log(10)
        log_counts = np.log10(token_counts + 1)
        per_token = {
            "n_known": (token_counts > 0).astype(np.int64),
            "base_score": log_counts - math.log10(n_tokens + n_distinct + 1),
            "score": class_log_probs + log_counts - np.log10(class_mass)[classes],
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in per_token.items()
        }
        return pa.table(
            {"doc_id": shard["doc_id"], "n_tokens": np.diff(offsets), **sums}
        )

    # Each shard looks up each distinct token once, so frequent tokens do not become hot keys.
    requests = (
        shards.groupBy("shard")
        .applyInArrow(build_requests, PACKED_SCHEMA)
        .groupBy("bucket")
    )
    responses = requests.cogroup(counts.groupBy("bucket")).applyInArrow(
        _serve_count_lookups, PACKED_SCHEMA
    )
    return (
        shards.groupBy("shard")
        .cogroup(responses.groupBy("bucket"))
        .applyInArrow(score_shard, _SCORES_SCHEMA)
    )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("doc_id", "text"), lit(n_shards)).alias("shard")


def _bucket(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return tokens // _N_WORD_SHAPES % n_buckets


def _tokenize(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offsets that delimit each text."""
    tokens, sizes = [], []
    for batch in split_batches(batches):
        words = split_words(to_text_buffer(batch["text"], LOWERCASE_TABLE))
        second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        shapes = (words.data[words.starts] * 37 + second_bytes) % _N_WORD_SHAPES
        hashes = hash_words(words).view(np.int64) & -_N_WORD_SHAPES | shapes
        tokens.append(np.insert(hashes, words.bounds[1:], _END_TOKEN))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), sizes_to_offsets(np.concatenate(sizes))


def _find_token_indices(tokens: np.ndarray, distinct_tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token in `distinct_tokens`, or -1 if it is missing."""
    return pc.index_in(tokens, pa.array(distinct_tokens)).fill_null(-1).to_numpy()


def _lookup_counts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.append(counts["n"], 0)[_find_token_indices(tokens, counts["token"])]


def _assign_token_classes(tokens: np.ndarray, common_tokens: np.ndarray) -> np.ndarray:
    indices = _find_token_indices(tokens, common_tokens)
    return np.where(
        indices < 0, tokens & _N_WORD_SHAPES - 1, _N_WORD_SHAPES + indices
    ).astype(np.uint16)


def _build_histories(
    classes: np.ndarray, offsets: np.ndarray, weights: Weights
) -> np.ndarray:
    """Return the classes preceding each token within the same text, most recent first."""
    start_class = len(weights.bias)
    history_length = len(weights.mixing) // weights.context.shape[1]
    position = np.arange(len(classes)) - offsets[offsets_to_segment_ids(offsets)]
    lags = range(1, history_length + 1)
    return np.stack(
        [np.where(position < lag, start_class, np.roll(classes, lag)) for lag in lags],
        1,
    )


def _build_vocabulary(texts: DataFrame, n_bytes: int, n_common: int) -> Vocabulary:
    n_buckets = estimate_bucket_count(
        texts.sparkSession, n_bytes / _BYTES_PER_DISTINCT_TOKEN
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (_tokenize([batch])[0] for batch in split_batches(batches))
        for tokens in coalesce_arrays(chunks, _TOKENS_PER_COUNT_BATCH):
            tokens, n = np.unique(tokens, return_counts=True)
            yield pack_records(
                build_records(_COUNT_DTYPE, token=tokens, n=n),
                _bucket(tokens, n_buckets),
            )

    def merge_counts(packed: pa.Table) -> pa.Table:
        partial_counts = unpack_records(packed, _COUNT_DTYPE)
        tokens, inverse = np.unique(partial_counts["token"], return_inverse=True)
        totals = build_records(
            _COUNT_DTYPE, token=tokens, n=np.bincount(inverse, partial_counts["n"])
        )
        return pa.table(pack_records(totals, _bucket(tokens, n_buckets)))

    def unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in (unpack_records(batch, _COUNT_DTYPE) for batch in batches):
            yield pa.record_batch(
                {name: totals[name].copy() for name in _COUNT_DTYPE.names}
            )

    partial_counts = texts.mapInArrow(count_tokens, PACKED_SCHEMA)
    counts = materialize(
        partial_counts.groupBy("bucket").applyInArrow(merge_counts, PACKED_SCHEMA)
    )
    token_counts = counts.mapInArrow(unpack_counts, "token long, n long")
    top_tokens = token_counts.orderBy(desc("n"), "token").limit(n_common).collect()
    by_shape = token_counts.groupBy(pmod("token", lit(_N_WORD_SHAPES))).agg(
        F.sum("n"), count("*")
    )
    common_tokens, common_counts = np.array(top_tokens, np.int64).reshape(-1, 2).T
    shapes, n_tokens, n_distinct = (
        np.array(by_shape.collect(), np.int64).reshape(-1, 3).T
    )
    class_mass = np.append(np.ones(_N_WORD_SHAPES), common_counts + 1)
    class_mass[shapes] += n_tokens + n_distinct
    np.subtract.at(class_mass, common_tokens % _N_WORD_SHAPES, common_counts + 1)
    return Vocabulary(
        counts,
        n_buckets,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        common_tokens,
        class_mass,
    )


def _serve_count_lookups(questions: pa.Table, counts: pa.Table) -> pa.Table:
    requests = unpack_records(questions, _LOOKUP_REQUEST_DTYPE)
    n = _lookup_counts(requests["token"].copy(), unpack_records(counts, _COUNT_DTYPE))
    responses = build_records(_COUNT_DTYPE, token=requests["token"], n=n)
    return pa.table(pack_records(responses[n > 0], requests["shard"][n > 0]))


def _train_and_average(
    sequences: DataFrame,
    start: Weights,
    prior: np.ndarray,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Train each shard from the `start` weights and average the results, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = to_text_buffer(shard.sort_by("classes")["classes"])
        classes = data.view(np.uint16)
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        histories = _build_histories(classes, offsets // classes.itemsize, start)
        flat_weights = train_epoch(
            start, prior, histories, classes, learning_rate, rng
        ).flat()
        return pa.table(
            {"n": [len(classes)], "flat": [flat_weights.astype(np.float64)]}
        )

    results = sequences.groupBy("shard").applyInArrow(
        train_shard, "n long, flat array<double>"
    )
    weighted_mean = F.sum(col("col") * col("n")) / F.sum("n")
    means = sorted(
        results.select("n", posexplode("flat"))
        .groupBy("pos")
        .agg(weighted_mean)
        .collect()
    )
    return (
        start.refilled(np.array([value for _, value in means], np.float32))
        if means
        else start
    )
