"""Find pairs and clusters of near-duplicate documents with an exact Jaccard join on word shingles.

The algorithm is a grouped prefix-filter join (Bouros, Ge and Mamoulis, 2012):

1. Count shingles across the corpus and order them by ascending frequency. Two sets that meet the
   threshold must then share a shingle in their prefixes (their first few shingles).
2. Collapse documents with the same prefix and size into a group, which is indexed once.
3. Pair the groups in each prefix shingle's posting list that pass the size and position filters.
4. Expand the group pairs into member pairs and verify them against the full texts.

`find_similar_pairs` returns every matching pair. `cluster_near_duplicates` can skip pairs within a
cluster, since they do not change the result, and so avoids quadratic work on large clusters: it
first compares each group with one pivot per posting list, then generates only pairs that span
different clusters. No match between two clusters is missed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tamis.llm.arrays import coalesce_arrays, mix64, find_runs, window_hashes
from tamis.llm.components import connected_components, with_component_id
from tamis.llm.corpus import (
    repartition_deterministically,
    deduplicate_by_key,
    exclude_doc_ids,
)
from tamis.llm.packing import (
    PACKED_SCHEMA,
    RECORDS_PER_STEP,
    build_records,
    estimate_bucket_count,
    mark_hot_keys,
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
from tamis.operators.joins import skew_aware_join, salted_join
from tamis.workspace import (
    SizedDataFrame,
    as_table,
    as_table_with_metrics,
    materialize,
    measure,
    repartition_small_input,
)

# Shingles seen more often than this in one step of a task are spread across buckets to avoid skew.
_HOT_KEY_THRESHOLD = 8
# Approximate budget of candidate pairs per posting in the first pass, and its growth per pass.
_FIRST_PROBES = 16
_PROBE_GROWTH_FACTOR = 32

_OCCURRENCE_DTYPE = np.dtype([("shingle", "<i8"), ("set_id", "<i8"), ("crowded", "?")])
_CANDIDATE_FILTER_SQL = "size <= probe_reach AND probe_size <= reach"


class SimilarityConfig(NamedTuple):
    """Shingle `width` in words and the minimum Jaccard similarity, as the ratio `above / below`."""

    width: int
    above: int
    below: int

    def is_in_prefix(self, size: Column, position: Column) -> Column:
        return (size - position) * self.below >= size * self.above

    def reach(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set if the first shared shingle is at `position`."""
        return floor((size - position) * (self.above + self.below) / self.above) - size

    def of_link(self, first: np.ndarray, second: np.ndarray) -> float | None:
        """Return the Jaccard similarity of two sets, or None if it is below the threshold."""
        n_shared = len(np.intersect1d(first, second, assume_unique=True))
        n_union = len(first) + len(second) - n_shared
        return (
            n_shared / n_union
            if self.below * n_shared >= self.above * n_union
            else None
        )


class SimilarPairs(NamedTuple):
    """Result of the similarity join, without expanding exact duplicates into pairs.

    `copies` has each `doc_id` with its `n_shingles` and `set_id`: the smallest id with the same
    shingle set, or null if the document cannot match anything. `links` has one row per matching
    pair of distinct sets, with `first` < `second` and their `jaccard` similarity.
    """

    copies: DataFrame
    links: DataFrame


class _PrefixIndex(NamedTuple):
    """A corpus with its document-to-set and set-to-group mappings and the groups' posting lists."""

    similarity: SimilarityConfig
    corpus: DataFrame
    copies: DataFrame
    members: DataFrame
    entries: DataFrame


def cluster_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the smallest id in its cluster.

    A document's shingle set holds its distinct `width`-word n-grams, with ASCII letters lowercased.
    A shorter document has a single shingle of all its words. Shingles are compared by 64-bit hash.
    Two documents match if their Jaccard similarity is at least `threshold`, and clusters are the
    connected components of the matches.

    A null or blank text has an empty set and never matches, and long texts are not truncated. Rows
    with the same `doc_id` are deduplicated to the greatest text. Rows with a null `doc_id` never
    match and get a null `component_id`. Other columns are ignored, and empty input produces an
    empty result.
    """
    index = _build_prefix_index(documents, width, threshold)
    clusters = with_component_id(index.copies, "set_id", _cluster_sets(index))
    component = coalesce("component_id", "doc_id").alias("component_id")
    return clusters.select("doc_id", "n_shingles", component)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep rows whose `doc_id` is null or the smallest in its cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, width, threshold)
    return exclude_doc_ids(
        documents, clusters.filter(col("doc_id") != col("component_id"))
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Shingling, matching and edge cases follow `cluster_near_duplicates`. Prefer that function if you
    only need clusters: `n` distinct but mutually similar texts produce `n * (n - 1) / 2` pairs.
    """
    index = _build_prefix_index(documents, width, threshold)
    # Treat each group as its own cluster so that no pair of groups is skipped.
    sets = measure(index.members.withColumn("component_id", col("group_id")))
    cross_group, _ = _generate_group_pairs(
        _find_cross_cluster_postings(index.entries, sets.rows).rows, budget=math.inf
    )
    self_pair_cols = [col("group_id").alias(name) for name in cross_group.columns]
    within_group = (
        sets.rows.filter("set_id != group_id").select(self_pair_cols).distinct()
    )
    candidates = as_table(
        _expand_group_pairs(cross_group.union(within_group), sets).filter(
            "first != second"
        )
    )
    return SimilarPairs(index.copies, _verified(candidates, index).rows)


def count_similar_documents(pairs: SimilarPairs) -> DataFrame:
    """Return each `doc_id` with `n_links`, its number of matches, including exact duplicates."""
    is_matchable = col("set_id").isNotNull()
    doc_counts = measure(pairs.copies.filter(is_matchable).groupBy("set_id").count())
    symmetric_pairs = pairs.links.select("first", "second").union(
        pairs.links.select("second", "first")
    )
    neighbors = skew_aware_join(
        symmetric_pairs.toDF("own", "set_id"), doc_counts, "set_id", spread_by=["own"]
    )
    duplicate_counts = doc_counts.rows.withColumn("count", col("count") - 1)
    totals = duplicate_counts.union(neighbors.select("own", "count")).groupBy("set_id")
    totals = totals.agg(F.sum("count").alias("n_links"))
    doc_totals = skew_aware_join(
        pairs.copies, totals, "set_id", "left", spread_by=["doc_id"]
    )
    return doc_totals.select("doc_id", coalesce("n_links", lit(0)).alias("n_links"))


def _build_prefix_index(
    documents: DataFrame, width: int, threshold: float
) -> _PrefixIndex:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must lie in (0, 1]."
        )
    similarity = SimilarityConfig(
        width, *Fraction(threshold).limit_denominator().as_integer_ratio()
    )
    corpus = deduplicate_by_key(documents, "doc_id", "text")
    signatures, metrics = as_table_with_metrics(
        _compute_signatures(corpus, width), n_uses=F.sum("n_shingles")
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sets = signatures.filter(is_matchable).groupBy("set_key")
    sets = measure(
        sets.agg(F.min("doc_id").alias("set_id"), F.min("n_shingles").alias("size"))
    )
    doc_to_set = skew_aware_join(
        signatures, sets, "set_key", "left", is_matchable, spread_by=["doc_id"]
    )
    doc_to_set = as_table(doc_to_set.select("doc_id", "n_shingles", "set_id"))

    distinct_docs = exclude_doc_ids(
        corpus.dropna(subset="doc_id"), doc_to_set.filter("doc_id != set_id")
    )
    occurrences = _find_shared_shingles(distinct_docs, width, metrics["n_uses"] or 0)
    members, entries = _group_by_prefix(
        _build_prefix_entries(occurrences, sets.rows.drop("set_key"), similarity)
    )
    return _PrefixIndex(similarity, corpus, doc_to_set, members, entries)


def _compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(to_text_buffer(texts, LOWERCASE_TABLE))
    hashes = hash_words(words)
    shingles = window_hashes(hashes, width)
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start < width:
            yield window_hashes(hashes[start:end], end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )


def _compute_signatures(corpus: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles` and `set_key`, a hash of its shingle set."""

    def hash_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = list(_compute_shingle_sets(batch["text"], width))
            sizes = list(map(len, sets))
            keys = list(map(xxhash.xxh3_128_digest, sets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys}
            )

    return repartition_small_input(corpus).mapInArrow(
        hash_shingle_sets, "doc_id long, n_shingles long, set_key binary"
    )


def _find_shared_shingles(
    distinct_docs: DataFrame, width: int, n_uses: int
) -> DataFrame:
    """Return (`shingle`, `set_id`, `frequency`) rows for shingles that occur in multiple sets.

    From this stage on, a shingle is identified by its bucket plus 32 more hash bits. Collisions can
    add false candidates but cannot cause missed matches.
    """
    n_buckets = estimate_bucket_count(distinct_docs.sparkSession, n_uses)

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        sets = list(_compute_shingle_sets(batch["text"], width))
        set_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
        return build_records(
            _OCCURRENCE_DTYPE,
            shingle=np.concatenate(sets) % (n_buckets << 32),
            set_id=set_ids,
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in coalesce_arrays(
            map(extract_occurrences, split_batches(batches)), RECORDS_PER_STEP
        ):
            buckets = occurrences["shingle"] >> 32
            to_spread = mark_hot_keys(occurrences, "shingle", _HOT_KEY_THRESHOLD)
            buckets[to_spread] = (
                mix64(occurrences["set_id"][to_spread].view(np.uint64)) % n_buckets
            )
            yield pack_records(occurrences, buckets)

    def count_frequencies(packed: pa.Table) -> pa.Table:
        """Count shingles in a bucket. Hot shingles span buckets, so their frequency is left null."""
        occurrences = unpack_records(packed, _OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["shingle"].copy())
        run_starts, run_lengths = find_runs(occurrences["shingle"][order])
        is_hot = np.logical_or.reduceat(occurrences["crowded"][order], run_starts)
        frequency = np.repeat(np.where(is_hot, 0, run_lengths), run_lengths)
        shared_indices = order[frequency != 1]
        frequency = frequency[frequency != 1]
        columns = {
            name: occurrences[name][shared_indices] for name in ("shingle", "set_id")
        }
        return pa.table(
            {**columns, "frequency": pa.array(frequency, mask=frequency == 0)}
        )

    buckets = (
        repartition_deterministically(distinct_docs)
        .mapInArrow(assign_buckets, PACKED_SCHEMA)
        .groupBy("bucket")
    )
    occurrences = as_table(
        buckets.applyInArrow(
            count_frequencies, "shingle long, set_id long, frequency long"
        )
    )
    hot_occurrences = occurrences.filter("frequency IS NULL").drop("frequency")
    hot_counts = hot_occurrences.groupBy("shingle").agg(count("*").alias("frequency"))
    hot_with_counts = skew_aware_join(
        hot_occurrences, hot_counts, "shingle", "left", spread_by=["set_id"]
    )
    return occurrences.filter("frequency IS NOT NULL").union(hot_with_counts)


def _build_prefix_entries(
    occurrences: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an index entry for each shared shingle in a set's prefix, with `size` and `reach`.

    Shingles unique to a set sort first, and most sets have enough of them to fill their prefix. The
    remaining sets get a `typical` score that increases with the frequency of their shingles.
    """
    size = col("size")
    shared_stats = occurrences.groupBy("set_id").agg(
        count("*").alias("n_shared"),
        F.sum(floor(16 * log2("frequency"))).alias("weight"),
    )
    n_unique = size - col("n_shared")
    typicality = col("weight") / size
    candidate_sets = shared_stats.join(sets, "set_id").filter(
        similarity.is_in_prefix(size, n_unique)
    )
    candidate_sets = candidate_sets.select(
        "set_id", size, n_unique.alias("n_own"), typicality.alias("typical")
    )
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy("frequency", "shingle")
    )
    ranked = skew_aware_join(occurrences, candidate_sets, "set_id").withColumn(
        "at", col("n_own") + rank - 1
    )
    max_match_size = similarity.reach(size, col("at")).alias("reach")
    prefixes = ranked.filter(similarity.is_in_prefix(size, col("at")))
    return as_table(
        prefixes.select("shingle", "set_id", size, max_match_size, "typical", "at")
    )


def _group_by_prefix(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group sets by prefix and size, returning the set-to-group mapping and the groups' entries."""
    unique_prefix_id = when(F.min("at") > 0, col("set_id"))
    key = struct(F.min("size"), unique_prefix_id, bit_xor(xxhash64("shingle", "at")))
    keyed = materialize(prefixes.groupBy("set_id").agg(key.alias("key")))
    groups = measure(keyed.groupBy("key").agg(F.min("set_id").alias("group_id")))
    members = skew_aware_join(keyed, groups, "key", "left", spread_by=["set_id"]).drop(
        "key"
    )
    entries = prefixes.withColumnRenamed("set_id", "group_id").drop("at")
    return as_table(members), skew_aware_join(entries, groups, "group_id", "left_semi")


def _cluster_sets(index: _PrefixIndex) -> SizedDataFrame:
    """Return the connected components of the similarity graph over shingle sets."""
    members, entries = index.members, index.entries
    non_representatives = members.filter("set_id != group_id")
    representative_pairs = non_representatives.select("set_id", "group_id")
    checked_pairs = as_table(
        _deduplicate_pairs(_generate_pivot_pairs(entries).union(representative_pairs))
    )
    components = connected_components(
        _verified(checked_pairs, index).rows.drop("jaccard")
    )

    # Give each multi-member group a synthetic posting list so its members can be paired with each
    # other. The key is negative, so it cannot collide with a real shingle.
    synthetic_key = xxhash64("group_id").bitwiseOR(lit(-(1 << 63)))
    synthetic_entries = non_representatives.select(
        synthetic_key, "group_id", lit(0), lit(0), lit(0)
    ).distinct()
    entries = entries.union(synthetic_entries)
    n_probes = _FIRST_PROBES
    while True:
        sets = measure(with_component_id(members, "set_id", components))
        postings = _find_cross_cluster_postings(entries, sets.rows)
        if not postings.n_rows:
            return components
        group_pairs, is_complete = _generate_group_pairs(
            postings.rows, n_probes * postings.n_rows
        )
        pairs = measure(
            _expand_group_pairs(group_pairs, sets).join(
                checked_pairs, ["first", "second"], "left_anti"
            )
        )
        if pairs.n_rows:
            matches = _verified(pairs.rows, index)
            if matches.n_rows:
                components = connected_components(
                    components.rows.union(matches.rows.drop("jaccard"))
                )
        if is_complete:
            return components
        entries = postings.rows.select(*entries.columns).distinct()
        checked_pairs = as_table(checked_pairs.union(pairs.rows))
        n_probes = n_probes * _PROBE_GROWTH_FACTOR


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each group with the pivot (highest `typical` score) of each of its posting lists.

    Only pairs that pass the size and position filters are returned.
    """
    pivot = F.max(struct("typical", "group_id", "size", "reach")).alias("best")
    pivot_cols = [
        col("best")[name].alias(f"probe_{name}")
        for name in ("group_id", "size", "reach")
    ]
    pivots = entries.groupBy("shingle").agg(pivot).select("shingle", *pivot_cols)
    pairs = salted_join(entries, pivots, "shingle", "left", spread_by=["group_id"])
    candidates = pairs.filter(f"group_id != probe_group_id AND {_CANDIDATE_FILTER_SQL}")
    return candidates.select("group_id", "probe_group_id")


def _find_cross_cluster_postings(entries: DataFrame, sets: DataFrame) -> SizedDataFrame:
    """Return the posting lists that span multiple clusters, with an entry per group and cluster.

    `main` is the cluster with the most entries in each list.
    """
    group_clusters = sets.select("group_id", "component_id").distinct()
    postings = skew_aware_join(
        entries, group_clusters, "group_id", spread_by=["shingle"]
    )
    cluster_sizes = (
        postings.groupBy("shingle", "component_id").count().groupBy("shingle")
    )
    main_clusters = cluster_sizes.agg(
        max_by("component_id", "count").alias("main"), count("*").alias("n")
    )
    cross_cluster = main_clusters.filter("n > 1").drop("n")
    return measure(
        skew_aware_join(postings, cross_cluster, "shingle", spread_by=["group_id"])
    )


def _generate_group_pairs(postings: DataFrame, budget: float) -> tuple[DataFrame, bool]:
    """Return cross-cluster candidate pairs of groups, and whether the result is complete.

    The probe side of each pair is outside its posting list's main cluster. The size and position
    filters are evaluated once per distinct size and reach in a list, which counts the pairs without
    generating them. If the count exceeds `budget`, only a sample of the probes is used; the matches
    they find usually make the remaining pairs unnecessary.
    """
    join_keys = ["shingle", "size", "reach"]
    probe_cols = ["group_id", "component_id", "size", "reach"]
    key_counts = postings.groupBy(join_keys).count()
    candidate_filter = expr(_CANDIDATE_FILTER_SQL)
    probes = postings.filter("component_id != main")
    probes = probes.select(
        "shingle", *(col(name).alias(f"probe_{name}") for name in probe_cols)
    )
    probes, metrics = as_table_with_metrics(
        skew_aware_join(
            probes,
            key_counts,
            "shingle",
            where=candidate_filter,
            spread_by=["probe_group_id"],
        ),
        n_pairs=F.sum("count"),
    )
    n_shards = max(1, math.ceil((metrics["n_pairs"] or 0) / budget))
    shard = pmod(xxhash64("probe_group_id", "probe_component_id"), lit(n_shards))
    is_cross_cluster = col("component_id") != col("probe_component_id")
    pairs = skew_aware_join(
        postings,
        probes.filter(shard == 0),
        join_keys,
        where=is_cross_cluster,
        spread_by=probe_cols[:1],
    )
    pairs = pairs.select(
        "group_id", "component_id", "probe_group_id", "probe_component_id"
    )
    return pairs.distinct(), n_shards == 1


def _expand_group_pairs(group_pairs: DataFrame, sets: SizedDataFrame) -> DataFrame:
    """Expand pairs of (group, cluster) keys into pairs of their member sets."""
    join_keys = ["group_id", "component_id"]
    half_expanded = skew_aware_join(
        materialize(group_pairs), sets, join_keys, spread_by=["probe_group_id"]
    )
    half_expanded = half_expanded.select(
        "set_id", "probe_group_id", "probe_component_id"
    ).toDF("other", *join_keys)
    pairs = skew_aware_join(half_expanded, sets, join_keys, spread_by=["other"])
    return _deduplicate_pairs(pairs.select("set_id", "other"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = pairs.columns
    return pairs.select(
        least(*id_cols).alias("first"), greatest(*id_cols).alias("second")
    ).distinct()


def _verified(pairs: DataFrame, index: _PrefixIndex) -> SizedDataFrame:
    """Return the pairs whose full texts meet the threshold, with their `jaccard` similarity."""
    id_cols = pairs.columns
    similarity = index.similarity

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "first_text"):
            sets = (
                _compute_shingle_sets(batch[f"{id_col}_text"], similarity.width)
                for id_col in id_cols
            )
            jaccard = pa.array(map(similarity.of_link, *sets), pa.float64())
            yield batch.select(id_cols).append_column("jaccard", jaccard).drop_null()

    candidate_ids = pairs.select(explode(array(*id_cols)).alias("doc_id")).distinct()
    texts = materialize(
        skew_aware_join(index.corpus, candidate_ids, "doc_id", "left_semi")
    )
    for id_col in id_cols:
        pairs = salted_join(
            pairs,
            texts.toDF(id_col, f"{id_col}_text"),
            id_col,
            "left",
            spread_by=id_cols,
        )
    return measure(
        pairs.mapInArrow(verify_batches, "first long, second long, jaccard double")
    )
