"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a directory containing:

- `payload/*.bin`: raw little-endian token ids, with documents concatenated in `doc_id` order.
- `index/*.mph`: one file per key bucket, holding the cells of a minimal perfect hash followed by
  one slot per key with its fingerprint, shard, offset and length. A lookup takes four small reads.
- `shards` and `buckets`: Parquet manifests of those files. `keys`: a Parquet table of the keys.
- `store.json`: the token id dtype and the totals. It is written last and acts as the commit marker.

A key is a `doc_id` and a `copy` number, the zero-based index among rows with that id. Each task
attempt writes its own files and the manifests list only those of successful attempts, so executor
loss and speculative execution cannot corrupt a store. Tasks access the store through `pyarrow.fs`.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    spark_partition_id,
    substring,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from tamis.llm import perfect_hash
from tamis.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges, find_runs
from tamis.llm.corpus import total_text_bytes
from tamis.llm.texts import iter_row_slices
from tamis.llm.tokenizing import Encoder
from tamis.operators.columns import with_columns_once
from tamis.operators.joins import skew_aware_join
from tamis.sources.filesystem import qualify_path, require_path_absent
from tamis.sources.tables import create_literal_df
from tamis.workspace import (
    materialize,
    materialize_with_metrics,
    measure,
    make_unique_name,
)

_TEXT_BYTES_PER_STEP = 2 << 20
_KEYS_PER_BUCKET = 1 << 18
# Sort rows with the same id by a text prefix, which keeps the sampled partition bounds small.
_SORT_PREFIX_LENGTH = 16
# Coalesce reads separated by a gap smaller than this, up to a read size limit.
_MAX_GAP_BYTES = 16 << 10
_READ_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_BUCKET_SEED, _FINGERPRINT_SEED = 1 << 32, 1 << 33

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_KEYS_SCHEMA = "doc_id long, copy long"
_LOCATIONS_SCHEMA = f"{_KEYS_SCHEMA}, shard long, offset long, n_tokens long"
_SHARDS_SCHEMA = "shard long, file string, start long, n_tokens long"
_BUCKETS_SCHEMA = "bucket long, file string, seed long, n_cells long, n_keys long"


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    special_as_text: bool = False,
    text_bytes_per_shard: int = 64 << 20,
) -> TokenStore:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new directory.

    With `special_as_text`, special tokens that appear in a text are encoded as ordinary text.

    A null text is treated as empty and yields only the end id. Invalid UTF-8 is replaced. Rows with
    a duplicate `doc_id` are all stored, ordered by text prefix and then by text hash, and may span
    multiple shards. Null ids sort first. Other columns are ignored, and empty input produces an
    empty store.
    """
    spark = documents.sparkSession
    require_path_absent(spark, store_dir)
    store_dir = qualify_path(spark, store_dir)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    encoder_args = spark.sparkContext.broadcast((tokenizer_json, special_as_text))

    n_cores = spark.sparkContext.defaultParallelism
    n_shards = n_cores * (
        total_text_bytes(documents) // (n_cores * text_bytes_per_shard) + 1
    )
    sort_keys = ["doc_id", substring("text", 1, _SORT_PREFIX_LENGTH), xxhash64("text")]
    locations, totals = materialize_with_metrics(
        # The input partition id acts as a salt, so even identical rows can go to different shards.
        documents.select(
            col("doc_id").cast("long"), "text", spark_partition_id().alias("part")
        )
        .repartitionByRange(n_shards, *sort_keys, "part")
        .sortWithinPartitions(sort_keys)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(
            lambda batches: _write_shard(
                batches, store_dir, encoder_args, end_id, id_dtype
            ),
            f"{_LOCATIONS_SCHEMA}, file string",
        ),
        n_documents=F.count("*"),
        n_tokens=coalesce(F.sum("n_tokens"), lit(0)),
    )

    shards = _collect_shard_summaries(locations)
    locations = _renumber_copies_across_shards(locations, shards)
    starts = itertools.accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [
        (shard.shard, shard.file, start, shard.n_tokens)
        for shard, start in zip(shards, starts)
    ]
    create_literal_df(spark, manifest_rows, _SHARDS_SCHEMA).write.parquet(
        f"{store_dir}/shards"
    )
    locations.select("doc_id", "copy").write.parquet(f"{store_dir}/keys")
    n_buckets = max(4 * n_cores, math.ceil(totals["n_documents"] / _KEYS_PER_BUCKET))
    buckets = (
        locations.drop("file")
        .withColumn("bucket", _bucket(n_buckets))
        .groupBy("bucket")
    )
    buckets = buckets.applyInArrow(
        lambda rows: _write_index(rows, store_dir), _BUCKETS_SCHEMA
    )
    buckets.write.parquet(f"{store_dir}/buckets")
    with _open_output(store_dir, "store.json") as metadata_file:
        metadata_file.write(
            json.dumps({"ids": id_dtype, "n_buckets": n_buckets, **totals}).encode()
        )
    return TokenStore(spark, store_dir)


class TokenStore:
    """Reader for a tokenized corpus, supporting point lookups and distributed bulk reads."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.folder = qualify_path(spark, store_dir)
        with _open_input(self.folder, "store.json") as metadata_file:
            self.description = json.loads(metadata_file.read())
        self._keys, self._shards, self._buckets = (
            spark.read.schema(schema).parquet(f"{self.folder}/{name}")
            for name, schema in (
                ("keys", _KEYS_SCHEMA),
                ("shards", _SHARDS_SCHEMA),
                ("buckets", _BUCKETS_SCHEMA),
            )
        )

    def keys(self) -> DataFrame:
        """Return the `doc_id` and `copy` of every stored document."""
        return self._keys

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        A lookup takes five reads. The first call also loads the manifests.
        """
        indexes, shard_files = self._files
        key = _build_key_matrix(pa.array([doc_id], pa.int64()), pa.array([copy]))
        index = indexes.get(_assign_buckets(key, self.description["n_buckets"])[0])
        slots = _lookup_slots(key, self.folder, index)[1] if index else []
        if not len(slots):
            return None
        _, offset, shard, n_tokens = slots[0].tolist()
        with _open_input(self.folder, shard_files[shard]) as payload:
            return _read_array(
                payload, 0, np.dtype(self.description["ids"]), offset, n_tokens
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up `keys` in the index and read the matching documents from the shards.

        `keys` has `doc_id` and optionally `copy`. The result adds `start` (the number of tokens in
        all preceding documents), `n_tokens`, and `ids` as little-endian unsigned 32-bit integers.
        """
        store_dir = self.folder
        dtype = np.dtype(self.description["ids"])

        def locate_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, count in zip(*find_runs(batch["bucket"].to_numpy())):
                    yield _lookup_locations(batch.slice(start, count), store_dir)

        def load_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_PER_BATCH
                for start, count in zip(
                    *find_runs(batch["shard"].to_numpy() << 32 | chunk_ids)
                ):
                    yield _read_documents(batch.slice(start, count), store_dir, dtype)

        copy = coalesce("copy", lit(0)) if "copy" in keys.columns else lit(0)
        lookup_keys = keys.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        )
        lookup_keys = with_columns_once(
            lookup_keys, {"bucket": _bucket(self.description["n_buckets"])}
        )
        lookup_keys = skew_aware_join(lookup_keys, self._buckets, "bucket").hint(
            "rebalance", "bucket"
        )
        locations = materialize(
            lookup_keys.sortWithinPartitions("bucket").mapInArrow(
                locate_documents, _LOCATIONS_SCHEMA
            )
        )
        read_block = floor(col("offset") * dtype.itemsize / _READ_BYTES)
        shards = measure(self._shards.drop("n_tokens"))
        return (
            skew_aware_join(locations, shards, "shard")
            .repartition(shards.n_rows or 1, "shard", read_block)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                load_documents, f"{_KEYS_SCHEMA}, start long, n_tokens long, ids binary"
            )
        )

    @functools.cached_property
    def _files(self) -> tuple[dict[int, dict], dict[int, str]]:
        indexes = {index.bucket: index.asDict() for index in self._buckets.collect()}
        return indexes, dict(self._shards.select("shard", "file").collect())


def _resolve_path(store_dir: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop formats local paths with a scheme but without escaping, so they are not valid URIs.
    filesystem, path = pyarrow.fs.FileSystem.from_uri(store_dir.removeprefix("file:"))
    return filesystem, f"{path}/{name}"


def _open_output(store_dir: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(store_dir, name)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def _open_input(store_dir: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(store_dir, name)
    return filesystem.open_input_file(path)


def _read_array(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, base_offset + start * dtype.itemsize),
        dtype,
    )


def _read_ranges(
    file: pa.NativeFile,
    base_offset: int,
    dtype: np.dtype,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Read sorted ranges of an array stored at byte `base_offset`, coalescing nearby reads."""
    ends, parts = starts + sizes, []
    follows_gap = (starts - np.append(0, ends[:-1])) * dtype.itemsize >= _MAX_GAP_BYTES
    for first, count in zip(
        *find_runs(np.cumsum(follows_gap) + starts * dtype.itemsize // _READ_BYTES)
    ):
        group = slice(first, first + count)
        block_start = int(starts[first])
        block = _read_array(
            file, base_offset, dtype, block_start, int(ends[group][-1]) - block_start
        )
        parts.append(block[concat_ranges(starts[group] - block_start, sizes[group])])
    return np.concatenate(parts)


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    unique_indices, inverse = np.unique(indices.astype(np.int64), return_inverse=True)
    return _read_ranges(
        file, base_offset, dtype, unique_indices, np.ones_like(unique_indices)
    )[inverse]


def _build_key_matrix(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    return np.column_stack(
        [doc_ids.fill_null(0), copies, doc_ids.is_null().cast(pa.int64())]
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (perfect_hash.hash_keys(keys, _BUCKET_SEED) % n_buckets).astype(np.int64)


def _bucket(n_buckets: int) -> Column:
    @arrow_udf("long")
    def bucket_udf(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(_assign_buckets(_build_key_matrix(doc_ids, copies), n_buckets))

    return bucket_udf("doc_id", "copy")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    store_dir: str,
    encoder_args: Broadcast,
    end_id: int,
    id_dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's token ids to one shard file and yield each document's location."""
    chunks = (
        b[rows]
        for b in batches
        for rows in iter_row_slices(b["text"], _TEXT_BYTES_PER_STEP)
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    # A task has one core, but by default the tokenizer starts a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(*encoder_args.value)
    shard = TaskContext.get().partitionId()
    n_written = 0
    shard_path = f"payload/{make_unique_name(f'{shard:07}')}.bin"
    with _open_output(store_dir, shard_path) as payload:
        for chunk in _with_copy_numbers(itertools.chain([first_chunk], chunks)):
            ids, offsets = encoder.encode(chunk["text"])
            payload.write(np.insert(ids.astype(id_dtype), offsets[1:], end_id))
            offsets = n_written + offsets + np.arange(len(offsets))
            n_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "copy": chunk["copy"],
                    "shard": np.full(len(chunk), shard),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(shard_path, len(chunk)),
                }
            )


def _with_copy_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `copy`, the zero-based row number within each run of equal `doc_id` in a shard."""
    last_id, n_seen = None, 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        run_starts, run_lengths = find_runs(
            doc_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        copies = np.arange(len(batch)) - np.repeat(run_starts, run_lengths)
        if doc_ids[0].as_py() == last_id:
            copies[: run_lengths[0]] += n_seen
        last_id = doc_ids[-1].as_py()
        n_seen = copies[-1] + 1
        yield batch.append_column("copy", pa.array(copies))


def _collect_shard_summaries(locations: DataFrame) -> list[Row]:
    """Return one row per shard, in shard order, with its token count and boundary keys."""
    summaries = locations.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens"),
        min_by("doc_id", "offset").alias("first_id"),
        max_by("doc_id", "offset").alias("last_id"),
        max_by("copy", "offset").alias("last_copy"),
    )
    return sorted(summaries.collect())


def _renumber_copies_across_shards(
    locations: DataFrame, shards: list[Row]
) -> DataFrame:
    """Offset `copy` for ids that span shards, so numbering continues from the previous shard."""
    copy_offsets, last_id, n_seen = [], None, 0
    for shard in shards:
        if n_seen and shard.first_id == last_id:
            copy_offsets.append((shard.shard, last_id, n_seen))
        n_seen = shard.last_copy + 1 + (n_seen if shard.last_id == last_id else 0)
        last_id = shard.last_id
    if not copy_offsets:
        return locations
    offsets_df = create_literal_df(
        locations.sparkSession, copy_offsets, "shard long, first_id long, n_seen long"
    )
    joined = skew_aware_join(
        locations, offsets_df, "shard", "left", expr("doc_id <=> first_id")
    )
    return joined.withColumn("copy", col("copy") + zeroifnull("n_seen")).select(
        locations.columns
    )


def _write_index(locations: pa.Table, store_dir: str) -> pa.Table:
    keys = _build_key_matrix(locations["doc_id"], locations["copy"])
    bucket = locations["bucket"][0].as_py()
    cells, seed = perfect_hash.build_table(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slots["fingerprint"] = perfect_hash.hash_keys(keys, _FINGERPRINT_SEED)
    for name in ("shard", "offset", "n_tokens"):
        slots[name] = locations[name].to_numpy()
    index_path = f"index/{make_unique_name(f'{bucket:07}')}.mph"
    with _open_output(store_dir, index_path) as index_file:
        index_file.write(cells.tobytes() + slots.tobytes())
    row = {
        "bucket": bucket,
        "file": index_path,
        "seed": seed,
        "n_cells": len(cells),
        "n_keys": len(keys),
    }
    return pa.Table.from_pylist([row])


def _lookup_slots(
    keys: np.ndarray, store_dir: str, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and slots of the keys found in a bucket.

    Keys that are not in the bucket are rejected by the fingerprint check.
    """
    cell_indices = perfect_hash.compute_cell_indices(
        keys, index["n_cells"], index["seed"]
    )
    with _open_input(store_dir, index["file"]) as file:
        cells = _read_items(file, 0, np.dtype("<u4"), cell_indices)
        slot_indices = np.bitwise_xor.reduce(cells, axis=1) % index["n_keys"]
        slots = _read_items(
            file, index["n_cells"] * cells.itemsize, _SLOT_DTYPE, slot_indices
        )
    is_match = slots["fingerprint"] == perfect_hash.hash_keys(keys, _FINGERPRINT_SEED)
    return np.flatnonzero(is_match), slots[is_match]


def _lookup_locations(lookup_keys: pa.RecordBatch, store_dir: str) -> pa.RecordBatch:
    """Return the locations of keys in one bucket. Each input row carries the index metadata."""
    (index,) = lookup_keys[:1].to_pylist()
    matched_rows, slots = _lookup_slots(
        _build_key_matrix(lookup_keys["doc_id"], lookup_keys["copy"]), store_dir, index
    )
    keys = {name: lookup_keys[name].take(matched_rows) for name in ("doc_id", "copy")}
    locations = {
        name: slots[name].astype(np.int64) for name in ("shard", "offset", "n_tokens")
    }
    return pa.record_batch(keys | locations)


def _read_documents(
    locations: pa.RecordBatch, store_dir: str, dtype: np.dtype
) -> pa.RecordBatch:
    """Read documents from one shard. `locations` must be sorted by offset."""
    offsets = locations["offset"].to_numpy()
    sizes = locations["n_tokens"].to_numpy()
    with _open_input(store_dir, locations["file"][0].as_py()) as payload:
        ids = _read_ranges(payload, 0, dtype, offsets, sizes).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": locations["doc_id"],
            "copy": locations["copy"],
            "start": locations["start"].to_numpy() + offsets,
            "n_tokens": sizes,
            "ids": to_binary_array(ids, sizes_to_offsets(sizes)),
        }
    )
