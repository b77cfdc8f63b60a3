"""Record packing, for shuffling billions of small records as one binary value per task and bucket.

With one row per word or shingle, Spark's per-row overhead would exceed the payload. Operators
instead pack the records, group the packed rows by `bucket`, and unpack one bucket at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tamis.llm.arrays import concat_ranges, find_runs

PACKED_SCHEMA = "bucket long, records binary"
# Number of records that are pre-aggregated and packed together.
RECORDS_PER_STEP = 1 << 19

_RECORDS_PER_BUCKET = 1 << 19


def estimate_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return a bucket count that keeps each bucket within task memory and partitions balanced."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * n_partitions, math.ceil(n_records / _RECORDS_PER_BUCKET))


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field given sets the length; omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def mark_hot_keys(records: np.ndarray, key: str, threshold: int) -> np.ndarray:
    """Set `crowded` on keys with over `threshold` records, and return the indices to redistribute.

    One record per hot key is left out of the result, so that it still reaches the key's own bucket
    and flags the key as hot there.
    """
    order = np.argsort(records[key].copy())
    run_starts, run_sizes = find_runs(records[key][order])
    run_starts = run_starts[run_sizes > threshold]
    run_sizes = run_sizes[run_sizes > threshold]
    records["crowded"][order[concat_ranges(run_starts, run_sizes)]] = True
    return order[concat_ranges(run_starts + 1, run_sizes - 1)]


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, transposed into byte planes for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    starts, sizes = find_runs(buckets)
    payloads = [
        record_bytes[start : start + size].tobytes("F")
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decode packed rows into a single structured array."""
    payloads = packed["records"].to_pylist() or [b""]
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.concatenate(byte_planes, axis=1).T.copy().view(dtype).ravel()
