"""Hash-based expressions that are deterministic across runs and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def null_safe_hash(columns: Sequence[Column | str]) -> Column:
    """Compute a 64-bit hash that accounts for null positions; plain `xxhash64` skips nulls."""
    return xxhash64(lit(0), *columns, *map(isnull, columns))


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
