"""Boolean predicates over multiple columns."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return all_of(map(isnotnull, columns))
