"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but later filters do not re-evaluate the expressions.

    Catalyst pushes a filter through a projection by inlining the expressions, which would repeat
    expensive work such as parsing for each predicate. Filters on a generator's output are not
    pushed down. The new columns are placed last.
    """
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(row))
    )
