"""Integrity constraints that Parquet tables cannot enforce. Violations are counted, not raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tamis.functions.logic import all_not_null
from tamis.operators.reshaping import union_by_name

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class PrimaryKey:
    """Violated by every row with a duplicate key, including the first occurrence."""

    table: str
    columns: tuple[str, ...]
    rule = "primary_key"

    def judge(self, tables: Tables) -> DataFrame:
        counts = tables[self.table].groupBy(*self.columns).count()
        return counts.select("count", (col("count") > 1).alias("broken"))


@dataclass(frozen=True)
class ForeignKey:
    """Violated by every row whose non-null key has no match in the same columns of `parent`."""

    table: str
    columns: tuple[str, ...]
    parent: str
    rule = "foreign_key"

    def judge(self, tables: Tables) -> DataFrame:
        counts = tables[self.table].groupBy(*self.columns).count()
        parent_keys = (
            tables[self.parent]
            .select(*self.columns)
            .distinct()
            .withColumn("_known", lit(1))
        )
        is_violation = (col("_known").isNull() & all_not_null(*self.columns)).alias(
            "broken"
        )
        return counts.join(parent_keys, list(self.columns), "left").select(
            "count", is_violation
        )


@dataclass(frozen=True)
class NotNull:
    """Violated by every row with a null in any of the columns."""

    table: str
    columns: tuple[str, ...]
    rule = "not_null"

    def judge(self, tables: Tables) -> DataFrame:
        is_violation = (~all_not_null(*self.columns)).alias("broken")
        return tables[self.table].select(lit(1).alias("count"), is_violation)


Constraint = PrimaryKey | ForeignKey | NotNull


def check_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one row per constraint with the table's `n_rows`, `n_violations` and `passed`."""
    reports = [
        constraint.judge(tables).agg(
            lit(constraint.table).alias("table_name"),
            lit(constraint.rule).alias("rule"),
            lit(",".join(constraint.columns)).alias("checked_columns"),
            zeroifnull(F.sum("count")).alias("n_rows"),
            zeroifnull(F.sum(when(col("broken"), col("count")))).alias("n_violations"),
        )
        for constraint in constraints
    ]
    return union_by_name(reports).withColumn("passed", col("n_violations") == 0)
