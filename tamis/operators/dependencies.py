"""Discovery and validation of functional dependencies and keys from a table's data.

Columns must have atomic types. Nulls compare equal, and duplicate rows do not affect the results.
Only check results are collected to the driver; their size depends on the columns, not the rows.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nanvl,
    struct,
    unix_micros,
    zeroifnull,
)

from tamis.sources.tables import create_literal_df
from tamis.workspace import run_in_parallel

Columns = tuple[str, ...]


class FunctionalDependency(NamedTuple):
    """A dependency `lhs -> rhs`: rows that are equal on `lhs` are also equal on `rhs`."""

    lhs: Columns
    rhs: Columns

    @property
    def spelling(self) -> tuple[str, str]:
        return ",".join(self.lhs), ",".join(self.rhs)

    def implies(self, other: FunctionalDependency) -> bool:
        """Return whether `other` follows from this dependency by adding determinant columns."""
        return set(self.lhs) <= set(other.lhs) and set(other.rhs) <= set(
            self.lhs + self.rhs
        )


def enumerate_column_sets(columns: Iterable[str], max_width: int) -> list[Columns]:
    """Return all sets of 1 to `max_width` columns, smallest first, each sorted alphabetically."""
    names = sorted(columns)
    widths = range(1, max_width + 1)
    return [
        subset for width in widths for subset in itertools.combinations(names, width)
    ]


def check_dependencies(
    df: DataFrame, dependencies: Sequence[FunctionalDependency]
) -> DataFrame:
    """Return `lhs`, `rhs`, `n_groups`, `n_broken` and `holds` for each dependency.

    All dependencies are checked in one scan. A group violates a dependency if its minimum and
    maximum RHS values differ, so the aggregation state is two values regardless of group size.
    """
    by_lhs: dict[Columns, list[FunctionalDependency]] = defaultdict(list)
    for dependency in dependencies:
        by_lhs[dependency.lhs].append(dependency)
    index_rows = [
        (set_id, slot, *dependency.spelling)
        for set_id, lhs_dependencies in enumerate(by_lhs.values())
        for slot, dependency in enumerate(lhs_dependencies)
    ]
    index_df = create_literal_df(
        df.sparkSession, index_rows, "_set int, _slot int, lhs string, rhs string"
    )
    n_violations = zeroifnull(get("_broken", "_slot"))
    return index_df.join(_count_groups(df, by_lhs), "_set", "left").select(
        "lhs",
        "rhs",
        zeroifnull("n_groups").alias("n_groups"),
        n_violations.alias("n_broken"),
        (n_violations == 0).alias("holds"),
    )


def _count_groups(
    df: DataFrame, by_lhs: dict[Columns, list[FunctionalDependency]]
) -> DataFrame:
    """For each LHS (`_set`), count all groups (`n_groups`) and violating groups per RHS (`_broken`)."""
    cols = {name: col(f"`{name}`") for name in df.columns}
    string_cols = {
        name: _normalize_for_comparison(name, dtype).cast("string")
        for name, dtype in df.dtypes
    }
    keys = {
        f"_key_{i}": name
        for i, name in enumerate(sorted(set(itertools.chain(*by_lhs))))
    }
    slots = [f"_slot_{i}" for i in range(max(map(len, by_lhs.values())))]
    null = lit(None)

    def build_entry(set_id: int, lhs: Columns) -> Column:
        values = [cols[name] if name in lhs else null for name in keys.values()]
        values += [array([string_cols[name] for name in rhs]) for _, rhs in by_lhs[lhs]]
        fields = itertools.zip_longest(values, [*keys, *slots], fillvalue=null)
        return struct(
            lit(set_id).alias("_set"), *(value.alias(name) for value, name in fields)
        )

    entries = df.select(
        inline(array(*itertools.starmap(build_entry, enumerate(by_lhs))))
    )
    violation_flags = [(F.min(slot) != F.max(slot)).alias(slot) for slot in slots]
    groups = entries.groupBy("_set", *keys).agg(*violation_flags)
    violation_counts = array(*map(count_if, slots))
    return groups.groupBy("_set").agg(
        count("*").alias("n_groups"), violation_counts.alias("_broken")
    )


def _find_local_violations(
    df: DataFrame, candidates: Sequence[FunctionalDependency]
) -> set[FunctionalDependency]:
    """Return the candidates violated within a single Arrow batch, without shuffling the table.

    A violation in one batch is a violation in the table, so valid candidates are never pruned.
    This eliminates nearly all invalid candidates, each of which would otherwise cost a shuffle
    of the table. The rest still need a full check.
    """
    pairs = [(frozenset(lhs), frozenset(lhs + rhs)) for lhs, rhs in candidates]

    def find_violations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining, next_check = dict(enumerate(pairs)), 0
        for batch_index, batch in enumerate(batches):
            if batch_index < next_check:
                continue
            table = pa.table(batch)
            column_sets = set(itertools.chain(*remaining.values()))
            counts = {
                s: len(table.group_by(list(s), use_threads=False).aggregate([]))
                for s in column_sets
            }
            violated = [
                i
                for i, (lhs, combined) in remaining.items()
                if counts[lhs] != counts[combined]
            ]
            remaining = {i: remaining[i] for i in remaining.keys() - violated}
            # Back off exponentially: candidates that keep passing are probably valid.
            next_check = batch_index + 1 if violated else 2 * batch_index + 1
            yield pa.record_batch({"index": pa.array(violated, pa.int32())})

    normalized = df.select(*itertools.starmap(_normalize_for_comparison, df.dtypes))
    return {
        candidates[i]
        for (i,) in normalized.mapInArrow(find_violations, "index int")
        .distinct()
        .collect()
    }


def _normalize_for_comparison(name: str, data_type: str) -> Column:
    """Normalize a column so that bitwise and string equality both match Spark's equality."""
    value = col(f"`{name}`")
    if data_type == "timestamp":
        return unix_micros(value).alias(name)
    if data_type in ("float", "double"):
        return nanvl(value + 0.0, lit(float("nan"))).alias(name)
    return value


def _find_valid_dependencies(
    df: DataFrame,
    candidates: Sequence[FunctionalDependency],
    verify: Callable[[Sequence[FunctionalDependency]], list[FunctionalDependency]],
) -> dict[FunctionalDependency, bool]:
    """Map each valid candidate to whether it is minimal, i.e. not implied by a narrower one.

    Each call to `verify` checks the narrowest pending candidates against the full table. Wider
    candidates are deferred: they are either implied by those, or checked after those fail.
    """
    violated = _find_local_violations(df, candidates) if candidates else set()
    pending = [candidate for candidate in candidates if candidate not in violated]
    is_minimal: dict[FunctionalDependency, bool] = {}
    while pending:
        narrowest = [
            candidate
            for candidate in pending
            if not any(
                len(c.lhs) < len(candidate.lhs) and c.implies(candidate)
                for c in pending
            )
        ]
        verified = verify(narrowest)
        is_minimal |= {
            c: c in verified for c in pending if any(v.implies(c) for v in verified)
        }
        pending = [c for c in pending if c not in is_minimal and c not in narrowest]
    return is_minimal


def _verify_dependencies(
    df: DataFrame, candidates: Sequence[FunctionalDependency]
) -> list[FunctionalDependency]:
    verified = (
        check_dependencies(df, candidates)
        .filter("holds")
        .select("lhs", "rhs")
        .collect()
    )
    return [candidate for candidate in candidates if candidate.spelling in verified]


def _find_determined_columns(
    df: DataFrame, column_sets: Iterable[Columns]
) -> dict[FunctionalDependency, bool]:
    candidates = [
        FunctionalDependency(lhs, (c,))
        for lhs in column_sets
        for c in df.columns
        if c not in lhs
    ]
    return _find_valid_dependencies(
        df, candidates, functools.partial(_verify_dependencies, df)
    )


class _DistinctCountCache:
    """Cache of distinct counts for a table's column sets.

    A superkey has the same distinct count as all columns together. Full rows are therefore
    shuffled once however many sets are tested, and each set shuffles only its own columns.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        self.known: dict[frozenset[str], int] = {}

    def of(self, column_sets: Sequence[Sequence[str]]) -> list[int]:
        def count_distinct(names: frozenset[str]) -> int:
            return (
                self.df.select(*(f"`{name}`" for name in sorted(names)))
                .distinct()
                .count()
            )

        missing = list(set(map(frozenset, column_sets)) - self.known.keys())
        self.known.update(
            zip(missing, run_in_parallel(self.df.sparkSession, count_distinct, missing))
        )
        return [self.known[frozenset(names)] for names in column_sets]

    def superkeys(self, column_sets: Iterable[Columns]) -> dict[Columns, bool]:
        """Map each superkey in `column_sets` to whether it is minimal among those sets."""

        def verify(
            candidates: Sequence[FunctionalDependency],
        ) -> list[FunctionalDependency]:
            n_rows, *counts = self.of(
                [self.df.columns, *(key for key, _ in candidates)]
            )
            return [
                candidate for candidate, n in zip(candidates, counts) if n == n_rows
            ]

        candidates = [
            FunctionalDependency(key, tuple(self.df.columns)) for key in column_sets
        ]
        return {
            key: minimal
            for (key, _), minimal in _find_valid_dependencies(
                self.df, candidates, verify
            ).items()
        }


def compute_attribute_closures(
    df: DataFrame, column_sets: Sequence[Columns]
) -> DataFrame:
    """Return one `lhs, determined` row per column in each set's closure, including its own columns."""
    pairs = [(lhs, name) for lhs in column_sets for name in lhs]
    pairs += [(lhs, name) for lhs, (name,) in _find_determined_columns(df, column_sets)]
    rows = [(",".join(lhs), name) for lhs, name in pairs]
    return create_literal_df(df.sparkSession, rows, "lhs string, determined string")


def discover_dependencies(df: DataFrame, max_width: int = 3) -> DataFrame:
    """Find all dependencies of one column on up to `max_width` others and flag the minimal ones."""
    dependencies = _find_determined_columns(
        df, enumerate_column_sets(df.columns, max_width)
    )
    rows = [
        (*fd.spelling, len(fd.lhs), minimal) for fd, minimal in dependencies.items()
    ]
    schema = "lhs string, rhs string, width int, is_minimal boolean"
    return create_literal_df(df.sparkSession, rows, schema)


def discover_keys(df: DataFrame, max_width: int = 3) -> DataFrame:
    """Find all superkeys of up to `max_width` columns and flag the minimal ones."""
    superkeys = _DistinctCountCache(df).superkeys(
        enumerate_column_sets(df.columns, max_width)
    )
    rows = [(",".join(key), len(key), minimal) for key, minimal in superkeys.items()]
    return create_literal_df(
        df.sparkSession, rows, "key_columns string, width int, is_minimal boolean"
    )


def check_keys(df: DataFrame, candidates: Sequence[Columns]) -> DataFrame:
    """Check whether each column set is a superkey (`is_superkey`) and a minimal one (`is_key`)."""
    cache = _DistinctCountCache(df)
    n_rows, *counts = cache.of([df.columns, *candidates])
    n_values = dict(zip(candidates, counts))
    superkeys = [candidate for candidate in candidates if n_values[candidate] == n_rows]

    subsets_by_key = {
        key: set(itertools.combinations(key, len(key) - 1)) for key in superkeys
    }
    non_empty_subsets = sorted(set().union(*subsets_by_key.values()) - {()})
    subset_superkeys = set(cache.superkeys(non_empty_subsets))
    if n_rows <= 1:
        subset_superkeys.add(())
    keys = [
        superkey
        for superkey, subsets in subsets_by_key.items()
        if not subsets & subset_superkeys
    ]

    rows = [
        (",".join(c), n_values[c], n_rows, c in superkeys, c in keys)
        for c in candidates
    ]
    schema = """candidate string, n_values bigint, n_distinct_rows bigint, is_superkey boolean,
        is_key boolean"""
    return create_literal_df(df.sparkSession, rows, schema)
