"""Lossless decomposition of a wide table into normalized tables, inferred from its data.

Real data rarely has exact functional dependencies: one misspelled name violates them. A dependency
is therefore accepted if nearly all rows satisfy it, and violating rows are stored unchanged in an
exceptions table.
"""

from __future__ import annotations

import functools
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tamis.functions.hashing import null_safe_hash
from tamis.functions.logic import all_of, all_not_null
from tamis.operators.dependencies import Columns, FunctionalDependency
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranking import keep_first_per_key
from tamis.operators.reshaping import union_by_name
from tamis.workspace import as_table, run_in_parallel, materialize

# Minimum fraction of duplicate determinant values; a nearly unique one trivially determines any column.
MIN_DUPLICATE_RATIO = 0.1
# Maximum candidates per table scan, since a scan may shuffle one row per input row and candidate.
_CANDIDATES_PER_PASS = 32
# Fraction of groups in the split that is checked first, as a multiple of the tolerance.
_FIRST_SPLIT_FACTOR = 2


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per non-null key."""

    key: Columns
    rows: DataFrame

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.rows.columns if name not in self.key]


@dataclass(frozen=True)
class Decomposition:
    """A fact table, its dimension tables in join order, and the exception rows."""

    facts: DataFrame
    dimensions: Sequence[Dimension]
    exceptions: DataFrame

    def restore(self) -> DataFrame:
        """Reconstruct the original wide table, including duplicate rows."""
        wide_df = self.facts
        for dimension in self.dimensions:
            wide_df = skew_aware_join(wide_df, dimension.rows, dimension.key, "left")
        return self.exceptions.unionByName(wide_df)


def decompose(
    df: DataFrame, max_width: int = 2, tolerance: float = 0.1
) -> Decomposition:
    """Extract dependent columns into dimensions until each table's only determinant is its key.

    The result is in Boyce-Codd (and hence third) normal form with respect to dependencies that
    have up to `max_width` determinant columns and a violation rate of at most `tolerance`.
    """
    dimensions, fact_columns = _split(df, max_width, tolerance)
    flagged = df.withColumn("_fits", lit(True))
    for dimension in dimensions:
        variant = struct(*dimension.rows.columns).alias("_variant")
        flagged = (
            skew_aware_join(
                flagged.select("*", variant),
                _find_mismatched_variants(df, dimension),
                "_variant",
                "left",
            )
            .withColumn("_fits", col("_fits") & isnull("_misfit"))
            .drop("_variant", "_misfit")
        )
    facts = flagged.filter("_fits").select(*fact_columns)
    return Decomposition(
        facts, dimensions, flagged.filter("NOT _fits").select(*df.columns)
    )


def _find_mismatched_variants(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the value combinations (`_variant`) in `df` that the dimension would not restore.

    The result is usually small enough to broadcast even when the dimension is not, so the wide
    table can be checked without a shuffle.
    """
    columns = dimension.rows.columns
    aliases = {name: f"_stored_{name}" for name in dimension.attributes}
    is_match = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    variants = as_table(df.select(*columns).distinct())
    expected = dimension.rows.withColumnsRenamed(aliases)
    mismatches = skew_aware_join(variants, expected, dimension.key, "left").filter(
        ~is_match
    )
    return mismatches.select(
        struct(*columns).alias("_variant"), lit(True).alias("_misfit")
    )


def _split(
    df: DataFrame, max_width: int, tolerance: float, key: Columns = ()
) -> tuple[list[Dimension], list[str]]:
    """Recursively extract dimensions; return them and the remaining columns, which include `key`."""
    extracted: list[FunctionalDependency] = []
    remaining_cols = df.columns
    for width in range(1, min(max_width + 1, len(remaining_cols))):
        column_sets = itertools.combinations(remaining_cols, width)
        determinants = [
            columns for columns in column_sets if not (key and set(key) <= set(columns))
        ]
        errors = find_approximate_dependencies(
            df.select(*remaining_cols), determinants, tolerance
        )
        while best := _select_best_determinant(errors, remaining_cols, key):
            extracted.append(best)
            remaining_cols = [name for name in remaining_cols if name not in best.rhs]

    def build_dimensions(dependency: FunctionalDependency) -> list[Dimension]:
        dimension_df = materialize(_most_frequent_values(df, dependency))
        nested, dimension_cols = _split(
            dimension_df, max_width, tolerance, dependency.lhs
        )
        return [
            Dimension(dependency.lhs, dimension_df.select(*dimension_cols)),
            *nested,
        ]

    # Join in reverse extraction order, since a later dimension may hold the key of an earlier one.
    branches = run_in_parallel(df.sparkSession, build_dimensions, reversed(extracted))
    return list(itertools.chain(*branches)), remaining_cols


def _select_best_determinant(
    errors: dict[FunctionalDependency, float],
    remaining_cols: Sequence[str],
    key: Columns,
) -> FunctionalDependency | None:
    """Select the determinant with the most dependent columns, breaking ties by lowest total error."""
    dependents: dict[Columns, dict[str, float]] = defaultdict(dict)
    for (lhs, (name,)), error in errors.items():
        if name not in key and {name, *lhs} <= set(remaining_cols):
            dependents[lhs][name] = error
    if not dependents:
        return None
    best = min(
        dependents,
        key=lambda lhs: (-len(dependents[lhs]), sum(dependents[lhs].values()), lhs),
    )
    return FunctionalDependency(
        best, tuple(name for name in remaining_cols if name in dependents[best])
    )


def _most_frequent_values(df: DataFrame, dependency: FunctionalDependency) -> DataFrame:
    lhs, rhs = dependency
    variants = (
        df.filter(all_not_null(*lhs)).groupBy(*lhs, *rhs).agg(count("*").alias("_rows"))
    )
    return keep_first_per_key(
        variants, lhs, [desc("_rows"), *map(asc_nulls_last, rhs)]
    ).drop("_rows")


def find_approximate_dependencies(
    df: DataFrame, determinants: Sequence[Columns], tolerance: float
) -> dict[FunctionalDependency, float]:
    """Find single-column dependencies on `determinants` with an error of at most `tolerance`.

    The error is the number of rows that differ from their group's mode, divided by the number
    that could: all rows with a non-null determinant except the first of each group. It must also
    be under half the baseline error (with no determinant), which excludes near-constant columns.
    """
    hashed_df = df.select(
        *(when(all_not_null(name), xxhash64(name)).alias(name) for name in df.columns)
    )
    candidates = (
        _prune_candidates(hashed_df, determinants, tolerance) if determinants else []
    )
    errors = _compute_dependency_errors(hashed_df, candidates, tolerance)
    baselines = (
        _compute_baseline_errors(hashed_df, sorted({rhs for _, rhs in errors}))
        if errors
        else {}
    )
    return {fd: error for fd, error in errors.items() if error < baselines[fd.rhs] / 2}


def _compute_baseline_errors(
    hashed_df: DataFrame, rhs_sets: Sequence[Columns]
) -> dict[Columns, float]:
    """Compute the error of each single-column RHS with an empty determinant."""
    values = hashed_df.select(posexplode(array(*(name for (name,) in rhs_sets))))
    counts = values.groupBy("pos", "col").count()
    error = (F.sum("count") - F.max("count")) / (F.sum("count") - 1)
    return {
        rhs_sets[index]: baseline
        for index, baseline in counts.groupBy("pos").agg(error).collect()
    }


def _prune_candidates(
    hashed_df: DataFrame, determinants: Sequence[Columns], tolerance: float
) -> list[FunctionalDependency]:
    """Return the candidates that may be within tolerance, using one scan and no table shuffle.

    Within an Arrow batch, a group's global mode matches no more rows than its batch-local mode.
    The sum of per-batch violations is therefore a lower bound on the table's violations, and the
    row count is an upper bound on the error's denominator. A valid dependency is never pruned.
    """
    names = hashed_df.columns
    lhs_positions = [[names.index(name) for name in lhs] for lhs in determinants]

    def count_batch_violations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts, violations = np.zeros((2, len(lhs_positions), len(names)), np.int64)
        for batch in batches:
            codes = [_factorize(column) for column in batch.columns]
            for index, lhs in enumerate(lhs_positions):
                not_null = np.logical_and.reduce(
                    [np.asarray(batch[pos].is_valid()) for pos in lhs]
                )
                groups = functools.reduce(
                    _factorize_pairs, [codes[pos][not_null] for pos in lhs]
                )
                row_counts[index] += len(groups)
                violations[index] += [
                    _count_violations(groups, values[not_null]) for values in codes
                ]
        arrays = [np.arange(row_counts.size), row_counts.ravel(), violations.ravel()]
        yield pa.record_batch(arrays, names=["cell", "rows", "strays"])

    counts = hashed_df.mapInArrow(
        count_batch_violations, "cell bigint, rows bigint, strays bigint"
    )
    within_tolerance = F.sum("strays") <= tolerance * F.sum("rows")
    passed = (
        counts.groupBy("cell")
        .agg(within_tolerance.alias("passes"))
        .filter("passes")
        .collect()
    )
    candidates = [
        FunctionalDependency(lhs, (name,)) for lhs in determinants for name in names
    ]
    return [
        candidates[i]
        for i, _ in sorted(passed)
        if candidates[i].rhs[0] not in candidates[i].lhs
    ]


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as small integer codes, giving null its own code."""
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(first << 32 | second))


def _count_violations(groups: np.ndarray, values: np.ndarray) -> int:
    """Count the rows whose value differs from their group's mode."""
    variants, counts = np.unique(groups << 32 | values, return_counts=True)
    mode_counts = np.zeros(groups.max(initial=0) + 1, np.int64)
    np.maximum.at(mode_counts, variants >> 32, counts)
    return len(groups) - mode_counts.sum()


def _compute_dependency_errors(
    hashed_df: DataFrame, dependencies: Sequence[FunctionalDependency], tolerance: float
) -> dict[FunctionalDependency, float]:
    """Return the full-table errors within `tolerance`, for determinants with enough duplicates.

    Duplicates are counted first, once per determinant, which sets the allowed number of violations.
    Violations are additive across groups, so a dependency that exceeds the limit in the first
    split is rejected early, without shuffling the rest of the table for it.
    """
    duplicates: dict[Columns, Counter[int]] = {}
    for batch in itertools.batched(
        sorted({lhs for lhs, _ in dependencies}), _CANDIDATES_PER_PASS
    ):
        duplicates |= _count_duplicates(hashed_df, batch, tolerance)
    violations = {
        dependency: 0 for dependency in dependencies if dependency.lhs in duplicates
    }
    for split in (0, 1):
        pending = [
            dependency for dependency in violations if duplicates[dependency.lhs][split]
        ]
        for batch in itertools.batched(pending, _CANDIDATES_PER_PASS):
            mode_duplicates = _count_mode_duplicates(hashed_df, batch, split, tolerance)
            for dependency in batch:
                violations[dependency] += (
                    duplicates[dependency.lhs][split] - mode_duplicates[dependency]
                )
        violations = {
            d: n
            for d, n in violations.items()
            if n / duplicates[d.lhs].total() <= tolerance
        }
    return {
        dependency: n / duplicates[dependency.lhs].total()
        for dependency, n in violations.items()
    }


def _with_group_key(hashed_df: DataFrame, lhs: Columns, payload: Column) -> DataFrame:
    """Select the determinant's hash as `group`, plus `payload`, skipping null determinants."""
    non_null_df = hashed_df.filter(all_not_null(*lhs)) if lhs else hashed_df
    return non_null_df.select(xxhash64(*lhs, lit(0)).alias("group"), payload)


def _split_id(tolerance: float) -> Column:
    """Assign each `group` to a split by its hash: 0 for the split checked first, 1 for the rest."""
    hash_fraction = pmod("group", lit(1 << 20)) / (1 << 20)
    return (hash_fraction >= _FIRST_SPLIT_FACTOR * tolerance).cast("int")


def _count_duplicates(
    hashed_df: DataFrame, determinants: Sequence[Columns], tolerance: float
) -> dict[Columns, Counter[int]]:
    """Count each determinant's duplicates per split, omitting those below `MIN_DUPLICATE_RATIO`."""
    stacked = union_by_name(
        _with_group_key(hashed_df, lhs, lit(index).alias("index"))
        for index, lhs in enumerate(determinants)
    )
    groups = stacked.groupBy("index", "group").count()
    split_counts = groups.groupBy("index", _split_id(tolerance)).agg(
        F.sum("count"), count("*")
    )
    row_counts = Counter()
    duplicates = defaultdict(Counter)
    for index, split, n_rows, n_groups in split_counts.collect():
        row_counts[determinants[index]] += n_rows
        duplicates[determinants[index]][split] = n_rows - n_groups
    return {
        lhs: counts
        for lhs, counts in duplicates.items()
        if counts.total() >= MIN_DUPLICATE_RATIO * row_counts[lhs]
    }


def _count_mode_duplicates(
    hashed_df: DataFrame,
    dependencies: Sequence[FunctionalDependency],
    split: int,
    tolerance: float,
) -> Counter[FunctionalDependency]:
    """Count the rows in one split that match their group's mode, excluding its first occurrence."""
    by_lhs: dict[Columns, list[Column]] = defaultdict(list)
    for index, (lhs, (name,)) in enumerate(dependencies):
        by_lhs[lhs].append(struct(lit(index).alias("index"), col(name).alias("value")))
    stacked = union_by_name(
        _with_group_key(hashed_df, lhs, inline(array(*values)))
        for lhs, values in by_lhs.items()
    )
    variants = (
        stacked.filter(_split_id(tolerance) == split)
        .groupBy("index", "group", "value")
        .count()
    )
    duplicated = variants.filter("count > 1").groupBy("index", "group")
    mode_duplicates = (
        duplicated.agg((F.max("count") - 1).alias("repeats"))
        .groupBy("index")
        .sum("repeats")
    )
    return Counter({dependencies[index]: n for index, n in mode_duplicates.collect()})


def fingerprint(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, independent of order and partitioning."""
    row_hash = null_safe_hash(sorted(df.columns)).cast("decimal(28)")
    return tuple(df.agg(count("*"), F.sum(row_hash)).first())
