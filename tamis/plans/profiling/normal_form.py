"""Normalize a wide table using the functional dependencies discovered in its data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tamis.operators.normalization import (
    Decomposition,
    Dimension,
    decompose,
    fingerprint,
)
from tamis.operators.reshaping import union_by_name
from tamis.sources.warehouse import Warehouse
from tamis.workspace import run_in_parallel


def write_normalized_tables(
    warehouse: Warehouse,
    name: str,
    wide_df: DataFrame,
    max_width: int = 2,
    tolerance: float = 0.1,
) -> DataFrame:
    """Write `NAME_facts`, `NAME_exceptions` and one `NAME_by_KEY` table per dimension.

    Returns one summary row per table. The written tables are joined back together and compared
    with the input, and the job fails if they differ. Rows in the exceptions table should be
    reviewed, as they violate dependencies that hold for the rest of the data.
    """
    decomposition = decompose(wide_df, max_width, tolerance)
    facts_table = f"{name}_facts"
    exceptions_table = f"{name}_exceptions"
    dimension_keys = {
        f"{name}_by_{'_'.join(dimension.key)}": dimension.key
        for dimension in decomposition.dimensions
    }
    tables = {
        facts_table: decomposition.facts,
        exceptions_table: decomposition.exceptions,
    }
    tables |= {
        table: dimension.rows
        for table, dimension in zip(dimension_keys, decomposition.dimensions)
    }

    def write_table(table: str) -> None:
        warehouse.store(table, tables[table], dimension_keys.get(table, ()))

    run_in_parallel(warehouse.spark, write_table, tables)
    dimensions = [
        Dimension(key, warehouse.read(table)) for table, key in dimension_keys.items()
    ]
    stored = Decomposition(
        warehouse.read(facts_table), dimensions, warehouse.read(exceptions_table)
    )
    restored_fingerprint, input_fingerprint = run_in_parallel(
        warehouse.spark, fingerprint, [stored.restore(), wide_df]
    )
    if restored_fingerprint != input_fingerprint:
        raise RuntimeError(
            f"The stored tables do not restore {name}; did it change meanwhile?"
        )

    roles = {facts_table: "facts", exceptions_table: "exceptions"}
    return union_by_name(
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            lit(roles.get(table, "dimension")).alias("role"),
            lit(",".join(dimension_keys.get(table, ()))).alias("key_columns"),
            lit(",".join(df.columns)).alias("table_columns"),
            count("*").alias("n_rows"),
        )
        for table, df in tables.items()
    )
