"""Read and write plain UTF-8 text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id

from tamis.sources.filesystem import replace_output

# Sorting by these columns restores the original row order, with files ordered by path.
FILE_ORDER_COLUMNS = ["_file", "_split", "_row"]


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add `FILE_ORDER_COLUMNS` to a file scan, regardless of how Spark splits and packs files."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_row"),
    )


def read_text(
    spark: SparkSession, paths: str | list[str], name_glob: str = "*"
) -> DataFrame:
    """Read the given files and directories recursively, returning one `text` row per line."""
    lines = spark.read.text(paths, pathGlobFilter=name_glob, recursiveFileLookup=True)
    return lines.withColumnRenamed("value", "text")


def write_text(df: DataFrame, output_dir: str, columns: Sequence[str]) -> None:
    """Write one line of space-separated columns per row, replacing any existing output."""
    lines = df.select(concat_ws(" ", *columns))
    replace_output(df.sparkSession, output_dir, lines.write.text)
