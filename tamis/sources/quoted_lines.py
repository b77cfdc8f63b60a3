"""Line-by-line repair of CSV files with multiline quoted values, without one task per file.

Spark divides a large file into input splits at arbitrary lines. The parity of the quote count in
the preceding splits determines whether a split starts inside a quoted value. Only the lines of
records that cross a split boundary are regrouped; all other lines stay with their split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, replace, when

from tamis.functions.text import remove_characters
from tamis.operators.joins import skew_aware_join, should_broadcast
from tamis.sources.filesystem import require_path_absent
from tamis.sources.text import FILE_ORDER_COLUMNS, with_file_order
from tamis.workspace import materialize, measure

MAX_RECORD_BYTES = 16 << 20


def strip_doubled_quotes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    single_file: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> None:
    """Copy CSV files to a new directory with every `""` removed, for readers that cannot parse it.

    Each record's lines stay contiguous and in order. A quote left open for more than
    `max_record_bytes` is treated as unbalanced, and the lines after it are not regrouped. The
    escaped quotes are lost, so prefer `read_csv` where possible. `single_file` writes through a
    single task.
    """
    require_path_absent(spark, output_path)
    lines = with_file_order(spark.read.text(input_path))
    if single_file:
        ordered_lines = lines.repartition(1).sortWithinPartitions(*FILE_ORDER_COLUMNS)
    else:
        ordered_lines = _repartition_by_record(lines, max_record_bytes)
    ordered_lines.select(replace("value", lit('""'))).write.text(output_path)


def _repartition_by_record(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Repartition so that each record's lines are contiguous and in order within one partition."""
    quote_count = octet_length("value") - octet_length(remove_characters("value", '"'))
    lines = materialize(lines.withColumn("_toggles", quote_count % 2 == 1))
    splits = measure(_find_cross_split_records(lines))
    row_id = col("_row")
    # Identify each cross-split record by the split it starts in.
    start_split = coalesce(
        when(row_id <= coalesce("_closing", row_id), col("_opened_in")),
        when(row_id >= col("_opening"), col("_split")),
    )
    tagged_lines = skew_aware_join(lines, splits, ["_file", "_split"]).withColumn(
        "_crossing", start_split
    )
    is_within_limit = F.sum(octet_length("value") + 1) <= max_record_bytes
    records = tagged_lines.dropna(subset="_crossing").groupBy("_file", "_crossing")
    records = measure(records.agg(is_within_limit.alias("_moves")))
    joined_df = skew_aware_join(
        tagged_lines, records, ["_file", "_crossing"], "left"
    ).fillna(False, "_moves")

    def repartition_and_sort(df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartition("_file", partition_col).sortWithinPartitions(
            *FILE_ORDER_COLUMNS
        )

    local_lines = joined_df.filter("NOT _moves")
    if not (should_broadcast(splits) and should_broadcast(records)):
        local_lines = repartition_and_sort(local_lines, "_split")
    return local_lines.union(
        repartition_and_sort(joined_df.filter("_moves"), "_crossing")
    )


def _find_cross_split_records(lines: DataFrame) -> DataFrame:
    """Return one row per split describing the records that cross its boundaries.

    If the split starts mid-record, `_opened_in` is the split where that record began, and the
    record ends at row `_closing` or later. If the split starts a record that it does not finish,
    `_opening` is that record's first row.
    """
    toggle_row_id = when(col("_toggles"), col("_row"))
    splits = lines.groupBy("_file", "_split").agg(
        count(toggle_row_id).alias("n"),
        F.min(toggle_row_id).alias("first"),
        F.max(toggle_row_id).alias("last"),
    )
    cumulative_window = Window.partitionBy("_file").orderBy("_split")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    last_toggle_split = F.max(when(col("n") > 0, col("_split"))).over(preceding_window)
    return splits.select(
        "_file",
        "_split",
        when(F.sum("n").over(preceding_window) % 2 == 1, last_toggle_split).alias(
            "_opened_in"
        ),
        col("first").alias("_closing"),
        when(F.sum("n").over(cumulative_window) % 2 == 1, col("last")).alias(
            "_opening"
        ),
    )
