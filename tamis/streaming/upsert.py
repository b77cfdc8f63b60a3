"""A streaming sink that upserts into a keyed Parquet table."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tamis.operators.ranking import SortOrder, keep_first_per_key
from tamis.sources.filesystem import exists, list_names
from tamis.sources.tables import create_literal_df
from tamis.workspace import make_unique_name


class UpsertTable:
    """A merge-on-read Parquet table that holds one row per key of a stream.

    Each micro-batch writes only its changed rows to a new delta directory, which becomes visible
    once committed. Reads deduplicate by key, keeping the first row by `precedence` and falling
    back to the latest batch. Replaying a batch after a restart is therefore idempotent.

    Every `compact_every` batches, the deltas are compacted into a snapshot. Keys are hashed into
    `buckets`, and a snapshot rewrites only the buckets that changed; the others remain in earlier
    snapshots. The number of buckets cannot change after the table's first snapshot.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        key: Sequence[str],
        precedence: SortOrder = (),
        compact_every: int = 20,
        buckets: int = 256,
    ):
        self.stream = stream
        self.spark = stream.sparkSession
        self.folder = folder.rstrip("/")
        self.key = key
        self.precedence = precedence
        self.compact_every = compact_every
        self._buckets = buckets
        self._bucket_column = f"_bucket_of_{buckets}"
        self._stored_schema = f"{stream.schema.toNullable().toDDL()}, _batch bigint"

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the stream, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.upsert)
        return writer.trigger(**trigger_options).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> DataFrame:
        """Process all files added since the last run, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Without `precedence`, keys must be unique, as in an aggregate."""
        if self.precedence:
            batch_df = keep_first_per_key(batch_df, self.key, self.precedence)
        delta_df = batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        delta_df.write.parquet(self._new_path(batch_id, "changes"))
        if len(self._pending_changes()) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas since the last snapshot into new versions of the affected buckets."""
        delta_dirs = self._pending_changes()
        if not delta_dirs:
            return
        delta_df = self._scan([self._path(dir_name) for dir_name in delta_dirs])
        bucket_col = self._bucket_column
        bucket_expr = pmod(xxhash64(*self.key), lit(self._buckets))
        changed_buckets = {
            f"{bucket_col}={row[0]}"
            for row in delta_df.select(bucket_expr).distinct().collect()
        }
        existing_df = self._scan(
            [path for name, path in self._settled().items() if name in changed_buckets]
        )
        merged_df = self._winners(delta_df.union(existing_df)).withColumn(
            bucket_col, bucket_expr
        )
        snapshot_path = self._new_path(int(delta_dirs[0].partition("_")[0]), "snapshot")
        merged_df.hint("rebalance", bucket_col).write.partitionBy(bucket_col).parquet(
            snapshot_path
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        paths = self.live_paths()
        df = self._scan(paths)
        if len(paths) > 1 and not all(self._bucket_column in path for path in paths):
            df = self._winners(df)
        return df.drop("_batch")

    def live_paths(self) -> list[str]:
        """Return the table's active directories. Some may be old, so never expire them by age."""
        # List deltas before snapshots: a concurrent compaction may then cause changes to be
        # listed twice, but never missed.
        delta_paths = [self._path(dir_name) for dir_name in self._pending_changes()]
        return [*delta_paths, *self._settled().values()]

    def _path(self, *segments: str) -> str:
        return "/".join([self.folder, "data", *segments])

    def _new_path(self, batch_id: int, kind: str) -> str:
        # Names sort by batch ID, and within a batch the snapshot sorts after the delta.
        return self._path(make_unique_name(f"{batch_id:012d}_{kind}"))

    def _complete(self, dir_names: Iterator[str]) -> Iterator[str]:
        return (
            name
            for name in dir_names
            if exists(self.spark, self._path(name, "_SUCCESS"))
        )

    def _pending_changes(self) -> list[str]:
        """Return the delta directories committed since the latest snapshot, newest first."""
        committed_dirs = self._complete(reversed(list_names(self.spark, self._path())))
        return list(
            itertools.takewhile(lambda name: "_changes_" in name, committed_dirs)
        )

    def _settled(self) -> dict[str, str]:
        """Map each bucket's partition directory name to the path of its latest version."""
        dir_names = reversed(list_names(self.spark, self._path()))
        bucket_paths = {}
        for snapshot in self._complete(
            dir_name for dir_name in dir_names if "_snapshot_" in dir_name
        ):
            for name in list_names(self.spark, self._path(snapshot)):
                if name.startswith(f"{self._bucket_column}="):
                    bucket_paths.setdefault(name, self._path(snapshot, name))
                elif name.startswith(("_bucket_of_", "part-")):
                    raise ValueError(
                        f"{self.folder} is not kept in {self._buckets} buckets."
                    )
            if len(bucket_paths) == self._buckets:
                break
        return bucket_paths

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_first_per_key(df, self.key, [*self.precedence, desc("_batch")])
