"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tamis.workspace import make_unique_name


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against its file system and working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise if `path` exists, so a long job fails fast instead of at its final write."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists.")


def replace_output(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], None]
) -> None:
    """Replace `output_dir` with the output that `write_fn` writes to the path it is given.

    The output is written to a sibling staging directory and then renamed, so an interruption
    never leaves a mix of old and new files. Previous output is kept as `OUTPUT_DIR.replaced_*`.
    Raises `FileExistsError` if the directory contains anything other than Spark output.
    """
    output_dir = output_dir.rstrip("/")
    if not all(
        name.startswith(("part-", "_", ".")) for name in list_names(spark, output_dir)
    ):
        raise FileExistsError(
            f"{output_dir} holds files that are not the output of an earlier run."
        )
    staging_dir = make_unique_name(f"{output_dir}.new")
    write_fn(staging_dir)
    if exists(spark, output_dir):
        _rename(spark, output_dir, make_unique_name(f"{output_dir}.replaced"))
    _rename(spark, staging_dir, output_dir)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")
