"""Spark session setup and default configuration for the command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Without this cap, Arrow batches of long texts use about 200 MB of off-heap memory per task.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
ALLOW_DUPLICATE_JSON_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = {
    **ALLOW_DUPLICATE_JSON_KEYS,
    **SMALL_ARROW_BATCHES,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one key per word or client, too many for the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tamis", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and the shared directory come from `spark-submit`."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings not already set on the session. Call from jobs, not from operators."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
