"""SparkSession factory and recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Tables that grow with the fleet are broadcast only after Spark has checked their size.
    # Otherwise Spark uses a shuffle join, and these AQE settings split its skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load or micro-batch generates more classes than the default codegen cache holds (100),
    # so every run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running monitors would otherwise keep the checkpoint files of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No stream waits for a watermark to emit, so state eviction can wait for the next data batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Keep streaming state in RocksDB instead of on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings do not affect query results."""
    builder = SparkSession.builder.appName("fleetsight")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
