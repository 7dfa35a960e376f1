"""Plans that report on resource metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.reports import estimates, health
from fleetsight.sources.inputs import read_input
from fleetsight.tables import APP_LOGS, METRICS


def server_health(
    spark: SparkSession, data_dir: str, server_id: int | None = None
) -> DataFrame:
    """Label each reading with a health status: Good, Moderate or Bad."""
    return health.server_health(read_input(spark, data_dir, METRICS), server_id)


def high_cpu_readings(
    spark: SparkSession, data_dir: str, server_id: int = 1, above: int = 90
) -> DataFrame:
    """Return one server's readings with CPU usage above the threshold."""
    return health.high_cpu_readings(
        read_input(spark, data_dir, METRICS), server_id, above
    )


def session_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average CPU, memory and disk usage per session."""
    return health.session_resources(read_input(spark, data_dir, METRICS))


def resource_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CPU or memory spikes between readings up to five minutes apart."""
    return health.resource_spikes(read_input(spark, data_dir, METRICS))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, duration and recovery time of each overload episode."""
    return health.overload_episodes(read_input(spark, data_dir, METRICS))


def metric_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the metrics, with request traffic to distinguish agent and server outages."""
    return health.metric_silences(
        read_input(spark, data_dir, METRICS), read_input(spark, data_dir, APP_LOGS)
    )


def approx_resource_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail percentiles of each metric per server."""
    return estimates.approx_resource_percentiles(read_input(spark, data_dir, METRICS))
