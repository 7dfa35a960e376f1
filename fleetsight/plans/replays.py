"""Plans that replay raw logs through a streaming job and return its output table.

The logs are delivered in several batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetsight.jobs.fleet import get_fleet_status
from fleetsight.plans.stores import (
    replay_into,
    create_store_with_existing_rollup,
    create_store_with_servers,
)
from fleetsight.sources.inputs import read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.streaming import health, monitor, security, traffic
from fleetsight.streaming.queries import StreamingJob, read_appended
from fleetsight.tables import APP_LOGS, METRICS, SECURITY_LOGS, SESSIONS, Table


def stream_fleet_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's status after the fleet monitor has ingested its three logs."""
    store = create_store_with_servers(spark, data_dir)
    _replay(store, data_dir, monitor.start_fleet_monitor, *monitor.MONITORED_LOGS)
    return get_fleet_status(store).drop("brute_force_alerts")


def stream_ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app logs stored after streaming ingestion and validation."""
    store = create_store_with_servers(spark, data_dir)
    _replay(store, data_dir, partial(monitor.start_ingest, table=APP_LOGS), APP_LOGS)
    return store.log(APP_LOGS).read().select(APP_LOGS.content)


def stream_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's last-seen timestamps after applying the session stream."""
    store = create_store_with_servers(spark, data_dir)
    _replay(store, data_dir, monitor.start_last_seen, SESSIONS)
    return store.servers.read().select("server_id", "last_seen")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update an existing hourly rollup from the request stream and return it."""
    store = create_store_with_existing_rollup(spark, data_dir)
    _replay(store, data_dir, traffic.start_hourly_rollup, APP_LOGS)
    return store.hourly_rollup.read().drop("last_refreshed", "first_run", "last_run")


def stream_multi_server_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs in the request stream that hit multiple servers within an hour."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, traffic.start_multi_server_ips, APP_LOGS)
    return traffic.multi_server_ips(store).read()


def stream_security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for flagged events on arrival."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, security.start_security_alerts, SECURITY_LOGS)
    output_columns = [
        "server_id",
        "sec_log_id",
        "alert_type",
        "client_ip",
        "detected_at",
        "details",
    ]
    return store.alerts.read().select(output_columns)


def stream_brute_force_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brute-force bursts that the streaming detector alerted on."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, security.start_brute_force_alerts, SECURITY_LOGS)
    return security.get_alerted_bursts_table(store).read()


def stream_correlate_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to subsequent High security events, regardless of arrival order."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, security.start_correlate_security, APP_LOGS, SECURITY_LOGS)
    return read_appended(store, security.CORRELATED_REQUESTS)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per episode of flagged events, including ongoing episodes."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, security.start_alert_episodes, SECURITY_LOGS)
    return security.read_alert_episodes(store)


def stream_current_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's latest health status from the metrics stream."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, health.start_health_board, METRICS)
    return health.get_health_board_table(store).read()


def stream_resource_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU and memory spikes detected in the metrics stream."""
    store = LogStore.scratch(spark)
    _replay(store, data_dir, health.start_resource_spikes, METRICS)
    return health.resource_spikes(store).read()


def _replay(
    store: LogStore, data_dir: str, start: Callable[..., StreamingJob], *tables: Table
) -> None:
    replay_into(store, read_inputs(store.spark, data_dir, tables), start)
