"""Run the end-to-end pipeline and summarize the state of a store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fleetsight.concurrency import run_concurrently
from fleetsight.functions.signals import isin_ignore_case
from fleetsight.jobs.alerting import detect_brute_force
from fleetsight.jobs.follow_ups import follow_up
from fleetsight.jobs.loading import load_batches
from fleetsight.jobs.registry import create_store
from fleetsight.jobs.rollups import refresh_hourly_rollup
from fleetsight.operators.frames import join_summaries, union_by_name
from fleetsight.reports.alerts import BRUTE_FORCE, SECURITY_BLOCK, extract_alert_minute
from fleetsight.sources.inputs import read_input, read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.tables import (
    APP_LOGS,
    EVENT_TYPES,
    LOGS,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SERVERS,
    SESSIONS,
)

_ROW_COUNT_NAMES = {
    SESSIONS: "sessions",
    METRICS: "readings",
    APP_LOGS: "requests",
    SECURITY_LOGS: "security_events",
    PRODUCTION_LOGS: "production_rows",
}


def run_fleet_pipeline(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    batch: str,
    now: datetime | None = None,
) -> LogStore:
    """Create the store if needed, load the five log tables from `data_dir` and run maintenance."""
    store = LogStore(spark, store_root)
    servers = read_input(spark, data_dir, SERVERS)
    create_store(store, servers, read_input(spark, data_dir, EVENT_TYPES))
    load_batches(store, {batch: read_inputs(spark, data_dir, LOGS)})
    run_maintenance(store, now)
    return store


def run_maintenance(store: LogStore, now: datetime | None = None) -> None:
    """Recompute the hourly rollup and detect new brute-force bursts over all stored rows."""
    # Apply pending requests from an interrupted load first, or they would be double-counted
    # after the full refresh.
    follow_up(store, APP_LOGS)
    run_concurrently(
        store.spark,
        [
            partial(refresh_hourly_rollup, store, store.log(APP_LOGS).read(), now),
            partial(detect_brute_force, store, store.log(SECURITY_LOGS).read(), now),
        ],
    )


def count_rows_by_table(store: LogStore) -> DataFrame:
    """Return the row count of each of the store's nine tables."""
    return union_by_name(
        stored_table.read().agg(
            lit(stored_table.table.name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for stored_table in store.tables()
    )


def count_rows_by_server(store: LogStore) -> DataFrame:
    """Return each registered server's row count in each of the five log tables."""
    counts = [
        store.log(table).read().groupBy("server_id").agg(count("*").alias(name))
        for table, name in _ROW_COUNT_NAMES.items()
    ]
    return join_summaries(
        store.servers.read().select("server_id"), ["server_id"], *counts
    ).fillna(0)


def get_fleet_status(store: LogStore) -> DataFrame:
    """Return each registered server's last-seen time, traffic and alerts without scanning logs."""
    traffic_df = (
        store.hourly_rollup.read()
        .groupBy("server_id")
        .agg(
            count("*").alias("rollup_hours"),
            F.sum("request_count").alias("requests"),
            F.sum("error_count").alias("request_errors"),
        )
    )

    def aggregate_alerts(alert_type: str, *agg_exprs: Column) -> DataFrame:
        alerts = store.alerts.read().filter(
            isin_ignore_case("alert_type", [alert_type])
        )
        return alerts.groupBy("server_id").agg(*agg_exprs)

    return join_summaries(
        store.servers.read().select("server_id", "last_seen"),
        ["server_id"],
        traffic_df,
        aggregate_alerts(SECURITY_BLOCK, count("*").alias("block_alerts")),
        aggregate_alerts(
            BRUTE_FORCE,
            count("*").alias("brute_force_alerts"),
            count_distinct("client_ip", extract_alert_minute()).alias("alerted_bursts"),
        ),
    ).fillna(0)
