"""Plans that update stored tables: rollups, alerts, the registry and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsight.concurrency import run_concurrently
from fleetsight.functions.clock import timestamp_literal
from fleetsight.jobs import alerting, loading, registry, retention, rollups
from fleetsight.operators.frames import union_by_name
from fleetsight.plans.defaults import RUN_TIME
from fleetsight.plans.stores import (
    FIRST_BATCH,
    create_store_with_existing_alerts,
    create_store_with_existing_rollup,
    create_store_with_servers,
)
from fleetsight.sources.inputs import split_by_arrival_time, read_input, read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.tables import APP_LOGS, CHILD_LOGS, SECURITY_LOGS, SESSIONS, Table


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Refresh an existing hourly rollup by recomputing every hour that has requests."""
    store = create_store_with_existing_rollup(spark, data_dir)
    rollups.refresh_hourly_rollup(store, read_input(spark, data_dir, APP_LOGS), now)
    return store.hourly_rollup.read().drop("first_run", "last_run")


def incremental_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2025, 3, 10, 20), datetime(2025, 3, 24, 20)),
) -> DataFrame:
    """Build the hourly rollup incrementally, with each run processing only newly arrived rows."""
    store = LogStore.scratch(spark)
    batches = split_by_arrival_time(read_inputs(spark, data_dir, [APP_LOGS]), cuts)
    for run_number, batch in enumerate(batches, 1):
        rollups.add_to_hourly_rollup(store, batch[APP_LOGS], run_number)
    return store.hourly_rollup.read().drop("last_refreshed")


def raise_security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an alert for each flagged event to an existing table and return the new alerts."""
    store = create_store_with_existing_alerts(spark, data_dir)
    events = read_input(spark, data_dir, SECURITY_LOGS)
    return alerting.raise_security_alerts(store, events, FIRST_BATCH).drop("sec_log_id")


def detect_brute_force(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append an alert for each brute-force burst not yet in the table and return the new alerts."""
    store = create_store_with_existing_alerts(spark, data_dir)
    events = read_input(spark, data_dir, SECURITY_LOGS)
    return alerting.detect_brute_force(store, events, now).drop("sec_log_id")


def update_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the registry with each server's latest startup time."""
    store = create_store_with_servers(spark, data_dir)
    registry.update_last_seen(store, read_input(spark, data_dir, SESSIONS))
    return store.servers.read()


def upsert_sessions(
    spark: SparkSession, data_dir: str, closed_from: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Store open sessions and those received before `closed_from`, then upsert later shutdowns."""
    store = LogStore.scratch(spark)
    sessions = read_input(spark, data_dir, SESSIONS)
    is_late_shutdown = col("shutdown").isNotNull() & (
        col("received_at") >= timestamp_literal(closed_from)
    )
    loading.upsert_sessions(store, sessions.filter(~is_late_shutdown))
    loading.upsert_sessions(store, sessions.filter(is_late_shutdown))
    return loading.current_sessions(store).read()


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 4, 8),
    keep_days: int = 30,
) -> DataFrame:
    """Store the four child logs, delete expired rows and summarize the retained rows per server."""
    store = LogStore.scratch(spark)

    def load_and_apply_retention(table: Table) -> DataFrame:
        log = store.log(table)
        log.arrange_and_append(read_input(spark, data_dir, table), FIRST_BATCH)
        return retention.summarize_retention(
            log, retention.apply_retention(log, as_of, keep_days)
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(load_and_apply_retention, table) for table in CHILD_LOGS)
        )
    )


def thin_request_log(
    spark: SparkSession, data_dir: str, keep_one_in: int = 10
) -> DataFrame:
    """Downsample the request log, archiving all errors and a weighted sample drawn by client."""
    store = LogStore.scratch(spark)
    requests = read_input(spark, data_dir, APP_LOGS)
    retention.archive_sampled_requests(store, requests, FIRST_BATCH, keep_one_in)
    return retention.get_sampled_requests_table(store).read()
