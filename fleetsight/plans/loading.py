"""Plans that load input tables into a store and return the stored data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from fleetsight.functions.clock import timestamp_literal
from fleetsight.jobs import fleet, loading, quarantine, registry
from fleetsight.operators.ordered import assign_ids
from fleetsight.plans.defaults import PERIOD_END, PERIOD_START
from fleetsight.plans.stores import (
    FIRST_BATCH,
    create_store_with_logs,
    create_store_with_servers,
)
from fleetsight.sources import shards
from fleetsight.sources.inputs import split_by_arrival_time, read_input, read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.tables import (
    APP_LOGS,
    CHILD_LOGS,
    EVENT_TYPES,
    LOGS,
    METRICS,
    NEW_SERVERS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SERVERS,
    SESSIONS,
    SHARD_REQUESTS,
    Table,
)


def bootstrap_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store with its registry and event types, and return row counts per table."""
    store = LogStore.scratch(spark)
    registry.create_store(
        store,
        read_input(spark, data_dir, SERVERS),
        read_input(spark, data_dir, EVENT_TYPES),
    )
    return fleet.count_rows_by_table(store)


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions and return each with its server's updated last-seen time."""
    store = create_store_with_logs(spark, data_dir, SESSIONS)
    last_seen = store.servers.read().select(
        "server_id", col("last_seen").alias("server_last_seen")
    )
    return _stored(store, SESSIONS).join(last_seen, "server_id")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resource metrics, rejecting invalid sensor readings and duplicates."""
    return _stored(create_store_with_logs(spark, data_dir, METRICS), METRICS)


def ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests, normalized and partitioned by server."""
    return _stored(create_store_with_logs(spark, data_dir, APP_LOGS), APP_LOGS)


def ingest_security_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the security events and return each with the alert that it raised, if any."""
    store = create_store_with_logs(spark, data_dir, SECURITY_LOGS)
    join_keys = list(SECURITY_LOGS.key)
    alerts = store.alerts.read().select(
        *join_keys, col("details").alias("alert_details")
    )
    return _stored(store, SECURITY_LOGS).join(alerts, join_keys, "left")


def ingest_production_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production logs. Messages that are too long are rejected, never truncated."""
    return _stored(
        create_store_with_logs(spark, data_dir, PRODUCTION_LOGS), PRODUCTION_LOGS
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Simulate a load that fails mid-batch, restart it and reconcile the row counts.

    The three batches are the rows that arrived before, during and after the period.
    """
    store = create_store_with_servers(spark, data_dir)
    before, during, after = split_by_arrival_time(
        read_inputs(spark, data_dir, CHILD_LOGS), [start, end]
    )
    loading.load_batches(store, {"1": before})
    loading.write_batch(
        store, "2", {table: during[table] for table in (METRICS, PRODUCTION_LOGS)}
    )

    batches = {"1": before, "2": during, "3": after}
    reopened_store = LogStore(spark, store.root)
    loading.load_batches(reopened_store, batches)
    return (
        loading.reconcile_row_counts(reopened_store, batches)
        .withColumn("batch", col("batch").cast("int"))
        .withColumnRenamed("batch", "batch_no")
    )


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests from fully valid deliveries only, and return each delivery's status."""
    store = LogStore.scratch(spark)
    requests = read_input(spark, data_dir, APP_LOGS)
    servers = read_input(spark, data_dir, SERVERS)
    loading.load_log_strict(store, APP_LOGS, requests, FIRST_BATCH, servers)
    return loading.summarize_strict_loads(store, APP_LOGS)


def scan_server_requests(
    spark: SparkSession, data_dir: str, server_ids: Sequence[int] | None = (2,)
) -> DataFrame:
    """Store all raw requests, then read back only the partitions for `server_ids`."""
    log = LogStore.scratch(spark).log(APP_LOGS)
    log.arrange_and_append(read_input(spark, data_dir, APP_LOGS), FIRST_BATCH)
    return log.read(server_ids)


def onboard_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and register new servers, and return the updated registry with its traffic."""
    store = create_store_with_servers(spark, data_dir)
    registry.onboard_servers(
        store, read_input(spark, data_dir, NEW_SERVERS), FIRST_BATCH
    )
    return registry.summarize_registry(store, read_input(spark, data_dir, APP_LOGS))


def readmit_onboarded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined requests that new servers sent before they were registered."""
    store = create_store_with_logs(spark, data_dir, APP_LOGS)
    registry.onboard_servers(
        store, read_input(spark, data_dir, NEW_SERVERS), FIRST_BATCH
    )
    quarantine.reprocess_unknown_server_rows(store, "readmitted", [APP_LOGS])
    return store.log(APP_LOGS).read_batch("readmitted").select(APP_LOGS.content)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five logs and report the most common rejection reasons."""
    return quarantine.summarize_quarantine(
        create_store_with_logs(spark, data_dir, *LOGS)
    )


def consolidate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text exports of the legacy per-server request tables into one typed table."""
    merged_table = LogStore.scratch(spark).log(shards.MERGED_REQUESTS)
    exports = read_input(spark, data_dir, SHARD_REQUESTS)
    merged_table.arrange_and_append(shards.parse_request_exports(exports), FIRST_BATCH)
    return merged_table.read()


def assign_request_ids(
    spark: SparkSession, data_dir: str, new_from: datetime = PERIOD_START
) -> DataFrame:
    """Assign ids to requests received from `new_from` on, continuing each server's sequence."""
    requests = read_input(spark, data_dir, APP_LOGS)
    is_new = col("received_at") >= timestamp_literal(new_from)
    sort_cols = ["app_timestamp", "app_log_id", "received_at"]
    requests_with_ids = assign_ids(
        requests.filter(is_new).select("server_id", *sort_cols),
        "new_id",
        [asc_nulls_last(name) for name in sort_cols],
        existing=requests.filter(~is_new).withColumnRenamed("app_log_id", "new_id"),
    )
    return requests_with_ids.select(
        "server_id", "new_id", "app_log_id", "app_timestamp", "received_at"
    )


def _stored(store: LogStore, table: Table) -> DataFrame:
    return store.log(table).read().select(table.content)
