"""Helpers that seed temporary stores for plans and replay streams into them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetsight.concurrency import clone_session_with_partitions, tasks_for
from fleetsight.jobs.loading import load_batches
from fleetsight.sources.inputs import read_input, read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.streaming.inbox import Inbox, replay
from fleetsight.streaming.queries import TRIGGER_AVAILABLE_NOW, StreamingJob
from fleetsight.tables import SERVERS, STORED_ALERTS, STORED_ROLLUP, Table

FIRST_BATCH = "1"


def create_store_with_servers(spark: SparkSession, data_dir: str) -> LogStore:
    """Create a store containing only the server registry."""
    store = LogStore.scratch(spark)
    store.servers.insert_missing(read_input(spark, data_dir, SERVERS))
    return store


def create_store_with_logs(
    spark: SparkSession, data_dir: str, *logs: Table
) -> LogStore:
    """Create a store with the server registry, then validate and load `logs` into it."""
    store = create_store_with_servers(spark, data_dir)
    load_batches(store, {FIRST_BATCH: read_inputs(spark, data_dir, logs)})
    return store


def create_store_with_existing_alerts(spark: SparkSession, data_dir: str) -> LogStore:
    """Create a store containing only the alerts exported from a previous installation."""
    store = LogStore.scratch(spark)
    store.alerts.append(read_input(spark, data_dir, STORED_ALERTS), "imported")
    return store


def create_store_with_existing_rollup(spark: SparkSession, data_dir: str) -> LogStore:
    """Create a store containing only the rollup exported from a previous installation."""
    store = LogStore.scratch(spark)
    store.hourly_rollup.insert_missing(read_input(spark, data_dir, STORED_ROLLUP))
    return store


def replay_into(
    store: LogStore,
    logs: Mapping[Table, DataFrame],
    start: Callable[..., StreamingJob],
    deliveries: int = 3,
) -> None:
    """Replay `logs` through the job created by `start`, scaling state partitions to input size."""
    spark = clone_session_with_partitions(
        store.spark, max(map(tasks_for, logs.values()))
    )
    inbox = Inbox(spark, store.root / "inbox")
    streams = [inbox.stream(table) for table in logs]
    start_job = partial(
        start, LogStore(spark, store.root), *streams, every=TRIGGER_AVAILABLE_NOW
    )
    replay(inbox, logs, start_job, deliveries)
