"""Validate and ingest streaming logs, and keep the store's derived tables up to date.

Spark reprocesses an interrupted micro-batch on restart. Each batch is therefore stored under a
name derived from its stream and batch ID, and every downstream step is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsight.functions.clock import MINUTE, floor_time
from fleetsight.jobs.alerting import detect_brute_force
from fleetsight.jobs.loading import load_log
from fleetsight.jobs.registry import update_last_seen
from fleetsight.jobs.retention import compact_store
from fleetsight.reports.security import CLIENT_KEY, filter_login_attempts
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import materialize
from fleetsight.streaming.queries import TRIGGER_CONTINUOUSLY, MicroBatch, StreamingJob
from fleetsight.tables import APP_LOGS, SECURITY_LOGS, SESSIONS, Table

MONITORED_LOGS = (SESSIONS, APP_LOGS, SECURITY_LOGS)
_BATCHES_BETWEEN_COMPACTIONS = 100


def start_ingest(
    store: LogStore, rows: DataFrame, table: Table, every: str = TRIGGER_CONTINUOUSLY
) -> StreamingJob:
    """Validate and ingest one log like a batch load. Existing keys of any age are rejected."""
    with StreamingJob.starting(store, every) as job:
        job.for_each_batch(f"ingest_{table.name}", rows, partial(_ingest, store, table))
    return job


def start_last_seen(
    store: LogStore, sessions: DataFrame, every: str = TRIGGER_CONTINUOUSLY
) -> StreamingJob:
    """Update last-seen times in the server registry, which is the job's only state."""
    with StreamingJob.starting(store, every) as job:
        job.for_each_batch(
            "last_seen", sessions, lambda arrived, _: update_last_seen(store, arrived)
        )
    return job


def start_fleet_monitor(
    store: LogStore,
    sessions: DataFrame,
    app_logs: DataFrame,
    security_logs: DataFrame,
    every: str = TRIGGER_CONTINUOUSLY,
) -> StreamingJob:
    """Ingest the three monitored logs and update last-seen times, the hourly rollup and alerts.

    Each log has its own query, so a large batch of requests never blocks alerts.
    """

    def process_security_batch(arrived: DataFrame, batch: MicroBatch) -> None:
        _ingest(store, SECURITY_LOGS, arrived, batch)
        _recheck_affected_minutes(
            store,
            filter_login_attempts(store.log(SECURITY_LOGS).read_batch(batch.name)),
        )

    with StreamingJob.starting(store, every) as job:
        job.for_each_batch(
            "monitor_sessions", sessions, partial(_ingest, store, SESSIONS)
        )
        job.for_each_batch(
            "monitor_requests", app_logs, partial(_ingest, store, APP_LOGS)
        )
        job.for_each_batch(
            "monitor_security_events", security_logs, process_security_batch
        )
    return job


def _ingest(
    store: LogStore, table: Table, arrived: DataFrame, batch: MicroBatch
) -> None:
    is_compaction_due = (batch.number + 1) % _BATCHES_BETWEEN_COMPACTIONS == 0
    if is_compaction_due and not store.log(table).has_batch(batch.name):
        compact_store(store, [table])
    # Snapshot the registry, since another query may overwrite it while this batch is validated.
    with store.servers.folder.lock:
        servers_df = materialize(store.servers.read())
    load_log(store, table, arrived, batch.name, servers_df)


def _recheck_affected_minutes(store: LogStore, new_attempts_df: DataFrame) -> None:
    """Rerun brute-force detection on stored events sharing a client and minute with a new attempt."""
    minute = floor_time("sec_timestamp", MINUTE).alias("minute")
    affected_keys_df = materialize(
        new_attempts_df.select(*CLIENT_KEY, minute).distinct()
    )
    earliest_minute = affected_keys_df.agg(F.min("minute")).first()[0]
    if earliest_minute is not None:
        recent_df = (
            store.log(SECURITY_LOGS).read(start=earliest_minute).select("*", minute)
        )
        # Avoid a broadcast: the key set grows with the batch, and Spark can only estimate its size.
        events_df = recent_df.join(
            affected_keys_df.hint("merge"), affected_keys_df.columns, "left_semi"
        )
        detect_brute_force(store, events_df, since=earliest_minute)
