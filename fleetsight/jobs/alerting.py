"""Append alerts with sequential IDs to the store's alerts table."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from fleetsight.concurrency import choose_range_partitions
from fleetsight.operators.ordered import assign_ids
from fleetsight.reports.alerts import brute_force_alerts, build_security_alerts
from fleetsight.reports.security import BurstRule, find_bursts
from fleetsight.sources.parquet_tables import HighWaterMarks
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import releasing_staged_tables, stage
from fleetsight.tables import ALERTS, SECURITY_LOGS

_ALERT_ID_ORDER = ("detected_at", "server_id", "sec_log_id", "details", "client_ip")
# Marker set on the alerts table once alerts have been raised from unvalidated events.
_RAISED_ON_INGEST = "raised_on_arrival"
# Columns that identify the event, and the specific delivery of it, that an alert refers to.
_EVENT_DEDUP_KEY = [*SECURITY_LOGS.key, "detected_at"]


def append_alerts(
    store: LogStore, alerts: DataFrame, batch: str, marks: HighWaterMarks = None
) -> DataFrame:
    """Append `alerts` with gapless sequential IDs and return the stored rows.

    An existing batch is not rewritten, so alert IDs stay stable.
    """
    with store.alerts.folder.lock, releasing_staged_tables():
        if not store.alerts.has_batch(batch):
            # Stage the alerts so that counting, sampling and sorting do not recompute them.
            staged_df = stage(alerts.to(ALERTS.schema).drop("alert_id"))
            sort_cols = [asc_nulls_last(name) for name in _ALERT_ID_ORDER]
            num_partitions = choose_range_partitions(staged_df)
            numbered_df = assign_ids(
                staged_df, "alert_id", sort_cols, per=(), partitions=num_partitions
            )
            alert_id = col("alert_id") + (store.alerts.highest_id() or 0)
            store.alerts.append(
                numbered_df.withColumn("alert_id", alert_id), batch, marks
            )
    return store.alerts.read_batch(batch)


def raise_security_alerts(
    store: LogStore, security_logs: DataFrame, batch: str
) -> DataFrame:
    """Append and return an alert for each raw, unvalidated Suspicious or Blocked event.

    An event that is also loaded into the store, earlier or later, raises only one alert.
    """
    with store.alerts.folder.lock:
        alerts = build_security_alerts(security_logs)
        if store.alerts.mark(SECURITY_LOGS.name):
            alerts = _exclude_existing_alerts(store, security_logs, alerts)
        return append_alerts(store, alerts, batch, {_RAISED_ON_INGEST: 1})


def alert_on_stored_events(
    store: LogStore, security_logs: DataFrame, marks: HighWaterMarks
) -> None:
    """Append an alert for each newly stored Suspicious or Blocked event."""
    alerts = build_security_alerts(security_logs)
    if store.alerts.mark(_RAISED_ON_INGEST):
        alerts = _exclude_existing_alerts(store, security_logs, alerts)
    append_alerts(store, alerts, f"events-{uuid.uuid4().hex}", marks)


def raise_burst_alerts(
    store: LogStore,
    bursts: DataFrame,
    now: datetime | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Append and return an alert for each burst that does not already have one.

    If no burst starts before `since`, pass it to skip reading alerts for earlier times.
    """
    with store.alerts.folder.lock:
        new_alerts = brute_force_alerts(bursts, store.alerts.read_since(since), now)
        return append_alerts(store, new_alerts, f"bursts-{uuid.uuid4().hex}")


def detect_brute_force(
    store: LogStore,
    security_logs: DataFrame,
    now: datetime | None = None,
    rule: BurstRule = BurstRule(),
    since: datetime | None = None,
) -> DataFrame:
    """Scan security events for brute-force bursts and alert on the new ones."""
    return raise_burst_alerts(store, find_bursts(security_logs, rule), now, since)


def _exclude_existing_alerts(
    store: LogStore, events: DataFrame, alerts: DataFrame
) -> DataFrame:
    min_ts = events.agg(F.min("sec_timestamp")).first()[0]
    # Look back one second: stored timestamps are rounded, and raw ones are formatted without
    # fractional seconds.
    existing_alerts = store.alerts.read_since(min_ts and min_ts - timedelta(seconds=1))
    return alerts.join(existing_alerts, _EVENT_DEDUP_KEY, "left_anti")
