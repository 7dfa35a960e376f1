"""Initialize a store and maintain its server registry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from fleetsight.concurrency import run_concurrently
from fleetsight.operators.frames import join_summaries
from fleetsight.operators.validation import (
    get_valid_rows,
    validate_new_entries,
    get_rejected_rows,
)
from fleetsight.reports.traffic import requests_per_server
from fleetsight.sources.parquet_tables import BatchTable, HighWaterMarks
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import materialize
from fleetsight.tables import NEW_SERVERS


def create_store(store: LogStore, servers: DataFrame, event_types: DataFrame) -> None:
    """Create the nine tables and seed the registry and lookup table. Existing rows are unchanged."""
    for table in store.tables():
        table.create()
    run_concurrently(
        store.spark,
        [
            partial(store.servers.insert_missing, servers),
            partial(store.event_types.insert_missing, event_types),
        ],
    )


def with_last_seen(servers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Advance each server's `last_seen` to its latest startup. The value never decreases."""
    latest_startups = sessions.groupBy("server_id").agg(
        F.max("startup").alias("latest_startup")
    )
    return (
        servers.join(latest_startups, "server_id", "left")
        .withColumn("last_seen", greatest("last_seen", "latest_startup"))
        .drop("latest_startup")
    )


def update_last_seen(
    store: LogStore, sessions: DataFrame, marks: HighWaterMarks = None
) -> None:
    """Merge the startups in `sessions` into the registry. Idempotent and order-independent."""
    store.servers.merge(sessions, with_last_seen, marks)


def get_registrations_table(store: LogStore) -> BatchTable:
    """Return the table of accepted server registrations."""
    return BatchTable(store.root / "registrations", NEW_SERVERS)


def onboard_servers(store: LogStore, new_servers: DataFrame, batch_id: str) -> None:
    """Register the new servers whose id and address are unused, and quarantine the rest.

    No other setup is needed: a server's subsequent logs are accepted and get their own partition.
    Validation results are persisted before the registry is updated, so a rerun does not reject
    servers as duplicates of their own registry entries.
    """
    step_name = f"onboarding-{batch_id}"
    if not store.is_finished(step_name):
        validated = materialize(
            validate_new_entries(new_servers, NEW_SERVERS, store.servers.read())
        )
        store.quarantine(NEW_SERVERS).append(get_rejected_rows(validated), batch_id)
        get_registrations_table(store).append(get_valid_rows(validated), batch_id)
        store.mark_finished(step_name)
    store.servers.insert_missing(get_registrations_table(store).read_batch(batch_id))


def summarize_registry(store: LogStore, app_logs: DataFrame) -> DataFrame:
    """Return the registry with each server's request count and an `is_new` flag if onboarded."""
    onboarded = (
        get_registrations_table(store)
        .read()
        .select("server_id", lit(True).alias("is_new"))
    )
    summary = join_summaries(
        store.servers.read(), ["server_id"], onboarded, requests_per_server(app_logs)
    )
    return summary.fillna({"is_new": False, "request_count": 0})
