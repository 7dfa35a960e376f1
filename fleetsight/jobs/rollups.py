"""Maintain the rollup tables derived from the request log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, DateType

from fleetsight.functions.clock import timestamp_literal
from fleetsight.reports.estimates import build_daily_client_sketches
from fleetsight.reports.traffic import hourly_traffic, request_count_sum_aggs
from fleetsight.sources.parquet_tables import KeyedTable, HighWaterMarks
from fleetsight.sources.store import LogStore
from fleetsight.tables import BIGINT, HOURLY_ROLLUP, TEXT, Table

SITE_SKETCHES = Table.of(
    "site_sketches",
    key=("location", "log_date"),
    time="log_date",
    location=TEXT,
    log_date=DateType(),
    request_count=BIGINT,
    clients=BinaryType(),
)


def upsert_hourly_rollup(
    store: LogStore, hourly_counts: DataFrame, now: datetime | None = None
) -> None:
    """Upsert complete hourly counts into the rollup. Other stored hours are unchanged."""
    store.hourly_rollup.upsert(
        hourly_counts.withColumn("last_refreshed", timestamp_literal(now))
    )


def refresh_hourly_rollup(
    store: LogStore, app_logs: DataFrame, now: datetime | None = None
) -> None:
    """Recompute the server-hours in `app_logs`, which must contain all requests for those hours."""
    upsert_hourly_rollup(store, hourly_traffic(app_logs), now)


def add_to_hourly_rollup(
    store: LogStore,
    new_requests: DataFrame,
    run: int | None = None,
    now: datetime | None = None,
    marks: HighWaterMarks = None,
) -> None:
    """Incrementally add new requests to the rollup, however late, without rescanning the log.

    Batch loads do this automatically. For requests that are counted but not stored, pass a `run`
    number that increases with each delivery. Each row records the last run that updated it, so
    retrying an interrupted run does not double-count.
    """
    key_columns = list(HOURLY_ROLLUP.key)

    def merge_counts(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
        pending_counts = new_counts.join(
            existing.filter(col("last_run") >= run), key_columns, "left_anti"
        )
        return (
            existing.unionByName(pending_counts)
            .groupBy(key_columns)
            .agg(
                *request_count_sum_aggs(),
                F.max("last_refreshed").alias("last_refreshed"),
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
            )
        )

    run_number = lit(run).cast("int")
    audit_columns = {
        "last_refreshed": timestamp_literal(now),
        "first_run": run_number,
        "last_run": run_number,
    }
    store.hourly_rollup.merge(
        hourly_traffic(new_requests).withColumns(audit_columns), merge_counts, marks
    )


def get_site_sketches_table(store: LogStore) -> KeyedTable:
    """Return the table of request counts and client sketches per site and day."""
    return KeyedTable(store.root / SITE_SKETCHES.name, SITE_SKETCHES)


def refresh_site_sketches(
    store: LogStore, app_logs: DataFrame, servers: DataFrame
) -> None:
    """Recompute the site-days in `app_logs`, which must contain all requests for those days."""
    logs_with_location = app_logs.join(
        servers.select("server_id", "location"), "server_id"
    )
    get_site_sketches_table(store).upsert(
        build_daily_client_sketches(logs_with_location, "location")
    )
