"""Summarize quarantined rows and reprocess them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from fleetsight.jobs.loading import load_batches
from fleetsight.operators.frames import union_by_name
from fleetsight.operators.validation import REASONS_COLUMN, UNREGISTERED_SERVER_REASON
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import stage
from fleetsight.tables import LOGS, Table


def summarize_quarantine(store: LogStore, logs: Iterable[Table] = LOGS) -> DataFrame:
    """Count quarantined rows by log table and reason. A row counts once for each of its reasons."""
    rejections = union_by_name(
        store.quarantine(table)
        .read()
        .select(
            lit(table.name).alias("table_name"),
            explode(REASONS_COLUMN).alias("reason"),
            "server_id",
            "received_at",
        )
        for table in logs
    )
    return rejections.groupBy("table_name", "reason").agg(
        count("*").alias("row_count"),
        count_distinct("server_id").alias("server_count"),
        F.max("received_at").alias("last_received"),
    )


def reprocess_unknown_server_rows(
    store: LogStore, batch_id: str, logs: Iterable[Table] = LOGS
) -> None:
    """Reload, as `batch_id`, the rows rejected only because their server was not yet registered.

    The original quarantine records are retained. Rows whose key has since been stored are skipped,
    so a later call does not reprocess them.
    """

    def get_retryable_rows(table: Table) -> DataFrame:
        rejected = (
            store.quarantine(table)
            .read()
            .filter(col(REASONS_COLUMN) == lit([UNREGISTERED_SERVER_REASON]))
            .join(store.servers.read(), "server_id", "left_semi")
        )
        stored_keys = store.log(table).stored_keys(rejected)
        return stage(
            rejected
            if stored_keys is None
            else rejected.join(stored_keys, stored_keys.columns, "left_anti")
        )

    load_batches(
        store, {batch_id: {table: get_retryable_rows(table) for table in logs}}
    )
