"""Store maintenance: expire old rows, compact small files and archive sampled requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import IntegerType, ShortType

from fleetsight.concurrency import run_concurrently
from fleetsight.jobs.follow_ups import follow_up
from fleetsight.operators.frames import join_summaries, union_by_name
from fleetsight.reports.traffic import downsample_requests
from fleetsight.sources.files import SharedPath
from fleetsight.sources.parquet_tables import BatchTable, ServerPartitionedTable
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import stage
from fleetsight.tables import BIGINT, CHILD_LOGS, LOGS, SECURITY_LOGS, TEXT, TIME, Table

_TABLE_SERVER_KEY = ["table_name", "server_id"]

SAMPLED_REQUESTS = Table.of(
    "thinned_requests",
    server_id=BIGINT,
    app_log_id=BIGINT,
    app_timestamp=TIME,
    client_ip=TEXT,
    end_point=TEXT,
    status_code=ShortType(),
    weight=IntegerType(),
)


def apply_retention(
    log: ServerPartitionedTable, as_of: datetime, keep_days: int
) -> DataFrame:
    """Expire rows dated more than `keep_days` before `as_of`, and rows with a null timestamp.

    Expired rows are no longer readable and their keys can be reused. Segments with no expired rows
    are not scanned. Returns the `dropped_rows` count for each affected server.
    """
    cutoff = as_of - timedelta(days=keep_days)
    dropped_counts = stage(
        _summarize_by_server(log.table, log.expired(cutoff), "dropped_rows")
    )
    log.expire(cutoff)
    log.folder.release()
    return dropped_counts


def maintain_store(store: LogStore, as_of: datetime, keep_days: int) -> DataFrame:
    """Apply retention to the four child logs, compact the store and return the dropped row counts.

    Each step is atomic, so an interrupted run can safely be retried.
    """

    def expire_log(table: Table) -> DataFrame:
        follow_up(store, table)
        return apply_retention(store.log(table), as_of, keep_days)

    dropped_counts = union_by_name(
        run_concurrently(store.spark, (partial(expire_log, log) for log in CHILD_LOGS))
    )
    compact_store(store)
    return dropped_counts


def compact_store(store: LogStore, logs: Sequence[Table] = LOGS) -> None:
    """Compact the small per-batch files of `logs` and of their quarantine and alert tables."""

    def compact_log(table: Table) -> None:
        # Run follow-ups first: after compaction, pending and processed batches are indistinguishable.
        follow_up(store, table)
        log = store.log(table)
        quarantine = store.quarantine(table)
        log.compact()
        quarantine.compact(is_final=log.has_batch)
        if table == SECURITY_LOGS:
            store.alerts.compact()
        for compacted in (log, quarantine):
            compacted.folder.release()

    run_concurrently(store.spark, (partial(compact_log, table) for table in logs))


def find_unreferenced_paths(store: LogStore) -> list[SharedPath]:
    """Return paths from earlier runs that no table references. Deletion is left to the caller."""
    tables = [*store.tables(), *map(store.quarantine, LOGS)]
    return [path for table in tables for path in table.folder.release()]


def summarize_retention(
    log: ServerPartitionedTable, dropped_counts: DataFrame
) -> DataFrame:
    """Report how many rows `apply_retention` dropped and kept for each server that had rows."""
    kept_counts = _summarize_by_server(
        log.table, log.read(), "kept_rows", oldest="oldest_kept"
    )
    summary = kept_counts.join(dropped_counts, _TABLE_SERVER_KEY, "full").fillna(
        0, ["kept_rows", "dropped_rows"]
    )
    return summary.select(
        *_TABLE_SERVER_KEY, "kept_rows", "dropped_rows", "oldest_kept"
    )


def count_rows_by_disposition(
    store: LogStore, logs: Mapping[Table, DataFrame], dropped_counts: DataFrame
) -> DataFrame:
    """Count the delivered, quarantined, expired and stored rows per log table and server."""

    def count_dispositions(table: Table, delivered: DataFrame) -> DataFrame:
        return join_summaries(
            _summarize_by_server(table, delivered, "delivered"),
            _TABLE_SERVER_KEY,
            _summarize_by_server(
                table, store.quarantine(table).read(), "quarantined_rows"
            ),
            dropped_counts.withColumnRenamed("dropped_rows", "expired_rows"),
            _summarize_by_server(
                table, store.log(table).read(), "stored_rows", oldest="oldest_stored"
            ),
        )

    return union_by_name(count_dispositions(*log) for log in logs.items()).fillna(0)


def get_sampled_requests_table(store: LogStore) -> BatchTable:
    """Return the long-term request archive, whose weighted sums estimate the full log's totals."""
    return BatchTable(store.root / SAMPLED_REQUESTS.name, SAMPLED_REQUESTS)


def archive_sampled_requests(
    store: LogStore, app_logs: DataFrame, batch_id: str, keep_one_in: int = 10
) -> None:
    """Archive all errors in `app_logs`, plus the requests of sampled clients, as `batch_id`."""
    get_sampled_requests_table(store).append(
        downsample_requests(app_logs, keep_one_in), batch_id
    )


def _summarize_by_server(
    table: Table, df: DataFrame, count_alias: str, oldest: str | None = None
) -> DataFrame:
    time_aggs = [F.min(table.time).alias(oldest)] if oldest else []
    counts = df.groupBy("server_id").agg(count("*").alias(count_alias), *time_aggs)
    return counts.select(lit(table.name).alias("table_name"), "*")
