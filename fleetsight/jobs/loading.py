"""Validate incoming logs and append them to the store in batches."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, count_if, lit

from fleetsight.concurrency import run_concurrently
from fleetsight.jobs.follow_ups import follow_up
from fleetsight.operators.frames import cached, create_literal_df, union_by_name
from fleetsight.operators.validation import (
    REASONS_COLUMN,
    DELIVERY_REJECTED_REASON,
    get_valid_rows,
    conform_to_schema,
    is_valid_row,
    validate_deliveries,
    judge_log,
    get_rejected_rows,
)
from fleetsight.reports.uptime import get_latest_sessions
from fleetsight.sources.parquet_tables import (
    BATCH_COLUMN,
    KeyedTable,
    ServerPartitionedTable,
)
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import releasing_staged_tables, stage
from fleetsight.tables import SESSIONS, Table

logger = logging.getLogger(__name__)

Deliveries = Mapping[Table, DataFrame]
OnError = Literal["quarantine", "refuse-delivery", "fail"]


class BatchRejectedError(ValueError):
    """Raised when a batch loaded with `on_error="fail"` contains an invalid row."""


def load_log(
    store: LogStore, table: Table, rows: DataFrame, batch: str, servers: DataFrame
) -> None:
    """Clean `rows`, append valid rows to the log table and quarantine the rest with reasons.

    Each row goes to exactly one of the two tables. The log table is written last: once it has the
    batch, a retry writes to neither; until then, a retry overwrites the batch's quarantined rows.
    """

    def write_quarantine(rejected_df: DataFrame) -> None:
        store.quarantine(table).append(
            get_rejected_rows(rejected_df).hint("rebalance"), batch
        )

    log_table = store.log(table)
    if not log_table.has_batch(batch):
        validated_df = judge_log(
            rows, table, servers, _get_existing_keys(log_table, rows)
        )
        log_table.sift_and_append(
            validated_df,
            batch,
            is_valid_row(),
            write_quarantine,
            conform_to_schema(rows, table),
        )
    follow_up(store, table)


def load_log_strict(
    store: LogStore, table: Table, rows: DataFrame, batch: str, servers: DataFrame
) -> None:
    """Like `load_log`, but quarantine an entire delivery if any of its rows is invalid."""
    log_table = store.log(table)
    if not log_table.has_batch(batch):
        with cached(
            validate_deliveries(
                rows, table, servers, _get_existing_keys(log_table, rows)
            )
        ) as validated_df:
            store.quarantine(table).append(
                get_rejected_rows(validated_df).hint("rebalance"), batch
            )
            log_table.arrange_and_append(
                conform_to_schema(get_valid_rows(validated_df), table), batch
            )
    follow_up(store, table)


def write_batch(
    store: LogStore,
    batch: str,
    deliveries: Deliveries,
    on_error: OnError = "quarantine",
) -> None:
    """Load each log table in the batch and update last-seen times, the rollup and alerts."""
    servers = store.servers.read()

    def load_table(table: Table, rows: DataFrame) -> None:
        if on_error == "refuse-delivery":
            load_log_strict(
                store, table, conform_to_schema(rows, table), batch, servers
            )
        else:
            load_log(store, table, rows, batch, servers)

    with releasing_staged_tables():
        if on_error == "fail":
            _require_valid_batch(store, batch, deliveries)
        run_concurrently(
            store.spark,
            (partial(load_table, *delivery) for delivery in deliveries.items()),
        )


def load_batches(
    store: LogStore, batches: Mapping[str, Deliveries], on_error: OnError = "quarantine"
) -> None:
    """Load named batches in order, resuming where a previous call stopped.

    A batch is finished only once it is written to all of its tables. Finished batches are skipped,
    and a partially loaded one is completed. An invalid row is quarantined individually
    ("quarantine") or with all rows its server delivered at the same time ("refuse-delivery").
    With "fail", it raises `BatchRejectedError` before any of its batch is written.
    """
    for batch, deliveries in batches.items():
        if store.is_finished(batch):
            logger.info("Batch %s is already in %s", batch, store.root)
            continue
        write_batch(store, batch, deliveries, on_error)
        store.mark_finished(batch)
        logger.info("Loaded batch %s into %s", batch, store.root)


def reconcile_row_counts(
    store: LogStore, batches: Mapping[str, Deliveries]
) -> DataFrame:
    """Return delivered, stored and quarantined row counts per table and batch."""

    def tag_rows(rows: DataFrame, table: Table, category: str) -> DataFrame:
        tags = {"table_name": lit(table.name), "place": lit(category)}
        return rows.select(BATCH_COLUMN).withColumns(tags)

    table_batches = [
        (table, batch) for batch, deliveries in batches.items() for table in deliveries
    ]
    tagged_dfs = [
        tag_rows(
            batches[batch][table].withColumn(BATCH_COLUMN, lit(batch)),
            table,
            "delivered",
        )
        for table, batch in table_batches
    ]
    for table in dict(table_batches):
        tagged_dfs.append(tag_rows(store.log(table).scan(), table, "stored_rows"))
        tagged_dfs.append(
            tag_rows(store.quarantine(table).scan(), table, "quarantined_rows")
        )
    counts_df = (
        union_by_name(tagged_dfs)
        .groupBy("table_name", BATCH_COLUMN)
        .pivot("place", ["delivered", "stored_rows", "quarantined_rows"])
        .count()
    )
    expected_keys = [(table.name, batch) for table, batch in table_batches]
    expected_df = create_literal_df(
        store.spark, expected_keys, "table_name", BATCH_COLUMN
    )
    return expected_df.join(counts_df, expected_df.columns, "left").fillna(0)


def summarize_strict_loads(store: LogStore, table: Table) -> DataFrame:
    """Return the row count, invalid row count and acceptance of each strict-mode delivery."""
    is_invalid = ~array_contains(REASONS_COLUMN, DELIVERY_REJECTED_REASON)
    return (
        union_by_name([store.log(table).read(), store.quarantine(table).read()])
        .groupBy("server_id", "received_at")
        .agg(count("*").alias("row_count"), count_if(is_invalid).alias("bad_rows"))
        .withColumn("accepted", col("bad_rows") == 0)
    )


def current_sessions(store: LogStore) -> KeyedTable:
    """Return the table of each session's latest record. The session log keeps the first instead."""
    return KeyedTable(store.root / "current_sessions", SESSIONS)


def upsert_sessions(store: LogStore, sessions: DataFrame) -> None:
    """Upsert `sessions` into `current_sessions`, so a closing record replaces the open one."""
    current_sessions(store).merge(
        sessions,
        lambda existing_df, updates_df: get_latest_sessions(
            existing_df.unionByName(updates_df)
        ),
    )


def _get_existing_keys(
    log_table: ServerPartitionedTable, rows: DataFrame
) -> DataFrame | None:
    """Return the keys of `rows` already in `log_table`, staged because validation rereads them."""
    keys = log_table.stored_keys(rows)
    return None if keys is None else stage(keys)


def _require_valid_batch(store: LogStore, batch: str, deliveries: Deliveries) -> None:
    for table, rows in deliveries.items():
        if store.log(table).has_batch(batch):
            continue
        validated_df = judge_log(
            rows, table, store.servers.read(), store.log(table).stored_keys(rows)
        )
        invalid_row = (
            get_rejected_rows(validated_df).select(*table.key, REASONS_COLUMN).first()
        )
        if invalid_row is not None:
            raise BatchRejectedError(
                f"Batch {batch} has a bad row in {table.name}: {invalid_row}"
            )
