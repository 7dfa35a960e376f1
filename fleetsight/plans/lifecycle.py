"""Multi-step plans on a single store: backfills, streaming, lookups and maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetsight.jobs import alerting, fleet, retention
from fleetsight.jobs.loading import load_batches
from fleetsight.jobs.lookups import search_logs
from fleetsight.operators.frames import union_by_name
from fleetsight.plans.defaults import RUN_TIME
from fleetsight.plans.stores import (
    replay_into,
    create_store_with_logs,
    create_store_with_servers,
)
from fleetsight.sources.inputs import split_by_arrival_time, read_input, read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import stage
from fleetsight.streaming.monitor import (
    MONITORED_LOGS,
    start_fleet_monitor,
    start_ingest,
)
from fleetsight.tables import (
    CHILD_LOGS,
    CPU,
    LOGS,
    MEMORY,
    SECURITY_LOGS,
    STORED_ALERTS,
)


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    strict_until: datetime = datetime(2025, 3, 8),
    live_from: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Snapshot each server's state after a strict backfill, a regular backfill and streaming."""
    store = create_store_with_servers(spark, data_dir)
    logs = read_inputs(spark, data_dir, MONITORED_LOGS)
    strict_batch, regular_batch, live_logs = split_by_arrival_time(
        logs, [strict_until, live_from]
    )
    steps = [
        partial(
            load_batches, store, {"strict": strict_batch}, on_error="refuse-delivery"
        ),
        partial(load_batches, store, {"ordinary": regular_batch}),
        partial(replay_into, store, live_logs, start_fleet_monitor, deliveries=2),
    ]
    snapshots = []
    for step_number, step in enumerate(steps, 1):
        step()
        session_counts = fleet.count_rows_by_server(store).select(
            "server_id", "sessions"
        )
        state = session_counts.join(fleet.get_fleet_status(store), "server_id")
        metric_cols = [
            "sessions",
            "requests",
            "request_errors",
            "rollup_hours",
            "block_alerts",
        ]
        snapshots.append(
            stage(
                state.select(
                    lit(step_number).alias("stage"),
                    "server_id",
                    "last_seen",
                    *metric_cols,
                )
            )
        )
    return union_by_name(snapshots)


def lookup_server_logs(
    spark: SparkSession,
    data_dir: str,
    server_id: int = 2,
    address: str = "198.18.7.1",
    start: datetime = datetime(2025, 3, 10),
    end: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Load the five logs, then search one server's rows by client address and by time range."""
    store = LogStore(spark, create_store_with_logs(spark, data_dir, *LOGS).root)
    lookups = {
        "address": search_logs(store, server_id, address=address),
        "period": search_logs(store, server_id, start=start, end=end),
    }
    results = union_by_name(
        df.withColumn("lookup", lit(name)) for name, df in lookups.items()
    )
    return results.select(
        *("lookup", "table_name", "row_id", "log_id", "event_time"),
        *("client_ip", "http_method", "end_point", "status_code", "security_level"),
        *(CPU, MEMORY, "message", "shutdown"),
    )


def maintain_log_store(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2025, 3, 10), datetime(2025, 3, 21)),
    as_of: datetime = datetime(2025, 4, 1),
    keep_days: int = 30,
) -> DataFrame:
    """Load batches, run retention and compaction, load a final batch and reconcile row counts."""
    store = create_store_with_servers(spark, data_dir)
    logs = read_inputs(spark, data_dir, CHILD_LOGS)
    *initial_batches, final_batch = split_by_arrival_time(logs, [*cuts, as_of])
    load_batches(
        store,
        {
            str(batch_number): batch
            for batch_number, batch in enumerate(initial_batches, 1)
        },
    )
    expired = retention.maintain_store(store, as_of, keep_days)
    load_batches(store, {"last": final_batch})
    return retention.count_rows_by_disposition(store, logs, expired)


def unified_alert_table(
    spark: SparkSession,
    data_dir: str,
    live_from: datetime = datetime(2025, 3, 17),
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Return the alert table after an import, a batch load, a stream and two detector runs."""
    store = create_store_with_servers(spark, data_dir)
    store.alerts.append(read_input(spark, data_dir, STORED_ALERTS), "imported")
    backlog, live_logs = split_by_arrival_time(
        read_inputs(spark, data_dir, [SECURITY_LOGS]), [live_from]
    )
    load_batches(store, {"backlog": backlog})
    alerting.detect_brute_force(store, store.log(SECURITY_LOGS).read(), live_from)
    replay_into(store, live_logs, partial(start_ingest, table=SECURITY_LOGS))
    alerting.detect_brute_force(store, store.log(SECURITY_LOGS).read(), now)
    return store.alerts.read().drop("sec_log_id")
