"""Streaming jobs for server health status and resource spike detection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DecimalType

from fleetsight.functions.clock import HOUR, interval_literal, timestamp_literal
from fleetsight.functions.signals import (
    health_grade,
    health_label,
    all_not_null,
    reaches_any_threshold,
)
from fleetsight.operators.copies import COPIES, repeat_rows
from fleetsight.operators.frames import union_by_name
from fleetsight.reports.health import SpikeRule, deduplicate_readings, find_spike_pairs
from fleetsight.sources.parquet_tables import BatchTable, SnapshotTable
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import stage
from fleetsight.streaming.lateness import max_out_of_order_seconds, filter_on_time_rows
from fleetsight.streaming.queries import (
    TRIGGER_CONTINUOUSLY,
    MicroBatch,
    StreamingJob,
    get_streaming_table_path,
)
from fleetsight.tables import (
    BIGINT,
    CPU,
    DISK,
    MEMORY,
    METRICS,
    TEMPERATURE,
    TEXT,
    TIME,
    Table,
)

HEALTH_BOARD = Table.of(
    "health_board",
    key=("server_id",),
    server_id=BIGINT,
    reading_time=TIME,
    health_status=TEXT,
    last_bad_time=TIME,
)

RESOURCE_SPIKES = Table.of(
    "resource_spikes",
    server_id=BIGINT,
    log_id=BIGINT,
    reading_time=TIME,
    previous_reading_time=TIME,
    cpu_spike=DecimalType(6, 2),
    mem_jump=BIGINT,
)

RECENT_READINGS = Table.of(
    "recent_readings",
    server_id=BIGINT,
    log_id=BIGINT,
    reading_time=TIME,
    **{CPU: METRICS.schema[CPU].dataType, MEMORY: BIGINT, COPIES: BIGINT},
)


def get_health_board_table(store: LogStore) -> SnapshotTable:
    """Return the table that `start_health_board` upserts into."""
    return SnapshotTable(get_streaming_table_path(store, HEALTH_BOARD), HEALTH_BOARD)


def start_health_board(
    store: LogStore, metrics: DataFrame, every: str = TRIGGER_CONTINUOUSLY
) -> StreamingJob:
    """Track each server's latest complete reading, its health status and when it was last Bad.

    A late-arriving older reading never overwrites a newer one. Timestamp ties resolve to the worse
    status.
    """
    latest_reading = F.max(struct("metric_timestamp", health_grade().alias("grade")))
    health_df = (
        metrics.filter(all_not_null("metric_timestamp", CPU, MEMORY, DISK, TEMPERATURE))
        .groupBy("server_id")
        .agg(
            latest_reading["metric_timestamp"].alias("reading_time"),
            health_label(latest_reading["grade"]).alias("health_status"),
            F.max(when(reaches_any_threshold(), col("metric_timestamp"))).alias(
                "last_bad_time"
            ),
        )
    )
    with StreamingJob.starting(store, every) as job:
        job.for_each_batch(
            HEALTH_BOARD.name,
            health_df,
            lambda updates_df, _: get_health_board_table(store).upsert(updates_df),
        )
    return job


def resource_spikes(store: LogStore) -> BatchTable:
    """Return the table that `start_resource_spikes` appends to."""
    return BatchTable(get_streaming_table_path(store, RESOURCE_SPIKES), RESOURCE_SPIKES)


def get_recent_readings_table(store: LogStore) -> SnapshotTable:
    """Return the state table of readings that could still be paired with a future arrival."""
    return SnapshotTable(
        get_streaming_table_path(store, RECENT_READINGS), RECENT_READINGS
    )


def get_out_of_order_readings_table(store: LogStore) -> BatchTable:
    """Return the table of out-of-order readings whose spike pairs may be incomplete."""
    table = replace(RECENT_READINGS, name="out_of_order_readings")
    return BatchTable(get_streaming_table_path(store, table), table)


def start_resource_spikes(
    store: LogStore,
    metrics: DataFrame,
    every: str = TRIGGER_CONTINUOUSLY,
    lateness_seconds: int = HOUR,
    rule: SpikeRule = SpikeRule(),
) -> StreamingJob:
    """Append each spike to `resource_spikes` as soon as both of its readings have arrived.

    A stream-stream join would compare every pair of readings in a high-volume session. Instead,
    each micro-batch runs batch spike detection on its own readings plus the `recent_readings` table
    and keeps only the new pairs. Readings so far out of order that their matches may have been
    evicted from state are also written to the `out_of_order_readings` table.
    """
    state_table = get_recent_readings_table(store)
    reading_time = col("reading_time")
    max_delay_seconds = max_out_of_order_seconds(lateness_seconds)

    def detect_spikes(batch_df: DataFrame, batch: MicroBatch) -> None:
        if state_table.mark(batch.stream) > batch.number:
            return
        readings_df = stage(
            union_by_name(
                df.withColumn("is_new", lit(is_new))
                for df, is_new in [
                    (state_table.read(), False),
                    (deduplicate_readings(batch_df), True),
                ]
            )
        )
        is_new = col("is_new")
        new_pairs_df = find_spike_pairs(readings_df, rule).filter(
            is_new | col("previous_is_new")
        )
        resource_spikes(store).append(
            repeat_rows(new_pairs_df, col(COPIES)), batch.name
        )

        min_new_time, watermark, eviction_cutoff = readings_df.agg(
            F.min(when(is_new, reading_time)),
            F.max(when(~is_new, reading_time)) - interval_literal(max_delay_seconds),
            F.max(reading_time)
            - interval_literal(max_delay_seconds + rule.within_seconds),
        ).first()
        if min_new_time and watermark and min_new_time < watermark:
            out_of_order_df = readings_df.filter(
                is_new & (reading_time < timestamp_literal(watermark))
            )
            get_out_of_order_readings_table(store).append(out_of_order_df, batch.name)
        retained_df = readings_df.filter(
            reading_time >= timestamp_literal(eviction_cutoff)
        )
        state_table.merge(
            retained_df, lambda _, df: df, {batch.stream: batch.number + 1}
        )

    with StreamingJob.starting(store, every) as job:
        on_time_df = filter_on_time_rows(
            job, RESOURCE_SPIKES, METRICS, metrics, lateness_seconds
        )
        job.for_each_batch(RESOURCE_SPIKES.name, on_time_df, detect_spikes)
    return job
