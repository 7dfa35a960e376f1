"""Reports on resource metrics: health status, averages, spikes, overloads and reporting gaps."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    try_subtract,
    when,
)

from fleetsight.functions.clock import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_join_key,
    time_bucket,
)
from fleetsight.functions.numbers import exact_mean
from fleetsight.functions.signals import (
    GOOD_THRESHOLDS,
    MODERATE_THRESHOLDS,
    HealthThresholds,
    health_grade,
    health_label,
    matches_server,
    all_not_null,
    reaches_any_threshold,
)
from fleetsight.operators.copies import COPIES, collapse_duplicates, repeat_rows
from fleetsight.operators.frames import union_by_name
from fleetsight.operators.ordered import SLICE_COLUMN, add_prefix_aggregates, least
from fleetsight.operators.temporal import (
    count_events_in_ranges,
    interval_join,
    sparse_interval_join,
    split_by_density,
    trailing_minima,
)
from fleetsight.sources.workspace import stage
from fleetsight.tables import CPU, DISK, MEMORY, SESSION_KEY, TEMPERATURE

SPIKE_COLUMNS = (
    *SESSION_KEY,
    "reading_time",
    "previous_reading_time",
    "cpu_spike",
    "mem_jump",
)


class SpikeRule(NamedTuple):
    """Spike thresholds: an increase above `cpu_points` or `memory_mb` within `within_seconds`."""

    within_seconds: int = 5 * MINUTE
    cpu_points: int = 15
    memory_mb: int = 500

    def is_met(self, cpu_delta: Column, memory_delta: Column) -> Column:
        return (cpu_delta > self.cpu_points) | (memory_delta > self.memory_mb)


def server_health(
    metrics: DataFrame,
    server_id: int | None = None,
    good_thresholds: HealthThresholds = GOOD_THRESHOLDS,
    moderate_thresholds: HealthThresholds = MODERATE_THRESHOLDS,
) -> DataFrame:
    """Label each reading as Good, Moderate or Bad."""
    return metrics.filter(matches_server(server_id)).select(
        "server_id",
        "metric_timestamp",
        DISK,
        MEMORY,
        CPU,
        TEMPERATURE,
        health_label(health_grade(good_thresholds, moderate_thresholds)).alias(
            "server_health_status"
        ),
    )


def high_cpu_readings(
    metrics: DataFrame, server_id: int | None, threshold: int = 90
) -> DataFrame:
    """Return a server's readings with CPU usage strictly above `threshold` percent."""
    return metrics.filter(matches_server(server_id) & (col(CPU) > threshold))


def session_resources(metrics: DataFrame) -> DataFrame:
    """Return each session's reading count and exact mean usage (2 decimals), highest CPU first."""
    # `avg` on a decimal only adds four digits of scale, which would cause double rounding.
    mean_cpu = F.sum(col(CPU).cast("decimal(8,2)")) / count(CPU)
    return (
        metrics.filter(all_not_null("log_id"))
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("entry_count"),
            mean_cpu.cast("decimal(5,2)").alias("avg_cpu"),
            exact_mean(MEMORY).cast("decimal(21,2)").alias("avg_memory"),
            exact_mean(DISK).cast("decimal(21,2)").alias("avg_disk"),
        )
        .orderBy(desc("avg_cpu"), *SESSION_KEY)
    )


def deduplicate_readings(metrics: DataFrame) -> DataFrame:
    """Collapse duplicate readings into counts to avoid join fan-out in `find_spike_pairs`."""
    return collapse_duplicates(_select_readings(metrics))


def find_spike_pairs(readings: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return pairs of rows from `deduplicate_readings` that meet `rule`, with duplicate counts.

    In addition to `SPIKE_COLUMNS`, the result has the later reading's columns and the earlier
    reading's columns prefixed with `previous_`. Only readings that end a spike are joined to
    earlier ones.
    """
    # Materialise these few rows to avoid recomputation: the join also scans them to size buckets.
    return _join_spike_pairs(
        readings, stage(_filter_spike_ends(readings, rule)), rule, interval_join
    )


def resource_spikes(metrics: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return all pairs of readings in a session that meet `rule`, including non-adjacent pairs.

    For sparse readings, a direct self-join is cheaper than first deduplicating and filtering to
    spike ends, so those steps only run for sessions with dense readings.
    """
    readings = _select_readings(metrics)
    sparse, dense = split_by_density(
        readings, SESSION_KEY, "reading_time", rule.within_seconds
    )
    sparse = sparse.withColumn(COPIES, lit(1).cast("bigint"))
    pairs = union_by_name(
        [
            _join_spike_pairs(sparse, sparse, rule, sparse_interval_join),
            find_spike_pairs(collapse_duplicates(dense), rule),
        ]
    )
    return repeat_rows(pairs, col(COPIES), [*SESSION_KEY, "reading_time"]).select(
        *SPIKE_COLUMNS
    )


def find_spike_times(metrics: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return the distinct spike end timestamps per session, without generating reading pairs."""
    spike_ends = _filter_spike_ends(deduplicate_readings(metrics), rule)
    return spike_ends.select(
        *SESSION_KEY, col("reading_time").alias("metric_timestamp")
    ).distinct()


def _select_readings(metrics: DataFrame) -> DataFrame:
    valid_metrics = metrics.filter(all_not_null("log_id", "metric_timestamp"))
    return valid_metrics.select(
        *SESSION_KEY, col("metric_timestamp").alias("reading_time"), CPU, MEMORY
    )


def _join_spike_pairs(
    readings: DataFrame,
    later: DataFrame,
    rule: SpikeRule,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Join `readings` to subsequent rows in `later` and keep the pairs that meet `rule`."""
    earlier = readings.toDF(
        *(
            name if name in SESSION_KEY else f"previous_{name}"
            for name in readings.columns
        )
    )
    pair_columns = {
        "cpu_spike": col(CPU) - col(f"previous_{CPU}"),
        "mem_jump": try_subtract(MEMORY, f"previous_{MEMORY}"),
        COPIES: col(COPIES) * col(f"previous_{COPIES}"),
    }
    time_column = "reading_time"
    return (
        join_fn(
            earlier,
            later,
            SESSION_KEY,
            f"previous_{time_column}",
            time_column,
            rule.within_seconds,
        )
        .filter(col(time_column) > col(f"previous_{time_column}"))
        .withColumns(pair_columns)
        .filter(rule.is_met(col("cpu_spike"), col("mem_jump")))
    )


def _filter_spike_ends(readings: DataFrame, rule: SpikeRule) -> DataFrame:
    """Keep readings whose increase over the trailing-window minimum meets `rule`."""
    min_columns = {"cpu_floor": CPU, "memory_floor": MEMORY}
    return (
        trailing_minima(
            readings, SESSION_KEY, "reading_time", rule.within_seconds, min_columns
        )
        .filter(
            rule.is_met(
                col(CPU) - col("cpu_floor"),
                _to_wide_decimal(MEMORY) - _to_wide_decimal("memory_floor"),
            )
        )
        .drop(*min_columns)
    )


def _to_wide_decimal(name: str) -> Column:
    return col(name).cast("decimal(20,0)")


def overload_episodes(
    metrics: DataFrame, thresholds: HealthThresholds = MODERATE_THRESHOLDS
) -> DataFrame:
    """Group each session's consecutive overloaded timestamps into episodes with recovery times."""
    overload_flags = (
        metrics.filter(all_not_null("log_id", "metric_timestamp"))
        .groupBy(*SESSION_KEY, col("metric_timestamp").alias("time"))
        .agg((count_if(reaches_any_threshold(thresholds)) > 0).alias("overloaded"))
    )
    # Gaps and islands: a reverse scan gives all rows in an episode the same recovery timestamp.
    overloaded = add_prefix_aggregates(
        overload_flags.withColumn(SLICE_COLUMN, -time_bucket_join_key("time", HOUR)),
        SESSION_KEY,
        [desc("time")],
        {"recovered_at": least(when(~col("overloaded"), col("time")))},
        keep=col("overloaded"),
    )
    return (
        overloaded.groupBy(*SESSION_KEY, "recovered_at")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("time_count"),
        )
        .select(*SESSION_KEY, "first_time", "last_time", "time_count", "recovered_at")
    )


def metric_silences(
    metrics: DataFrame, app_logs: DataFrame, gap_threshold_seconds: int = 20 * MINUTE
) -> DataFrame:
    """Return long gaps between a session's readings, with the server's request count in each."""
    # A qualifying gap cannot fit in one bucket, so only each bucket's first and last reading matter.
    buckets = (
        metrics.filter(all_not_null("log_id", "metric_timestamp"))
        .groupBy(
            *SESSION_KEY,
            time_bucket("metric_timestamp", gap_threshold_seconds).alias("slot"),
        )
        .agg(
            F.min("metric_timestamp").alias("first"),
            F.max("metric_timestamp").alias("last"),
        )
    )
    bucket_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    gaps = (
        buckets.select(
            *SESSION_KEY,
            lag("last").over(bucket_window).alias("silent_from"),
            col("first").alias("silent_until"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > gap_threshold_seconds)
    )
    return count_events_in_ranges(
        gaps,
        app_logs.filter(all_not_null("app_timestamp")),
        ["server_id"],
        col("silent_from"),
        col("silent_until"),
        "app_timestamp",
        {"requests_meanwhile": lit(True)},
        ends_included=False,
    )
