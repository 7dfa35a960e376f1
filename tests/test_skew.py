"""Test interval joins on data skewed to a single hot key."""

from __future__ import annotations

import time

from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from fleetsight.functions.clock import interval_literal
from fleetsight.operators.copies import COPIES, collapse_duplicates
from fleetsight.reports import health, security
from fleetsight.tables import APP_LOGS, MEMORY, METRICS, SECURITY_LOGS


def make_skewed_df(rows, table, row_count: int, step_seconds: float):
    """Return `row_count` rows with the same server, session and IP, numbered in column `n`."""
    numbered_df = rows(table, {}).withColumn(
        "n", explode(sequence(lit(1), lit(row_count)))
    )
    return numbered_df.withColumn(
        table.time, col(table.time) + col("n") * interval_literal(step_seconds)
    )


def join_hot_key_pairs(rows, step_seconds: float):
    requests_df, events_df = (
        security.select_client_rows(
            make_skewed_df(rows, table, row_count, sign * step_seconds), table.time
        )
        for table, row_count, sign in [(APP_LOGS, 2000, -1), (SECURITY_LOGS, 500, 1)]
    )
    return security.join_requests_to_events(
        collapse_duplicates(requests_df), collapse_duplicates(events_df), 600
    )


def test_dense_readings_without_spikes_skip_pairwise_comparison(rows):
    decreasing_df = make_skewed_df(rows, METRICS, 200_000, 0.001).withColumn(
        MEMORY, -col("n").cast("bigint")
    )
    start_time = time.monotonic()
    assert health.resource_spikes(decreasing_df).isEmpty()
    # Comparing all pairs would take more than ten minutes.
    assert time.monotonic() - start_time < 90


def test_hot_bucket_join_output_is_distributed_across_partitions(rows):
    partition_ids_df = join_hot_key_pairs(rows, 0.01).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 350_000


def test_collapsed_duplicates_join_as_single_row_with_count(rows):
    assert [pair[COPIES] for pair in join_hot_key_pairs(rows, 0).collect()] == [
        1_000_000
    ]
