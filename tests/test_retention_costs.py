"""Test that log writes and retention bound the data sampled to the driver. All rows are synthetic."""

from __future__ import annotations

from fleetsight import concurrency
from fleetsight.functions.clock import DAY
from fleetsight.jobs.retention import apply_retention
from fleetsight.sources.store import LogStore
from fleetsight.tables import APP_LOGS
from tests.builders import time_at, frame, values
from tests.executions import capture_physical_plans, max_sampled_ranges


def test_range_sampling_scales_with_log_size_not_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(concurrency, "_MOST_ROWS_PER_RANGE", 10, raising=False)
    cloned_spark = concurrency.clone_session_with_partitions(spark, 500)
    log = LogStore(cloned_spark, str(tmp_path)).log(APP_LOGS)
    requests_df = frame(
        cloned_spark,
        APP_LOGS,
        *({"app_timestamp": time_at(day * DAY)} for day in range(40)),
    )

    assert (
        max_sampled_ranges(
            capture_physical_plans(
                cloned_spark, lambda: log.arrange_and_append(requests_df, "1")
            )
        )
        == 4
    )
    assert (
        max_sampled_ranges(
            capture_physical_plans(
                cloned_spark, lambda: apply_retention(log, time_at(50 * DAY), 30)
            )
        )
        == 2
    )
    assert values(log.read(), "app_log_id") == list(range(21, 41))
