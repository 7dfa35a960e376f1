"""Tests that limit driver-side sampling and broadcasts in live monitoring. All data is synthetic."""

from __future__ import annotations

import pytest

from fleetsight import concurrency
from fleetsight.reports.security import filter_login_attempts
from fleetsight.streaming import monitor
from fleetsight.streaming.inbox import Inbox
from fleetsight.tables import APP_LOGS, SECURITY_LOGS
from tests.builders import time_at, frame, values
from tests.executions import capture_physical_plans, max_sampled_ranges


@pytest.mark.parametrize("count, ranges", [(0, 1), (10, 1), (11, 2), (5000, 500)])
def test_range_partition_count_scales_with_row_count(spark, monkeypatch, count, ranges):
    monkeypatch.setattr(concurrency, "_MOST_ROWS_PER_RANGE", 10)
    assert concurrency.choose_range_partitions(spark.range(count)) == ranges


def test_range_sampling_depends_on_batch_size_not_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(concurrency, "_MOST_ROWS_PER_RANGE", 10, raising=False)
    session = concurrency.clone_session_with_partitions(spark, 500)
    requests = frame(
        session, APP_LOGS, *({"received_at": time_at(n // 2)} for n in range(30))
    )
    plans = capture_physical_plans(
        session, lambda: Inbox(session, str(tmp_path)).deliver(APP_LOGS, requests)
    )
    assert max_sampled_ranges(plans) == 3

    files = sorted((tmp_path / APP_LOGS.name).glob("part-*"))
    timestamps_by_file = [
        values(spark.read.parquet(str(file)), "received_at") for file in files
    ]
    assert sum(timestamps_by_file, []) == [time_at(n // 2) for n in range(30)]
    assert sum(len(set(timestamps)) for timestamps in timestamps_by_file) == 15


def test_affected_minutes_semi_join_does_not_broadcast(spark, store, rows):
    log = store.log(SECURITY_LOGS)
    log.append(
        rows(SECURITY_LOGS, *({"sec_timestamp": time_at(n)} for n in (1, 2, 3, 70))),
        "first",
    )
    plans = capture_physical_plans(
        spark,
        lambda: monitor._recheck_affected_minutes(
            store, filter_login_attempts(log.read())
        ),
    )
    assert values(store.alerts.read(), "alert_id", "alert_type") == [(1, "BRUTE_FORCE")]
    assert any("LeftSemi" in plan for plan in plans)
    assert not any("BroadcastHashJoin LeftSemi" in plan for plan in plans)
