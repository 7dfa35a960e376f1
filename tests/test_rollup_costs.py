"""Test that incremental updates to the hourly rollup avoid broadcasts. All rows are synthetic."""

from __future__ import annotations

from fleetsight.functions.clock import HOUR
from fleetsight.jobs.rollups import add_to_hourly_rollup
from fleetsight.tables import APP_LOGS
from tests.builders import time_at, values
from tests.executions import capture_physical_plans


def test_rollup_update_does_not_broadcast_new_hour_buckets(spark, store, rows):
    add_to_hourly_rollup(store, rows(APP_LOGS, {}, {"server_id": 2}))
    new_requests_df = rows(APP_LOGS, {}, {"app_timestamp": time_at(HOUR)})
    plans = capture_physical_plans(
        spark, lambda: add_to_hourly_rollup(store, new_requests_df)
    )

    counts = values(
        store.hourly_rollup.read(), "server_id", "hour_bucket", "request_count"
    )
    assert counts == [(1, time_at(0), 2), (1, time_at(HOUR), 1), (2, time_at(0), 1)]
    assert plans and not any("Broadcast" in plan for plan in plans)
