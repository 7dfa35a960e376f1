"""Tests that alerting limits how much data it samples or broadcasts. All rows are synthetic."""

from __future__ import annotations

import uuid

from fleetsight import concurrency
from fleetsight.jobs import alerting
from fleetsight.sources import workspace
from fleetsight.sources.files import SharedPath
from fleetsight.sources.store import LogStore
from fleetsight.tables import SECURITY_LOGS
from tests.builders import time_at, frame, values
from tests.executions import capture_physical_plans, max_sampled_ranges


def test_range_sampling_scales_with_alert_count_not_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    scratch_dir = SharedPath(spark, str(tmp_path / "scratch"))
    monkeypatch.setattr(
        workspace, "_new_folder", lambda _: scratch_dir / uuid.uuid4().hex
    )
    monkeypatch.setattr(concurrency, "_MOST_ROWS_PER_RANGE", 10, raising=False)
    cloned_spark = concurrency.clone_session_with_partitions(spark, 500)
    store = LogStore(cloned_spark, str(tmp_path / "store"))
    events_df = frame(
        cloned_spark, SECURITY_LOGS, *({"received_at": time_at(-n)} for n in range(30))
    )

    plans = capture_physical_plans(
        cloned_spark, lambda: alerting.raise_security_alerts(store, events_df, "first")
    )
    assert max_sampled_ranges(plans) == 3
    id_pairs = values(store.alerts.read(), "alert_id", "sec_log_id")
    assert id_pairs == [(alert_id, 31 - alert_id) for alert_id in range(1, 31)]
    assert scratch_dir.names("*") == []


def test_existing_alerts_are_not_broadcast(spark, store, rows):
    events_df = rows(SECURITY_LOGS, {}, {}, {})
    alerting.detect_brute_force(store, events_df)
    plans = capture_physical_plans(
        spark, lambda: alerting.detect_brute_force(store, events_df)
    )
    assert values(store.alerts.read(), "alert_id") == [1]
    assert any("LeftAnti" in plan for plan in plans)
    assert not any("BroadcastHashJoin LeftAnti" in plan for plan in plans)
