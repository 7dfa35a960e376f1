"""Test spike detection in sessions with sparse and dense readings. All rows are synthetic."""

from __future__ import annotations

import random

import pytest

from fleetsight.reports import health
from fleetsight.tables import MEMORY, METRICS
from tests.builders import time_at, values


@pytest.mark.parametrize("within", [7, 300])
def test_finds_all_spikes_and_prefilters_only_dense_sessions(rows, monkeypatch, within):
    sparse_seconds = [
        n * within / 2 + offset for n in range(40) for offset in (0, 0.25)
    ]
    seconds_by_log_id = {
        1: sparse_seconds,
        2: [*sparse_seconds, *(n / 256 for n in range(256))],
    }
    rng = random.Random(1)
    readings = [
        (log_id, time_at(s), rng.randrange(700))
        for log_id in seconds_by_log_id
        for s in seconds_by_log_id[log_id]
    ]
    readings += readings[::5]
    prefiltered_log_ids = set()
    original_trailing_minima = health.trailing_minima

    def spy_trailing_minima(candidates_df, *args):
        prefiltered_log_ids.update(values(candidates_df, "log_id"))
        return original_trailing_minima(candidates_df, *args)

    monkeypatch.setattr(health, "trailing_minima", spy_trailing_minima)
    metrics_df = rows(
        METRICS, *(dict(zip(["log_id", METRICS.time, MEMORY], r)) for r in readings)
    )
    spikes_df = health.resource_spikes(
        metrics_df, health.SpikeRule(within_seconds=within)
    )

    expected = sorted(
        (log_id, time, prev_time, memory - prev_memory)
        for log_id, time, memory in readings
        for prev_log_id, prev_time, prev_memory in readings
        if log_id == prev_log_id and 0 < (time - prev_time).total_seconds() <= within
        if memory - prev_memory > 500
    )
    assert {log_id for log_id, *_ in expected} == {1, 2}
    assert (
        values(spikes_df, "log_id", "reading_time", "previous_reading_time", "mem_jump")
        == expected
    )
    assert prefiltered_log_ids == {2}
