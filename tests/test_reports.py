"""Test report edge cases against hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fleetsight.functions.clock import DAY, HOUR
from fleetsight.functions.signals import (
    GOOD_THRESHOLDS,
    MODERATE_THRESHOLDS,
    HealthThresholds,
)
from fleetsight.reports import (
    alerts,
    health,
    production,
    quality,
    scoring,
    security,
    traffic,
    uptime,
)
from fleetsight.tables import (
    APP_LOGS,
    CPU,
    DISK,
    INCIDENTS,
    MEMORY,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SERVERS,
    SESSIONS,
)
from tests.builders import time_at, values


def make_requests_at(*seconds, **overrides):
    return [{"app_timestamp": time_at(second), **overrides} for second in seconds]


def make_events_at(*seconds, **overrides):
    return [{"sec_timestamp": time_at(second), **overrides} for second in seconds]


def make_metric_row(second, cpu=10, memory=1000):
    return {"metric_timestamp": time_at(second), CPU: Decimal(str(cpu)), MEMORY: memory}


def session(start, end, **overrides):
    return {
        "startup": time_at(start),
        "shutdown": None if end is None else time_at(end),
        **overrides,
    }


@pytest.mark.parametrize("measure", HealthThresholds._fields)
def test_health_thresholds_are_exclusive(rows, measure):
    numeric_type, step = (
        (int, 1) if measure in (DISK, MEMORY) else (Decimal, Decimal("0.01"))
    )
    good, moderate = (
        numeric_type(getattr(thresholds, measure))
        for thresholds in (GOOD_THRESHOLDS, MODERATE_THRESHOLDS)
    )
    levels = [good - step, good, moderate - step, moderate, None]
    health_df = health.server_health(
        rows(METRICS, *({measure: level} for level in levels))
    )
    labels = [label for _, label in values(health_df, measure, "server_health_status")]
    assert labels == ["Good", "Moderate", "Moderate", "Bad", "Bad"]


def test_reports_filter_by_server_id(rows):
    server_rows = {}, {"server_id": 2}
    assert values(
        health.server_health(rows(METRICS, *server_rows), 2), "server_id"
    ) == [2]
    assert values(traffic.peak_hours(rows(APP_LOGS, *server_rows), 2), "server_id") == [
        2
    ]


@pytest.mark.parametrize("sigmas, status", [(2, "Peak"), (2.01, "Normal")])
def test_peak_threshold_is_inclusive(rows, sigmas, status):
    requests_df = rows(
        APP_LOGS, *make_requests_at(HOUR, 2 * HOUR, 3 * HOUR, 4 * HOUR, *[0] * 6)
    )
    hourly_df = traffic.peak_hours(requests_df, sigmas=sigmas)
    assert values(hourly_df, "total_requests", "traffic_status") == [
        (1, "Normal")
    ] * 4 + [(6, status)]


def test_hours_with_equal_counts_are_all_peaks(rows):
    requests = make_requests_at(*((hour - 2) * HOUR for hour in (5, 6, 11, 12, 17, 18)))
    hourly_df = traffic.peak_hours(rows(APP_LOGS, *requests))
    assert values(hourly_df, "traffic_status") == ["Peak"] * 6
    periods = [period for _, period in values(hourly_df, "hour_of_day", "time_period")]
    assert periods == [
        "Night",
        "Morning",
        "Morning",
        "Afternoon",
        "Afternoon",
        "Evening",
    ]


def test_crash_keywords_match_substrings_without_stemming(rows):
    matching = [
        "IOError",
        "an exception",
        "crashed",
        "disk FAILURE",
        "x" * 9000 + "\ncrash",
    ]
    logs_df = rows(
        PRODUCTION_LOGS,
        *({"message": text} for text in [*matching, "job failed", None]),
    )
    assert values(production.crash_messages(logs_df), "message") == matching


def test_server_cost_filters_sessions_by_startup_time(rows):
    sessions_df = rows(
        SESSIONS,
        *(
            session(start, 2 * DAY, cost=Decimal(1))
            for start in (-1, 0, DAY - 0.5, DAY)
        ),
        session(0, None, server_id=2),
    )
    costs_df = uptime.server_cost(
        sessions_df, rows(SERVERS, {}, {"server_id": 2}), time_at(0), time_at(DAY)
    )
    assert values(costs_df, "total_cost", "total_sessions", "last_session") == [
        (2, 2, time_at(2 * DAY)),
        (None, 1, None),
    ]


@pytest.mark.parametrize(
    "seconds, sizes",
    [([0, 30, 59], [3]), ([58, 59, 60, 61], []), ([41, 49, 57, 65, 73, 81], [3, 3])],
)
def test_bursts_are_grouped_by_calendar_minute(rows, seconds, sizes):
    bursts_df = security.brute_force_bursts(
        rows(SECURITY_LOGS, *make_events_at(*seconds))
    )
    assert values(bursts_df, "attempt_count") == sizes


def test_sliding_window_detects_burst_across_minute_boundary(rows):
    events_df = rows(
        SECURITY_LOGS,
        *make_events_at(58, 59, 60, 61),
        *make_events_at(0, 30, 60, server_id=2),
    )
    bursts_df = security.sliding_brute_force(events_df)
    assert values(
        bursts_df, "peak_attempts", "first_reached", "missed_by_calendar"
    ) == [(4, time_at(60), True)]


@pytest.mark.parametrize(
    "visits, found",
    [([(1, 0), (2, 3599)], 1), ([(1, 3599), (2, 3600)], 0), ([(1, 0), (1, 1)], 0)],
)
def test_multi_server_ips_requires_distinct_servers_in_same_calendar_hour(
    rows, visits, found
):
    requests = [
        {"server_id": server_id, "app_timestamp": time_at(second)}
        for server_id, second in visits
    ]
    assert traffic.multi_server_ips(rows(APP_LOGS, *requests)).count() == found


def test_avg_uptime_excludes_open_sessions(rows):
    sessions_df = rows(
        SESSIONS, session(0, HOUR), session(0, 2 * HOUR), session(0, None)
    )
    assert values(uptime.avg_uptime(sessions_df), "avg_uptime_hours") == [1.5]


def test_correlation_window_bounds_are_inclusive(rows):
    events = make_events_at(-1, 0, 600, 601, security_level="high") + make_events_at(10)
    correlated_df = security.correlate_security(
        rows(APP_LOGS, {}), rows(SECURITY_LOGS, *events)
    )
    assert values(correlated_df, "sec_timestamp") == [time_at(0), time_at(600)]


def test_session_averages_round_half_up(rows):
    averages_df = health.session_resources(
        rows(METRICS, make_metric_row(0, cpu=1), make_metric_row(1, cpu=1.01))
    )
    assert values(averages_df, "avg_cpu") == [Decimal("1.01")]


def test_detects_spikes_between_non_consecutive_readings(rows):
    readings_df = rows(
        METRICS,
        make_metric_row(0, cpu=10),
        make_metric_row(120, cpu=20),
        make_metric_row(240, cpu=30),
    )
    spikes_df = health.resource_spikes(readings_df)
    assert values(spikes_df, "previous_reading_time", "reading_time") == [
        (time_at(0), time_at(240))
    ]


@pytest.mark.parametrize(
    "later, is_spike",
    [
        (make_metric_row(0, cpu=90), False),
        (make_metric_row(300, cpu=90), True),
        (make_metric_row(301, cpu=90), False),
        (make_metric_row(1, cpu=25, memory=1500), False),
        (make_metric_row(1, cpu=25.01), True),
        (make_metric_row(1, memory=1501), True),
    ],
)
def test_spike_thresholds(rows, later, is_spike):
    readings_df = rows(METRICS, make_metric_row(0), later)
    assert health.resource_spikes(readings_df).count() == is_spike
    assert health.find_spike_times(readings_df).count() == is_spike


def test_duplicate_readings_multiply_spike_count(rows):
    readings_df = rows(
        METRICS, *[make_metric_row(0)] * 3, *[make_metric_row(1, cpu=50)] * 4
    )
    assert health.resource_spikes(readings_df).count() == 12


def test_frequent_restarts_requires_more_than_two_startups(rows):
    sessions_df = rows(SESSIONS, *[session(0, None)] * 2, *[session(DAY, None)] * 3)
    assert values(uptime.frequent_restarts(sessions_df), "restart_date") == [
        time_at(DAY).date()
    ]


def test_endpoints_are_grouped_case_insensitively(rows):
    hits_df = traffic.endpoint_hits(
        rows(APP_LOGS, {"end_point": "/home"}, {"end_point": "/Home"})
    )
    assert values(hits_df, "end_point", "hit_count") == [("/Home", 2)]


def test_availability_does_not_double_count_overlapping_sessions(rows):
    sessions_df = rows(
        SESSIONS, session(-5, 30), session(10, 20), session(30, 40), session(50, 70)
    )
    report_df = uptime.server_availability(
        sessions_df, rows(SERVERS, {}), time_at(0), time_at(100)
    )
    assert tuple(report_df.first()) == (1, 60.0, 0.6, 2, 30.0)


def test_error_signatures_mask_numbers_and_ids(rows):
    errors = [
        {"message": text, "status_code": 500, "developer_id": developer_id}
        for text, developer_id in [
            ("Lease 0x1f LOST", 9),
            (" lease\t77  lost\ntrace", 4),
        ]
    ]
    signatures_df = production.error_signatures(rows(PRODUCTION_LOGS, *errors))
    assert values(signatures_df, "signature", "top_developer_id") == [
        ("lease # lost", 4)
    ]


def test_replay_alerts_again_only_when_burst_start_moves_earlier(rows):
    events = [
        *make_events_at(10, 11, 12, received_at=time_at(300)),
        *make_events_at(20, received_at=time_at(301)),
        *make_events_at(5, received_at=time_at(601)),
    ]
    alerts_df = alerts.replay_detector_schedule(rows(SECURITY_LOGS, *events))
    counts = [
        (detected_at, details.split()[1])
        for detected_at, details in values(alerts_df, "detected_at", "details")
    ]
    assert counts == [(time_at(300), "3"), (time_at(900), "5")]


def test_recall_and_precision(rows):
    def make_crash_labels(*seconds):
        incidents = (
            {"kind": "crash", "incident_at": time_at(second)} for second in seconds
        )
        return scoring.build_incident_labels(rows(INCIDENTS, *incidents))

    scores_df = scoring.score_detections(
        make_crash_labels(-300, 300, 301), make_crash_labels(0, DAY), kinds=["crash"]
    )
    assert values(scores_df, "recall", "precision") == [(1 / 2, 2 / 3)]


def test_finds_id_gaps_within_and_across_bitset_boundaries(rows):
    missing_ids = {-129, -65, -64, 63, 128, 192, 255, 300, 301}
    ids = [
        -(2**63),
        *(n for n in range(-200, 400) if n not in missing_ids),
        2**63 - 2,
        2**63 - 1,
    ]
    gaps_df = quality.missing_id_ranges(
        {METRICS: rows(METRICS, *({"metric_id": n} for n in ids))}
    )
    inner_gaps = [
        (-129, -129),
        (-65, -64),
        (63, 63),
        (128, 128),
        (192, 192),
        (255, 255),
        (300, 301),
    ]
    expected_gaps = [(1 - 2**63, -201), *inner_gaps, (400, 2**63 - 3)]
    assert values(gaps_df, "first_missing", "last_missing", "missing_count") == [
        (first, last, last - first + 1) for first, last in expected_gaps
    ]
