"""Tests for schema conformance, row validation and rejection reasons."""

from __future__ import annotations

from decimal import Decimal

from fleetsight.operators import validation
from fleetsight.operators.frames import create_literal_df
from fleetsight.sources.shards import union_shards
from fleetsight.tables import (
    ALERTS,
    APP_LOGS,
    CPU,
    EVENT_TYPES,
    METRICS,
    NEW_SERVERS,
    SECURITY_LOGS,
    SERVERS,
    SESSIONS,
)
from tests.builders import time_at, values


def collect_rejection_reasons(validated_df, order_by):
    return [
        reason
        for _, reason in values(validated_df, order_by, validation.REASONS_COLUMN)
    ]


def test_conform_to_schema_normalizes_values(rows):
    events_df = rows(
        SECURITY_LOGS,
        {
            "sec_timestamp": time_at(59.499),
            "security_level": "blocked",
            "client_ip": " FD00::1",
        },
        {
            "sec_timestamp": time_at(59.5),
            "security_level": "Critical",
            "client_ip": None,
        },
    )
    conformed_df = validation.conform_to_schema(events_df, SECURITY_LOGS)
    assert values(conformed_df, "sec_timestamp", "security_level", "client_ip") == [
        (time_at(59), "Blocked", " fd00::1"),
        (time_at(60), "Critical", None),
    ]


def test_strings_are_cast_or_flagged_as_unreadable(spark):
    raw_rows = [
        ("1", "1", "2025-03-09 02:00:00", "1.5"),
        ("1", "2", "2025-03-09 02:00:00", "free"),
    ]
    sessions_df = create_literal_df(
        spark, raw_rows, "Server_ID", "Log_ID", "Startup", "Cost"
    )
    conformed_df = validation.conform_to_schema(sessions_df, SESSIONS, now=time_at(9))
    assert values(
        conformed_df, "startup", "shutdown", "cost", "received_at", "reasons"
    ) == [
        (time_at(0), None, Decimal("1.50"), time_at(9), None),
        (time_at(0), None, None, time_at(9), "cost:unreadable"),
    ]


def test_explicit_null_is_not_defaulted(rows):
    alerts_df = rows(ALERTS, {"detected_at": None})
    assert values(
        validation.conform_to_schema(alerts_df, ALERTS, time_at(9)), "detected_at"
    ) == [None]
    no_timestamp_df = alerts_df.drop("detected_at")
    assert values(
        validation.conform_to_schema(no_timestamp_df, ALERTS, time_at(9)), "detected_at"
    ) == [time_at(9)]


def test_range_bounds_are_inclusive(rows):
    cpu_values = [Decimal(0), Decimal(100), Decimal("100.01"), None]
    metrics_df = rows(METRICS, *({CPU: cpu_value} for cpu_value in cpu_values))
    validated_df = validation.judge_log(metrics_df, METRICS, rows(SERVERS, {}))
    assert collect_rejection_reasons(validated_df, "metric_id") == [
        None,
        None,
        f"{CPU}:out_of_range",
        f"{CPU}:missing",
    ]


def test_all_rejection_reasons_are_reported(rows):
    requests_df = rows(
        APP_LOGS,
        {"http_method": "A" * 10, "status_code": 599},
        {"http_method": "A" * 11, "status_code": 600, "server_id": 9},
    )
    validated_df = validation.judge_log(requests_df, APP_LOGS, rows(SERVERS, {}))
    assert collect_rejection_reasons(validated_df, "app_log_id") == [
        None,
        "status_code:out_of_range,http_method:too_long,server_id:unregistered",
    ]


def test_deduplication_keeps_earliest_valid_row_per_key(rows):
    sessions_df = rows(
        SESSIONS,
        {"log_id": 1, "received_at": time_at(1), "cost": Decimal(-1)},
        {"log_id": 1, "received_at": time_at(2)},
        {"log_id": 1, "received_at": time_at(3)},
        {"log_id": 1, "received_at": time_at(4), "server_id": 2},
        {"log_id": 7, "received_at": time_at(5)},
    )
    existing_df = rows(SESSIONS, {"log_id": 7, "received_at": time_at(99)})
    validated_df = validation.judge_log(
        sessions_df, SESSIONS, rows(SERVERS, {}, {"server_id": 2}), existing_df
    )
    duplicate = "log_id:repeated"
    assert collect_rejection_reasons(validated_df, "received_at") == [
        "cost:out_of_range",
        None,
        duplicate,
        None,
        duplicate,
    ]


def test_existing_key_rejects_entire_delivery(rows):
    requests_df = rows(APP_LOGS, {}, {}, {"received_at": time_at(1)})
    existing_df = rows(APP_LOGS, {"received_at": time_at(99)})
    validated_df = validation.validate_deliveries(
        requests_df, APP_LOGS, rows(SERVERS, {}), existing_df
    )
    assert collect_rejection_reasons(validated_df, "app_log_id") == [
        "app_log_id:repeated",
        "delivery:refused",
        None,
    ]


def test_rejected_registration_still_blocks_later_duplicates(rows):
    registrations = [
        (5, "fd00::5"),
        (6, "FD00::5"),
        (6, "fd00::6"),
        (1, "fd00::7"),
        (7, "fd00::7"),
    ]
    new_servers_df = rows(
        NEW_SERVERS,
        *(
            {
                "server_id": server_id,
                "ip_address": address,
                "received_at": time_at(index),
            }
            for index, (server_id, address) in enumerate(registrations)
        ),
    )
    validated_df = validation.validate_new_entries(
        new_servers_df, NEW_SERVERS, rows(SERVERS, {})
    )
    expected = [
        None,
        "ip_address:repeated",
        "server_id:repeated",
        "server_id:taken",
        None,
    ]
    assert collect_rejection_reasons(validated_df, "received_at") == expected


def test_event_names_are_unique(rows):
    new_event_types_df = rows(
        EVENT_TYPES,
        {"event_type_id": 2, "event_name": "view"},
        {"event_type_id": 3, "event_name": "CLICK"},
    )
    validated_df = validation.validate_new_entries(
        new_event_types_df, EVENT_TYPES, rows(EVENT_TYPES, {})
    )
    assert collect_rejection_reasons(validated_df, "event_type_id") == [
        "event_name:taken",
        None,
    ]


def test_union_of_typed_shards_preserves_duplicates(rows):
    shard_df = rows(APP_LOGS, {"app_log_id": 1}, {"app_log_id": 1}).drop("server_id")
    assert values(union_shards({4: shard_df, 5: shard_df.limit(1)}), "server_id") == [
        4,
        4,
        5,
    ]
