"""Predicates and thresholds for detecting errors, overloads, crashes and brute-force attempts.

String comparisons are case-insensitive and do not trim whitespace. Nulls never match a predicate.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, elt, lit, lower, when


class HealthThresholds(NamedTuple):
    """Exclusive upper bounds for a reading. Field names match the metric columns."""

    disk_space_usage_mb: int
    memory_space_usage_mb: int
    cpu_utilization_pct: int
    temperature_c: int


# Health labels from best to worst, and the thresholds for the first two.
HEALTH_LABELS = ("Good", "Moderate", "Bad")
GOOD_THRESHOLDS = HealthThresholds(700_000, 1_200_000, 60, 80)
MODERATE_THRESHOLDS = HealthThresholds(900_000, 1_700_000, 85, 85)

# Security levels that raise an alert, and the endpoints where they count as brute-force attempts.
FLAGGED_LEVELS = ("Suspicious", "Blocked")
LOGIN_ENDPOINTS = ("/login", "/admin")

# Keywords that classify a process message as a crash, matched as substrings.
CRASH_KEYWORDS = ("failure", "crash", "error", "exception")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(col(name).isNotNull() for name in columns)


def isin_ignore_case(column: str, values: Sequence[str]) -> Column:
    """Check whether `column` equals one of `values`, ignoring case."""
    return lower(column).isin([value.lower() for value in values])


def normalized_client_ip() -> Column:
    """Return `client_ip` lowercased for comparison."""
    return lower("client_ip").alias("client_ip")


def is_failed_request() -> Column:
    """Check whether the status code is 400 or higher, including invalid codes above 599."""
    return col("status_code") >= 400


def has_error_status(min_status: int = 400, max_status: int = 599) -> Column:
    """Check whether a process message's status code is in the inclusive error range."""
    return col("status_code").between(min_status, max_status)


def is_flagged(levels: Sequence[str] = FLAGGED_LEVELS) -> Column:
    """Check whether a security event's level should raise an alert."""
    return isin_ignore_case("security_level", levels)


def is_login_endpoint(endpoints: Sequence[str] = LOGIN_ENDPOINTS) -> Column:
    """Check whether the endpoint is a login endpoint."""
    return isin_ignore_case("end_point", endpoints)


def contains_crash_keyword(keywords: Sequence[str] = CRASH_KEYWORDS) -> Column:
    """Check whether the message contains any of `keywords`."""
    message = lower("message")
    return any_of(message.contains(keyword.lower()) for keyword in keywords)


def reaches_any_threshold(thresholds: HealthThresholds = MODERATE_THRESHOLDS) -> Column:
    """Check whether any metric reaches its threshold; null if none does and one is null."""
    return any_of(
        col(metric) >= threshold for metric, threshold in thresholds._asdict().items()
    )


def health_grade(
    good: HealthThresholds = GOOD_THRESHOLDS,
    moderate: HealthThresholds = MODERATE_THRESHOLDS,
) -> Column:
    """Return a reading's index in `HEALTH_LABELS`. Any null metric gives the worst grade."""
    return (
        when(~reaches_any_threshold(good), 0)
        .when(~reaches_any_threshold(moderate), 1)
        .otherwise(2)
    )


def health_label(grade: Column) -> Column:
    """Map a `health_grade` result to its label."""
    return elt(grade + 1, *map(lit, HEALTH_LABELS))


def canonicalize_case(column: Column, canonical_values: Sequence[str]) -> Column:
    """Return the case-insensitive match in `canonical_values`, or the original value if none."""
    lowered = lower(column)
    return coalesce(
        *(when(lowered == value.lower(), value) for value in canonical_values), column
    )


def matches_server(server_id: int | None) -> Column:
    """Match one server's rows, or all rows for `None`. Enables partition pruning on stored logs."""
    return lit(True) if server_id is None else col("server_id") == server_id
