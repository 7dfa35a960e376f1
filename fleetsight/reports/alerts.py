"""Builders for security and brute-force alerts. Rows are not yet assigned IDs or persisted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    format_string,
    lag,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    transform,
)

from fleetsight.functions.clock import (
    MINUTE,
    ceil_time,
    timestamp_literal,
    format_timestamp,
    time_bucket,
)
from fleetsight.functions.signals import (
    FLAGGED_LEVELS,
    normalized_client_ip,
    is_flagged,
    isin_ignore_case,
    all_not_null,
    canonicalize_case,
)
from fleetsight.reports.security import (
    CLIENT_KEY,
    BurstRule,
    attempt_summary_aggs,
    filter_login_attempts,
)

# Alert types and their `details` templates. Stored alerts are matched on this text.
SECURITY_BLOCK = "SECURITY_BLOCK"
SECURITY_BLOCK_DETAILS = "Security level %s on endpoint %s at %s"
BRUTE_FORCE = "BRUTE_FORCE"
BRUTE_FORCE_DETAILS = "Detected %s suspicious attempts between %s and %s"

# Use a zero-width lookahead so that overlapping timestamps are all matched.
_TIMESTAMP_PATTERN = r"(?=(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d))"


def build_security_alerts(
    security_logs: DataFrame, levels: Sequence[str] = FLAGGED_LEVELS
) -> DataFrame:
    """Build one alert per event in `levels`, timestamped on arrival. Supports streaming input."""
    details = format_string(
        SECURITY_BLOCK_DETAILS,
        canonicalize_case(col("security_level"), levels),
        "end_point",
        format_timestamp("sec_timestamp"),
    )
    return security_logs.filter(
        is_flagged(levels) & all_not_null("sec_timestamp", "end_point")
    ).select(
        "server_id",
        "sec_log_id",
        lit(SECURITY_BLOCK).alias("alert_type"),
        normalized_client_ip(),
        col("received_at").alias("detected_at"),
        details.alias("details"),
    )


def brute_force_alerts(
    bursts: DataFrame, existing_alerts: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build one alert per burst, deduplicated against `existing_alerts`.

    A burst is skipped if a brute-force alert for the same server and IP contains its first-attempt
    timestamp in `details`, including in operator-written notes. Timestamps are extracted first so
    that the check is an equi-join rather than a substring search over every alert. The extracted
    keys grow with the alert table, so they are not broadcast.
    """
    timestamps = regexp_extract_all("details", lit(_TIMESTAMP_PATTERN), 1)
    alerted_keys = existing_alerts.filter(
        isin_ignore_case("alert_type", [BRUTE_FORCE])
    ).select("server_id", normalized_client_ip(), explode(timestamps).alias("began"))
    return (
        bursts.withColumn("began", format_timestamp("first_attempt"))
        .join(
            alerted_keys.distinct().hint("merge"), [*CLIENT_KEY, "began"], "left_anti"
        )
        .select(
            "server_id",
            lit(BRUTE_FORCE).alias("alert_type"),
            "client_ip",
            timestamp_literal(now).alias("detected_at"),
            _format_burst_details(),
        )
    )


def replay_detector_schedule(
    security_logs: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    rule: BurstRule = BurstRule(),
) -> DataFrame:
    """Return the alerts that scheduled detector runs would have raised as rows arrived.

    An alert keeps its original count if the burst later grows. A late-arriving attempt that moves
    the burst's start to an earlier second raises another alert. All runs are computed in one pass,
    using cumulative aggregates over the runs that received new attempts for a given minute.
    """
    burst_key = [*CLIENT_KEY, "minute"]
    attempts_per_run = (
        filter_login_attempts(security_logs, rule)
        .withColumn("minute", time_bucket("sec_timestamp", MINUTE))
        .groupBy(
            *burst_key, ceil_time("received_at", interval_seconds).alias("detected_at")
        )
        .agg(*attempt_summary_aggs())
    )
    cumulative_window = Window.partitionBy(*burst_key).orderBy("detected_at")
    cumulative_aggs = {
        "attempt_count": F.sum("attempt_count").over(cumulative_window),
        "first_attempt": F.min("first_attempt").over(cumulative_window),
        "last_attempt": F.max("last_attempt").over(cumulative_window),
    }
    burst_start = time_bucket("first_attempt", 1)
    return (
        attempts_per_run.withColumns(cumulative_aggs)
        .filter(col("attempt_count") >= rule.min_attempts)
        .withColumn(
            "already_alerted",
            burst_start.eqNullSafe(lag(burst_start).over(cumulative_window)),
        )
        .filter(~col("already_alerted"))
        .select(*CLIENT_KEY, "detected_at", _format_burst_details())
    )


def extract_alert_minute() -> Column:
    """Extract the burst's calendar minute from a brute-force alert's `details`, as a string."""
    return substring_index(regexp_extract("details", _TIMESTAMP_PATTERN, 1), ":", 2)


def latest_time_mentioned() -> Column:
    """Return the latest valid timestamp in an alert's `details`, or null if there is none."""
    timestamp_strings = regexp_extract_all("details", lit(_TIMESTAMP_PATTERN), 1)
    return array_max(
        transform(timestamp_strings, lambda ts: ts.try_cast("timestamp_ntz"))
    )


def _format_burst_details() -> Column:
    timestamps = format_timestamp("first_attempt"), format_timestamp("last_attempt")
    return format_string(BRUTE_FORCE_DETAILS, "attempt_count", *timestamps).alias(
        "details"
    )
