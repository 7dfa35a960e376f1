"""Summaries across all five logs. Each log is aggregated before any join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    to_date,
    try_divide,
)

from fleetsight.functions.signals import (
    has_error_status,
    is_failed_request,
    is_flagged,
    contains_crash_keyword,
    all_not_null,
    reaches_any_threshold,
)
from fleetsight.operators.frames import join_summaries, union_by_name
from fleetsight.tables import (
    APP_LOGS,
    CPU,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SESSION_KEY,
    SESSIONS,
    Table,
)


def server_daily_scorecard(
    logs: Mapping[Table, DataFrame], servers: DataFrame
) -> DataFrame:
    """Count startups, requests, errors, overloads, crashes and flagged events by server and day."""
    always_true = lit(True)
    conditions_by_table = {
        SESSIONS: {"startups": always_true},
        APP_LOGS: {"requests": always_true, "request_errors": is_failed_request()},
        METRICS: {"overloaded_readings": reaches_any_threshold()},
        PRODUCTION_LOGS: {"crash_messages": contains_crash_keyword()},
        SECURITY_LOGS: {"flagged_events": is_flagged()},
    }
    count_columns = [
        name for conditions in conditions_by_table.values() for name in conditions
    ]
    indicators = union_by_name(
        logs[table]
        .filter(all_not_null(table.time))
        .withColumns({"log_date": to_date(table.time), **conditions})
        .select("server_id", "log_date", *conditions)
        for table, conditions in conditions_by_table.items()
    )
    return (
        indicators.groupBy("server_id", "log_date")
        .agg(*(count_if(name).alias(name) for name in count_columns))
        .join(servers, "server_id", "left")
        .select("server_id", "log_date", "location", *count_columns)
    )


def session_activity(logs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return activity metrics and cost per request for each session, including idle sessions."""
    aggs_by_table = {
        SESSIONS: [F.max("cost").alias("cost")],
        APP_LOGS: [
            count("*").alias("requests"),
            count_if(is_failed_request()).alias("request_errors"),
            count_distinct(lower("client_ip")).alias("client_count"),
        ],
        METRICS: [count("*").alias("readings"), F.max(CPU).alias("peak_cpu")],
        SECURITY_LOGS: [count("*").alias("security_events")],
        PRODUCTION_LOGS: [count_if(has_error_status()).alias("production_errors")],
    }
    sessions, *child_summaries = (
        logs[table].groupBy(*SESSION_KEY).agg(*aggs)
        for table, aggs in aggs_by_table.items()
    )
    activity = join_summaries(sessions, SESSION_KEY, *child_summaries)
    count_columns = [
        name
        for name in activity.columns
        if name not in (*SESSION_KEY, "cost", "peak_cpu")
    ]
    return activity.fillna(0, count_columns).withColumn(
        "cost_per_request", try_divide(col("cost").cast("double"), "requests")
    )
