"""Reports on production logs: errors, crashes and crash context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from fleetsight.functions.clock import MINUTE, interval_literal
from fleetsight.functions.signals import (
    CRASH_KEYWORDS,
    has_error_status,
    is_failed_request,
    contains_crash_keyword,
    all_not_null,
)
from fleetsight.operators.frames import join_summaries, sort_result
from fleetsight.operators.temporal import (
    count_events_in_ranges,
    asof_join_forward,
    asof_join_backward,
)
from fleetsight.sources.workspace import stage
from fleetsight.tables import CPU, MEMORY, SESSION_KEY

# Matches an alphanumeric token that contains a digit. The lookbehind anchors the match at the
# token start and possessive quantifiers prevent backtracking, so matching takes linear time.
_WORD_WITH_DIGIT_PATTERN = r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+"


def crash_messages(
    production_logs: DataFrame, keywords: Sequence[str] = CRASH_KEYWORDS
) -> DataFrame:
    """Return messages containing any of `keywords`, regardless of status code, newest first."""
    crashes = production_logs.filter(contains_crash_keyword(keywords))
    return sort_result(
        crashes.select("server_id", "prod_timestamp", "message"), desc("prod_timestamp")
    )


def production_errors(
    production_logs: DataFrame, min_status: int = 400, max_status: int = 599
) -> DataFrame:
    """Return messages with a status code between `min_status` and `max_status`, newest first."""
    errors = production_logs.filter(has_error_status(min_status, max_status)).select(
        "server_id",
        "prod_timestamp",
        "status_code",
        "message",
        "developer_id",
        "process_id",
    )
    return sort_result(errors, desc("prod_timestamp"))


def error_signature(message: Column) -> Column:
    """Normalize a message's first line: lowercase, mask numbers and IDs, collapse whitespace."""
    first_line = lower(substring_index(message, "\n", 1))
    masked = regexp_replace(first_line, _WORD_WITH_DIGIT_PATTERN, "#")
    return trim(regexp_replace(masked, "[ \t]+", " "))


def error_signatures(production_logs: DataFrame) -> DataFrame:
    """Aggregate errors by signature, with the affected server count and most frequent developer."""
    errors = production_logs.filter(
        has_error_status() & all_not_null("message")
    ).withColumn("signature", error_signature(col("message")))
    # Grouping sets count each signature by server and by developer in a single pass.
    signature_counts = errors.groupingSets(
        [["signature", "server_id"], ["signature", "developer_id"]],
        "signature",
        "server_id",
        "developer_id",
    ).agg(
        count("*").alias("rows"),
        F.min("prod_timestamp").alias("first_seen"),
        F.max("prod_timestamp").alias("last_seen"),
    )
    developer_sort_key = when(
        all_not_null("developer_id"), struct(-col("rows"), "developer_id")
    )
    return signature_counts.groupBy("signature").agg(
        F.sum(when(all_not_null("server_id"), col("rows"))).alias("occurrences"),
        count("server_id").alias("server_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(developer_sort_key)["developer_id"].alias("top_developer_id"),
    )


def crash_context(
    production_logs: DataFrame,
    metrics: DataFrame,
    app_logs: DataFrame,
    sessions: DataFrame,
    lookback_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Enrich each crash with its session's last metric reading, recent traffic and next startup.

    A crash is a distinct timestamp at which a session logged a 5xx message with a crash keyword.
    """
    crashes = stage(
        production_logs.filter(has_error_status(500, 599) & contains_crash_keyword())
        .filter(all_not_null("log_id", "prod_timestamp"))
        .select(*SESSION_KEY, col("prod_timestamp").alias("crash_time"))
        .distinct()
    )
    readings = (
        metrics.filter(all_not_null("metric_timestamp"))
        .groupBy(*SESSION_KEY, col("metric_timestamp").alias("reading_time"))
        .agg(F.max(CPU).alias("cpu_pct"), F.max(MEMORY).alias("memory_mb"))
    )
    recent_traffic = count_events_in_ranges(
        crashes,
        app_logs.filter(all_not_null("app_timestamp")),
        ["server_id"],
        col("crash_time") - interval_literal(lookback_seconds),
        col("crash_time"),
        "app_timestamp",
        {"recent_requests": lit(True), "recent_errors": is_failed_request()},
    )
    startups = (
        sessions.filter(all_not_null("startup"))
        .select("server_id", col("startup").alias("next_startup"))
        .distinct()
    )
    return join_summaries(
        asof_join_backward(
            crashes, readings, SESSION_KEY, "crash_time", "reading_time"
        ),
        crashes.columns,
        recent_traffic,
        asof_join_forward(
            crashes, startups, ["server_id"], "crash_time", "next_startup"
        ),
    )
