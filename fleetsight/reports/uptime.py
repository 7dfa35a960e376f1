"""Reports on uptime sessions: cost, duration, restarts and availability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    to_date,
    zeroifnull,
)

from fleetsight.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
    seconds_between,
    time_bucket,
    time_bucket_start,
    whole_seconds_between,
)
from fleetsight.functions.signals import all_not_null
from fleetsight.operators.ordered import (
    SLICE_COLUMN,
    add_prefix_aggregates,
    greatest,
    get_max_row_per_key,
)
from fleetsight.tables import SESSION_KEY


def get_latest_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's latest record, breaking ties by greatest shutdown, startup and cost."""
    return get_max_row_per_key(
        sessions, SESSION_KEY, ["received_at", "shutdown", "startup", "cost"]
    )


def server_cost(
    sessions: DataFrame, servers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Sum the cost of sessions started in [`start`, `end`) per registered server, highest first.

    A session's full cost is attributed to the period in which it started.
    """
    totals = (
        sessions.filter(
            (col("startup") >= timestamp_literal(start))
            & (col("startup") < timestamp_literal(end))
        )
        .groupBy("server_id")
        .agg(
            F.sum("cost").alias("total_cost"),
            count("*").alias("total_sessions"),
            F.min("startup").alias("first_session"),
            F.max("shutdown").alias("last_session"),
        )
    )
    registered_servers = servers.select("server_id", "ip_address", "location")
    return registered_servers.join(totals, "server_id").orderBy(
        desc("total_cost"), "server_id"
    )


def avg_uptime(sessions: DataFrame) -> DataFrame:
    """Return the mean duration of each server's closed sessions, in hours."""
    return (
        sessions.filter(all_not_null("startup", "shutdown"))
        .groupBy("server_id")
        .agg(
            (avg(whole_seconds_between("startup", "shutdown")) / HOUR).alias(
                "avg_uptime_hours"
            )
        )
    )


def frequent_restarts(sessions: DataFrame, threshold: int = 2) -> DataFrame:
    """Return server-days with more than `threshold` startups, highest count first."""
    return (
        sessions.filter(all_not_null("startup"))
        .groupBy("server_id", to_date("startup").alias("restart_date"))
        .agg(count("*").alias("restart_count"))
        .filter(col("restart_count") > threshold)
        .orderBy(desc("restart_count"), "server_id", "restart_date")
    )


def server_availability(
    sessions: DataFrame, servers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute uptime and outages in [`start`, `end`) for each registered server.

    Overlapping time is counted once. Open sessions and sessions with zero or negative duration
    are ignored.
    """
    period_micros = (end - start) // timedelta(microseconds=1)
    uptime_intervals = (
        sessions.filter(
            (col("startup") < timestamp_literal(end))
            & (col("shutdown") > timestamp_literal(start))
        )
        .filter(col("startup") < col("shutdown"))
        .select(
            "server_id",
            F.greatest(
                micros_between(timestamp_literal(start), "startup"), lit(0)
            ).alias("from"),
            micros_between(timestamp_literal(start), "shutdown").alias("until"),
        )
    )
    # Add a zero-length sentinel interval at the period end so a trailing outage counts as a gap.
    intervals = (
        uptime_intervals.union(
            servers.select("server_id", lit(period_micros), lit(period_micros))
        )
        .groupBy("server_id", "from")
        .agg(F.max("until").alias("until"))
        .withColumn(SLICE_COLUMN, floor(col("from") / (HOUR * MICROS_PER_SECOND)))
    )
    gap_micros = F.greatest(col("from") - zeroifnull("covered_until"), lit(0))
    up_micros = period_micros - F.sum(gap_micros)
    return (
        add_prefix_aggregates(
            intervals, ["server_id"], ["from"], {"covered_until": greatest("until")}
        )
        .groupBy("server_id")
        .agg(
            (up_micros / MICROS_PER_SECOND).alias("up_seconds"),
            (up_micros / period_micros).alias("availability"),
            count_if(gap_micros > 0).alias("down_periods"),
            (F.max(gap_micros) / MICROS_PER_SECOND).alias("longest_down_seconds"),
        )
        .join(servers, "server_id", "left_semi")
    )


def daily_cost_by_location(sessions: DataFrame, servers: DataFrame) -> DataFrame:
    """Prorate session costs across the days they ran, then sum by location and date."""
    billable_sessions = get_latest_sessions(
        sessions.filter((col("startup") < col("shutdown")) & (col("cost") >= 0))
    )
    days = sequence(time_bucket("startup", DAY), time_bucket("shutdown", DAY))
    overlap_seconds = seconds_between(
        F.greatest("startup", time_bucket_start("day", DAY)),
        least("shutdown", time_bucket_start(col("day") + 1, DAY)),
    )
    cost_fraction = col("seconds") / seconds_between("startup", "shutdown")
    return (
        billable_sessions.join(servers.select("server_id", "location"), "server_id")
        .withColumn("day", explode(days))
        .withColumn("seconds", overlap_seconds)
        .filter(col("seconds") > 0)
        .groupBy("location", to_date(time_bucket_start("day", DAY)).alias("cost_date"))
        .agg(
            count("*").alias("session_count"),
            (F.sum("seconds") / HOUR).alias("server_hours"),
            F.sum(col("cost") * cost_fraction).alias("total_cost"),
        )
    )
