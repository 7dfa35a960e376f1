"""Reports on security events: brute-force attacks, attacker profiles and suspected compromises."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    struct,
    when,
)

from fleetsight.functions.clock import (
    HOUR,
    MINUTE,
    interval_literal,
    time_bucket,
    time_bucket_start,
)
from fleetsight.functions.signals import (
    FLAGGED_LEVELS,
    LOGIN_ENDPOINTS,
    normalized_client_ip,
    is_flagged,
    isin_ignore_case,
    is_login_endpoint,
    all_not_null,
)
from fleetsight.operators.copies import COPIES, collapse_duplicates, repeat_rows
from fleetsight.operators.graph import connected_components
from fleetsight.operators.temporal import (
    interval_join,
    filter_join_candidates,
    add_rolling_sum,
)
from fleetsight.reports.traffic import request_count_aggs
from fleetsight.sources.workspace import stage

CLIENT_KEY = ("server_id", "client_ip")


class BurstRule(NamedTuple):
    """Burst criteria: at least `min_attempts` events matching both `levels` and `endpoints`."""

    levels: tuple[str, ...] = FLAGGED_LEVELS
    endpoints: tuple[str, ...] = LOGIN_ENDPOINTS
    min_attempts: int = 3


def filter_login_attempts(
    security_logs: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return the login attempts that match `rule`, with `client_ip` lowercased."""
    return security_logs.filter(
        all_not_null("client_ip", "sec_timestamp")
        & is_flagged(rule.levels)
        & is_login_endpoint(rule.endpoints)
    ).withColumn("client_ip", normalized_client_ip())


def attempt_summary_aggs() -> list[Column]:
    """Return aggregate expressions for the attempt count and the first and last attempt times."""
    return [
        count("*").alias("attempt_count"),
        F.min("sec_timestamp").alias("first_attempt"),
        F.max("sec_timestamp").alias("last_attempt"),
    ]


def find_bursts(security_logs: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return one row per server, IP and calendar minute that reaches `min_attempts`, unsorted."""
    return (
        filter_login_attempts(security_logs, rule)
        .groupBy(
            *CLIENT_KEY, time_bucket("sec_timestamp", MINUTE).alias("minute_start")
        )
        .agg(*attempt_summary_aggs())
        .filter(col("attempt_count") >= rule.min_attempts)
        .withColumn("minute_start", time_bucket_start("minute_start", MINUTE))
    )


def brute_force_bursts(
    security_logs: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return brute-force bursts per calendar minute, sorted by attempt count descending."""
    bursts = find_bursts(security_logs, rule).drop("minute_start")
    return bursts.orderBy(desc("attempt_count"), "first_attempt", *CLIENT_KEY)


def sliding_brute_force(
    security_logs: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return IPs that reach `min_attempts` on a server within a 60-second sliding window.

    `missed_by_calendar` flags those that `brute_force_bursts` misses because all of their bursts
    cross a minute boundary.
    """
    attempt_counts = (
        filter_login_attempts(security_logs, rule)
        .groupBy(*CLIENT_KEY, "sec_timestamp")
        .count()
    )
    reached_at = when(col("recent") >= rule.min_attempts, col("sec_timestamp"))
    return (
        add_rolling_sum(
            attempt_counts, CLIENT_KEY, "sec_timestamp", MINUTE, "count", "recent"
        )
        .groupBy(*CLIENT_KEY, time_bucket("sec_timestamp", MINUTE))
        .agg(
            F.max("recent").alias("recent"),
            F.min(reached_at).alias("reached_at"),
            F.sum("count").alias("in_minute"),
        )
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max("recent").alias("peak_attempts"),
            F.min("reached_at").alias("first_reached"),
            (F.max("in_minute") < rule.min_attempts).alias("missed_by_calendar"),
        )
        .filter(all_not_null("first_reached"))
    )


def select_client_rows(df: DataFrame, time_col: str, *extra_cols: str) -> DataFrame:
    """Select server, lowercased IP, `time_col` and `extra_cols` where IP and time are not null."""
    valid_df = df.filter(all_not_null("client_ip", time_col))
    return valid_df.select("server_id", normalized_client_ip(), time_col, *extra_cols)


def join_requests_to_events(
    requests: DataFrame,
    events: DataFrame,
    within_seconds: int,
    time_cols: tuple[str, str] = ("app_timestamp", "sec_timestamp"),
    stream_salts: int = 1,
) -> DataFrame:
    """Join each request to events from the same server and IP up to `within_seconds` later.

    Both inputs are `select_client_rows` results with a `COPIES` count. Each output pair carries
    the product of the two counts. For streams, `time_cols` names the watermarked columns.
    """
    events = events.withColumnRenamed(COPIES, "event_copies")
    pairs = interval_join(
        requests, events, CLIENT_KEY, *time_cols, within_seconds, stream_salts
    )
    return pairs.withColumn(COPIES, col(COPIES) * col("event_copies")).drop(
        "event_copies"
    )


def correlate_security(
    app_logs: DataFrame,
    security_logs: DataFrame,
    level: str = "High",
    within_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Return requests shortly before security events at `level`, sorted by server, IP and time."""
    events_at_level = security_logs.filter(isin_ignore_case("security_level", [level]))
    events = select_client_rows(events_at_level, "sec_timestamp", "event_type_id")
    requests = select_client_rows(app_logs, "app_timestamp", "end_point")
    # Few requests precede an event, so pre-filter them before the shuffle that counts duplicates.
    requests = filter_join_candidates(
        requests, events, CLIENT_KEY, "app_timestamp", "sec_timestamp", within_seconds
    )
    pairs = join_requests_to_events(
        collapse_duplicates(requests), collapse_duplicates(events), within_seconds
    )
    sorted_pairs = repeat_rows(pairs, col(COPIES), [*CLIENT_KEY, "app_timestamp"])
    output_cols = [
        "end_point",
        "app_timestamp",
        "sec_timestamp",
        "security_level",
        "event_type_id",
    ]
    return sorted_pairs.withColumn("security_level", lit(level)).select(
        *CLIENT_KEY, *output_cols
    )


def signins_after_bursts(
    security_logs: DataFrame,
    app_logs: DataFrame,
    within_seconds: int = 10 * MINUTE,
    rule: BurstRule = BurstRule(),
) -> DataFrame:
    """Find likely compromises: successful logins during or soon after a burst from the same IP."""
    signins = (
        app_logs.filter(all_not_null("client_ip", "app_timestamp"))
        .filter(
            col("status_code").between(200, 299) & is_login_endpoint(rule.endpoints)
        )
        .select(
            "server_id",
            normalized_client_ip(),
            col("app_timestamp").alias("signin_time"),
        )
        .distinct()
    )
    bursts = find_bursts(security_logs, rule)
    join_window_seconds = MINUTE + within_seconds
    return (
        interval_join(
            bursts,
            signins,
            CLIENT_KEY,
            "first_attempt",
            "signin_time",
            join_window_seconds,
        )
        .filter(
            col("signin_time") <= col("last_attempt") + interval_literal(within_seconds)
        )
        .groupBy(*CLIENT_KEY, "signin_time")
        .agg(
            count("*").alias("burst_count"),
            F.sum("attempt_count").alias("attempt_count"),
            F.min("first_attempt").alias("first_attempt"),
        )
    )


def attacker_profiles(security_logs: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Summarize each flagged IP's security events, affected servers and fleet-wide traffic."""
    flagged_ips = (
        security_logs.filter(all_not_null("client_ip") & is_flagged())
        .groupBy(normalized_client_ip())
        .agg(
            count("*").alias("flagged_events"),
            count_if(is_flagged(["Blocked"])).alias("blocked_events"),
            count_distinct("server_id").alias("servers_flagged"),
            F.min("sec_timestamp").alias("first_flagged"),
            F.max("sec_timestamp").alias("last_flagged"),
        )
    )
    endpoint_sort_key = when(
        all_not_null("end_point"), struct(-col("request_count"), "end_point")
    )
    traffic = (
        app_logs.filter(all_not_null("client_ip"))
        .groupBy(normalized_client_ip(), lower("end_point").alias("end_point"))
        .agg(*request_count_aggs())
        .groupBy("client_ip")
        .agg(
            F.sum("request_count").alias("requests"),
            F.sum("error_count").alias("request_errors"),
            F.min(endpoint_sort_key)["end_point"].alias("top_end_point"),
        )
    )
    return flagged_ips.join(traffic, "client_ip", "left").fillna(
        0, ["requests", "request_errors"]
    )


def attack_campaigns(
    security_logs: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Group brute-force IPs into campaigns, each identified by its minimum IP.

    IPs with a burst on the same server in the same hour are linked, and each connected component
    is a campaign. Linking each IP to one representative per server-hour gives the same components
    without generating all pairwise edges.
    """
    hourly_bursts = stage(
        find_bursts(security_logs, rule)
        .groupBy(*CLIENT_KEY, time_bucket("minute_start", HOUR).alias("hour"))
        .count()
    )
    representatives = stage(
        hourly_bursts.groupBy("server_id", "hour").agg(
            F.min("client_ip").alias("target")
        )
    )
    edges = hourly_bursts.withColumnRenamed("client_ip", "source").join(
        representatives, ["server_id", "hour"]
    )
    members = (
        hourly_bursts.groupBy("client_ip")
        .agg(F.sum("count").alias("burst_count"))
        .join(
            connected_components(edges).toDF("client_ip", "component"),
            "client_ip",
            "left",
        )
        .withColumn("component", coalesce("component", "client_ip"))
    )
    campaigns = members.groupBy("component").agg(
        F.min("client_ip").alias("campaign"), count("*").alias("campaign_size")
    )
    return members.join(stage(campaigns), "component").select(
        "client_ip", "campaign", "campaign_size", "burst_count"
    )
