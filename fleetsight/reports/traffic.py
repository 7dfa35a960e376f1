"""Reports on HTTP requests. Input is not validated: pass stored logs to exclude rejected rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from fleetsight.functions.clock import (
    HOUR,
    MINUTE,
    format_timestamp,
    time_bucket,
    time_bucket_start,
)
from fleetsight.functions.numbers import to_wide_decimal
from fleetsight.functions.signals import (
    normalized_client_ip,
    is_failed_request,
    isin_ignore_case,
    matches_server,
    all_not_null,
)
from fleetsight.operators.temporal import sessionize_intervals
from fleetsight.sources.workspace import materialize

UNKNOWN_LABEL = "(unknown)"
ALL_LABEL = "(all)"


def request_count_aggs() -> list[Column]:
    """Return aggregate expressions for the request count and error count."""
    return [
        count("*").alias("request_count"),
        count_if(is_failed_request()).alias("error_count"),
    ]


def request_count_sum_aggs() -> list[Column]:
    """Return aggregate expressions that sum the columns produced by `request_count_aggs`."""
    return [F.sum(name).alias(name) for name in ("request_count", "error_count")]


def total_requests(app_logs: DataFrame) -> DataFrame:
    """Return the fleet-wide request count as a single row."""
    return app_logs.agg(count("*").alias("request_count"))


def requests_per_server(app_logs: DataFrame) -> DataFrame:
    """Count requests per server. Servers with no requests are omitted."""
    return app_logs.groupBy("server_id").agg(count("*").alias("request_count"))


def server_status_summary(app_logs: DataFrame, server_id: int | None) -> DataFrame:
    """Return a server's request count and mean status code as a single row."""
    return app_logs.filter(matches_server(server_id)).agg(
        count("*").alias("request_count"), avg("status_code").alias("avg_status_code")
    )


def requests_by_method(
    app_logs: DataFrame, server_id: int | None, method: str
) -> DataFrame:
    """Return a server's requests with the given HTTP `method` (case-insensitive)."""
    return app_logs.filter(
        matches_server(server_id) & isin_ignore_case("http_method", [method])
    )


def endpoint_hits(app_logs: DataFrame) -> DataFrame:
    """Count hits per server and endpoint (case-insensitive), sorted by server, then most hits."""
    # Pre-aggregate on the raw endpoint so the pass over all requests stays a hash aggregate.
    return (
        app_logs.filter(all_not_null("end_point"))
        .groupBy("server_id", "end_point")
        .count()
        .groupBy("server_id", lower("end_point").alias("folded"))
        .agg(F.min("end_point").alias("end_point"), F.sum("count").alias("hit_count"))
        .drop("folded")
        .orderBy("server_id", desc("hit_count"), "end_point")
    )


def peak_hours(
    app_logs: DataFrame, server_id: int | None = None, sigmas: float = 2
) -> DataFrame:
    """Count requests by server and hour of day, busiest first.

    An hour is a peak if its count is at least `sigmas` population standard deviations above the
    mean of the server's hours with traffic. The comparison is squared and uses exact arithmetic,
    because a count can fall exactly on the threshold.
    """
    hourly_counts = (
        app_logs.filter(matches_server(server_id) & all_not_null("app_timestamp"))
        .groupBy("server_id", F.hour("app_timestamp").alias("hour_of_day"))
        .agg(count("*").alias("total_requests"))
    )
    server_window = Window.partitionBy("server_id")
    requests = to_wide_decimal("total_requests")
    hour_count = count("*").over(server_window)
    total = F.sum(requests).over(server_window)
    scaled_deviation = hour_count * requests - total
    scaled_variance = (
        hour_count * F.sum(requests * requests).over(server_window) - total * total
    )
    is_peak = (scaled_deviation >= 0) & (
        scaled_deviation * scaled_deviation
        >= scaled_variance * Decimal(str(sigmas)) ** 2
    )

    hour = col("hour_of_day")
    period = (
        when(hour < 6, "Night")
        .when(hour < 12, "Morning")
        .when(hour < 18, "Afternoon")
        .otherwise("Evening")
    )
    return hourly_counts.withColumns(
        {
            "time_period": period,
            "traffic_status": when(is_peak, "Peak").otherwise("Normal"),
        }
    ).orderBy(desc("total_requests"), "server_id", "hour_of_day")


def multi_server_ips(app_logs: DataFrame, min_servers: int = 2) -> DataFrame:
    """Return client IPs that accessed at least `min_servers` servers within one calendar hour."""
    return (
        app_logs.filter(all_not_null("client_ip", "app_timestamp"))
        .groupBy(
            normalized_client_ip(), time_bucket("app_timestamp", HOUR).alias("hour")
        )
        .agg(count_distinct("server_id").alias("servers_accessed"))
        .filter(col("servers_accessed") >= min_servers)
        .withColumn("hour_window", format_timestamp(time_bucket_start("hour", HOUR)))
        .select("client_ip", "hour_window", "servers_accessed")
        .orderBy("hour_window", "client_ip")
    )


def hourly_traffic(app_logs: DataFrame) -> DataFrame:
    """Count requests and errors per server and calendar hour. Empty hours are omitted."""
    return (
        app_logs.filter(all_not_null("app_timestamp"))
        .groupBy("server_id", time_bucket("app_timestamp", HOUR).alias("hour_bucket"))
        .agg(*request_count_aggs())
        .withColumn("hour_bucket", time_bucket_start("hour_bucket", HOUR))
    )


def audit_hourly_rollup(rollup: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Reconcile `rollup` with the logs, returning server-hours that are `missing` or `stale`.

    Rollup hours with no requests in the logs are not reported, because the rollup is retained
    after logs expire.
    """
    stored_counts = rollup.select(
        "server_id",
        "hour_bucket",
        col("request_count").alias("stored_requests"),
        col("error_count").alias("stored_errors"),
    )
    is_stale = (col("stored_requests") != col("request_count")) | (
        col("stored_errors") != col("error_count")
    )
    finding = when(~all_not_null("stored_requests"), "missing").when(is_stale, "stale")
    return (
        hourly_traffic(app_logs)
        .join(stored_counts, ["server_id", "hour_bucket"], "left")
        .withColumn("finding", finding)
        .filter(all_not_null("finding"))
    )


def error_rate_anomalies(
    hourly_counts: DataFrame,
    factor: int = 3,
    baseline_hours: int = 168,
    min_errors: int = 5,
    min_baseline_requests: int = 20,
) -> DataFrame:
    """Return server-hours whose error rate is at least `factor` times the trailing baseline.

    `hourly_counts` is the output of `hourly_traffic` or the stored rollup.
    """
    baseline_window = (
        Window.partitionBy("server_id")
        .orderBy(time_bucket("hour_bucket", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    return hourly_counts.select(
        "server_id",
        "hour_bucket",
        "request_count",
        "error_count",
        F.sum("request_count").over(baseline_window).alias("baseline_requests"),
        F.sum("error_count").over(baseline_window).alias("baseline_errors"),
    ).filter(
        (col("error_count") >= min_errors)
        & (col("baseline_requests") >= min_baseline_requests)
        & (
            to_wide_decimal("error_count") * col("baseline_requests")
            >= to_wide_decimal("baseline_errors") * col("request_count") * factor
        )
    )


def traffic_subtotals(
    app_logs: DataFrame, servers: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Count requests, errors and exact distinct clients over a cube of location and event type."""
    per_client = (
        app_logs.join(servers.select("server_id", "location"), "server_id", "left")
        .join(event_types, "event_type_id", "left")
        .fillna(UNKNOWN_LABEL, ["location", "event_name"])
        .groupBy("location", "event_name", normalized_client_ip())
        .agg(*request_count_aggs())
    )
    grains = lit(["both", "location", "event", "total"])
    return (
        per_client.cube("location", "event_name")
        .agg(
            grains[grouping_id()].alias("grain"),
            *request_count_sum_aggs(),
            count_distinct("client_ip").alias("client_count"),
        )
        .select(
            "grain",
            "location",
            "event_name",
            "request_count",
            "error_count",
            "client_count",
        )
        .fillna(ALL_LABEL, ["location", "event_name"])
    )


def client_visits(app_logs: DataFrame, idle_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each IP's requests across all servers, splitting on gaps over `idle_seconds`."""
    intervals = materialize(
        app_logs.filter(all_not_null("client_ip", "app_timestamp"))
        .groupBy(
            normalized_client_ip(),
            "server_id",
            time_bucket("app_timestamp", idle_seconds),
        )
        .agg(
            F.min("app_timestamp").alias("first"),
            F.max("app_timestamp").alias("last"),
            *request_count_aggs(),
        )
    )
    return (
        sessionize_intervals(
            intervals, ["client_ip"], "first", "last", idle_seconds, "visit_start"
        )
        .groupBy("client_ip", "visit_start")
        .agg(
            F.max("last").alias("visit_end"),
            *request_count_sum_aggs(),
            count_distinct("server_id").alias("server_count"),
        )
    )


def heavy_hitter_clients(app_logs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return client IPs that account for at least `min_share` of requests with a non-null IP.

    Partial aggregation reduces a hot key to one row per task before the shuffle. That makes
    exact counts cheap, so `approx_requests` is exact despite its name.
    """
    counts = (
        app_logs.filter(all_not_null("client_ip"))
        .groupBy(normalized_client_ip())
        .agg(count("*").alias("approx_requests"))
    )
    threshold = counts.agg(F.sum("approx_requests") * Decimal(str(min_share))).scalar()
    return counts.filter(col("approx_requests") >= threshold)


def downsample_requests(app_logs: DataFrame, keep_one_in: int = 10) -> DataFrame:
    """Sample requests by client, always keeping failures and rows with a null IP or status code.

    Clients are selected by a hash of their IP, so the sample is deterministic. `weight` is the
    number of requests that each output row represents.
    """
    can_drop = all_not_null("client_ip", "status_code") & ~is_failed_request()
    is_sampled = pmod(xxhash64(lower("client_ip")), lit(keep_one_in)) == 0
    return app_logs.filter(~can_drop | is_sampled).select(
        "server_id",
        "app_log_id",
        "app_timestamp",
        "client_ip",
        "end_point",
        "status_code",
        when(can_drop, keep_one_in).otherwise(1).alias("weight"),
    )
