"""Plans that report on HTTP requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.jobs import rollups
from fleetsight.reports import estimates, traffic
from fleetsight.sources.inputs import read_input
from fleetsight.sources.store import LogStore
from fleetsight.tables import APP_LOGS, EVENT_TYPES, SERVERS, STORED_ROLLUP


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests across the fleet."""
    return traffic.total_requests(read_input(spark, data_dir, APP_LOGS))


def requests_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per server."""
    return traffic.requests_per_server(read_input(spark, data_dir, APP_LOGS))


def server_status_summary(
    spark: SparkSession, data_dir: str, server_id: int = 3
) -> DataFrame:
    """Return the request count and mean status code for one server."""
    return traffic.server_status_summary(
        read_input(spark, data_dir, APP_LOGS), server_id
    )


def requests_by_method(
    spark: SparkSession, data_dir: str, server_id: int = 2, method: str = "GET"
) -> DataFrame:
    """Filter requests by server and HTTP method."""
    return traffic.requests_by_method(
        read_input(spark, data_dir, APP_LOGS), server_id, method
    )


def endpoint_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most requested endpoints on each server."""
    return traffic.endpoint_hits(read_input(spark, data_dir, APP_LOGS))


def peak_hours(
    spark: SparkSession, data_dir: str, server_id: int | None = None
) -> DataFrame:
    """Return the hours of the day with unusually high traffic for each server."""
    return traffic.peak_hours(read_input(spark, data_dir, APP_LOGS), server_id)


def multi_server_ips(
    spark: SparkSession, data_dir: str, min_servers: int = 2
) -> DataFrame:
    """Return IPs that hit multiple servers within an hour, a pattern typical of scanners."""
    return traffic.multi_server_ips(read_input(spark, data_dir, APP_LOGS), min_servers)


def audit_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an existing hourly rollup against the source requests and report mismatches."""
    return traffic.audit_hourly_rollup(
        read_input(spark, data_dir, STORED_ROLLUP),
        read_input(spark, data_dir, APP_LOGS),
    )


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a server's error rate far exceeded its trailing-week baseline."""
    hourly = traffic.hourly_traffic(read_input(spark, data_dir, APP_LOGS))
    return traffic.error_rate_anomalies(hourly)


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by site and event type, with subtotals for each and a grand total."""
    return traffic.traffic_subtotals(
        read_input(spark, data_dir, APP_LOGS),
        read_input(spark, data_dir, SERVERS),
        read_input(spark, data_dir, EVENT_TYPES),
    )


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each client's requests into visits using a 30-minute inactivity gap."""
    return traffic.client_visits(read_input(spark, data_dir, APP_LOGS))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs, such as proxies and bots, that account for a large share of traffic."""
    return traffic.heavy_hitter_clients(read_input(spark, data_dir, APP_LOGS))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per server and day."""
    return estimates.approx_distinct_clients(read_input(spark, data_dir, APP_LOGS))


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per site over a rolling week, using stored daily sketches."""
    store = LogStore.scratch(spark)
    rollups.refresh_site_sketches(
        store,
        read_input(spark, data_dir, APP_LOGS),
        read_input(spark, data_dir, SERVERS),
    )
    return estimates.approx_weekly_clients(
        rollups.get_site_sketches_table(store).read()
    )
