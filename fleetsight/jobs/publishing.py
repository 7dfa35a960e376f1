"""Build and publish the thirteen standard reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from fleetsight.concurrency import run_concurrently
from fleetsight.operators.frames import union_by_name
from fleetsight.reports import health, production, security, traffic, uptime
from fleetsight.sources.store import LogStore
from fleetsight.tables import (
    APP_LOGS,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SESSIONS,
)

logger = logging.getLogger(__name__)


def build_standard_reports(
    store: LogStore,
    cost_from: datetime,
    cost_until: datetime,
    server_ids: Sequence[int] | None = None,
) -> dict[str, DataFrame]:
    """Build the standard reports, keyed by name, from validated rows of the given or all servers."""
    sessions = store.log(SESSIONS).read(server_ids)
    metrics = store.log(METRICS).read(server_ids)
    requests = store.log(APP_LOGS).read(server_ids)
    security_logs = store.log(SECURITY_LOGS).read(server_ids)
    production_logs = store.log(PRODUCTION_LOGS).read(server_ids)
    return {
        "server_health": health.server_health(metrics),
        "peak_hours": traffic.peak_hours(requests),
        "crash_messages": production.crash_messages(production_logs),
        "server_cost": uptime.server_cost(
            sessions, store.servers.read(), cost_from, cost_until
        ),
        "brute_force_bursts": security.brute_force_bursts(security_logs),
        "multi_server_ips": traffic.multi_server_ips(requests),
        "avg_uptime": uptime.avg_uptime(sessions),
        "correlate_security": security.correlate_security(requests, security_logs),
        "session_resources": health.session_resources(metrics),
        "resource_spikes": health.resource_spikes(metrics),
        "production_errors": production.production_errors(production_logs),
        "frequent_restarts": uptime.frequent_restarts(sessions),
        "endpoint_hits": traffic.endpoint_hits(requests),
    }


def build_quick_checks(
    store: LogStore,
    server_ids: Sequence[int] | None,
    method: str = "GET",
    cpu_above: int = 90,
) -> dict[str, DataFrame]:
    """Build count and filter queries, keyed by name, that read only the given servers' partitions."""
    requests = store.log(APP_LOGS).read(server_ids)
    metrics = store.log(METRICS).read(server_ids)
    return {
        "total_requests": traffic.total_requests(requests),
        "requests_per_server": traffic.requests_per_server(requests),
        "server_status_summary": traffic.server_status_summary(requests, None),
        "requests_by_method": traffic.requests_by_method(requests, None, method),
        "high_cpu_readings": health.high_cpu_readings(metrics, None, cpu_above),
    }


def publish_report_pack(
    store: LogStore, output_dir: str, cost_from: datetime, cost_until: datetime
) -> DataFrame:
    """Write each standard report to a new directory named after it and return the row counts.

    Reading a report's files in filename order preserves its sort order. Existing output is never
    overwritten: publishing to the same path twice fails.
    """

    def write_report(name: str, report_df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}"
        report_df.write.parquet(path)
        logger.info("Published %s", path)
        written_df = store.spark.read.schema(report_df.schema).parquet(path)
        return written_df.agg(lit(name).alias("report"), count("*").alias("row_count"))

    reports = build_standard_reports(store, cost_from, cost_until).items()
    return union_by_name(
        run_concurrently(
            store.spark, (partial(write_report, *report) for report in reports)
        )
    )
