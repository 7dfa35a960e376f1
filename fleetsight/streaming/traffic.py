"""Streaming jobs for HTTP requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size

from fleetsight.functions.clock import HOUR, floor_time
from fleetsight.functions.signals import normalized_client_ip, all_not_null
from fleetsight.jobs.rollups import upsert_hourly_rollup
from fleetsight.reports.traffic import request_count_aggs
from fleetsight.sources.parquet_tables import KeyedTable
from fleetsight.sources.store import LogStore
from fleetsight.streaming.lateness import (
    max_out_of_order_seconds,
    filter_on_time_rows,
    with_watermark,
)
from fleetsight.streaming.queries import (
    TRIGGER_CONTINUOUSLY,
    StreamingJob,
    get_streaming_table_path,
)
from fleetsight.tables import APP_LOGS, BIGINT, HOURLY_ROLLUP, TEXT, TIME, Table

MULTI_SERVER_IPS = Table.of(
    "multi_server_ips",
    key=("client_ip", "hour_start"),
    time="hour_start",
    client_ip=TEXT,
    hour_start=TIME,
    servers_accessed=BIGINT,
)


def start_hourly_rollup(
    store: LogStore,
    app_logs: DataFrame,
    every: str = "1 hour",
    lateness_seconds: int | None = None,
) -> StreamingJob:
    """Upsert streaming counts into the hourly rollup, overwriting stored counts for the same hour.

    Without `lateness_seconds`, late rows are never dropped, but state grows by one row per server
    and hour.
    """
    with StreamingJob.starting(store, every) as job:
        group_keys = list(HOURLY_ROLLUP.key)
        requests_df = app_logs.withColumn(
            "hour_bucket", floor_time("app_timestamp", HOUR)
        )
        if lateness_seconds is not None:
            requests_df = filter_on_time_rows(
                job, HOURLY_ROLLUP, APP_LOGS, requests_df, lateness_seconds
            )
            watermark_delay = max_out_of_order_seconds(lateness_seconds) + HOUR
            requests_df = with_watermark(
                requests_df, "hour_bucket", "hour", watermark_delay
            )
            group_keys.append("hour")
        hourly_df = (
            requests_df.filter(all_not_null("app_timestamp"))
            .groupBy(group_keys)
            .agg(*request_count_aggs())
        )
        job.for_each_batch(
            HOURLY_ROLLUP.name,
            hourly_df,
            lambda batch_df, _: upsert_hourly_rollup(store, batch_df),
        )
    return job


def multi_server_ips(store: LogStore) -> KeyedTable:
    """Return the table maintained by `start_multi_server_ips`."""
    return KeyedTable(
        get_streaming_table_path(store, MULTI_SERVER_IPS), MULTI_SERVER_IPS
    )


def start_multi_server_ips(
    store: LogStore,
    app_logs: DataFrame,
    every: str = TRIGGER_CONTINUOUSLY,
    lateness_seconds: int = HOUR,
    min_servers: int = 2,
) -> StreamingJob:
    """Maintain a table of client IPs that access multiple servers within one calendar hour.

    The state for each IP and hour is a set of server IDs. Requests are partially aggregated before
    the shuffle, and the set is bounded by the number of servers regardless of request volume.
    """
    with StreamingJob.starting(store, every) as job:
        requests_df = (
            filter_on_time_rows(
                job, MULTI_SERVER_IPS, APP_LOGS, app_logs, lateness_seconds
            )
            .filter(all_not_null("client_ip"))
            .withColumn("hour_start", floor_time("app_timestamp", HOUR))
            .select(normalized_client_ip(), "hour_start", "server_id")
        )
        multi_server_df = (
            with_watermark(
                requests_df,
                "hour_start",
                "hour",
                max_out_of_order_seconds(lateness_seconds) + HOUR,
            )
            .groupBy("client_ip", "hour_start", "hour")
            .agg(size(collect_set("server_id")).alias("servers_accessed"))
            .filter(col("servers_accessed") >= min_servers)
        )
        job.for_each_batch(
            MULTI_SERVER_IPS.name,
            multi_server_df,
            lambda batch_df, _: multi_server_ips(store).upsert(batch_df),
        )
    return job
