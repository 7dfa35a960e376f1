"""Streaming jobs for security events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import BooleanType

from fleetsight.concurrency import tasks_for
from fleetsight.functions.clock import HOUR, MINUTE, interval_literal, floor_time
from fleetsight.functions.signals import (
    normalized_client_ip,
    is_flagged,
    isin_ignore_case,
    all_not_null,
)
from fleetsight.jobs.alerting import raise_burst_alerts, raise_security_alerts
from fleetsight.operators.copies import COPIES, collapse_duplicates, repeat_rows
from fleetsight.operators.frames import cached
from fleetsight.operators.temporal import sessionize_intervals
from fleetsight.reports.security import (
    CLIENT_KEY,
    BurstRule,
    attempt_summary_aggs,
    filter_login_attempts,
    select_client_rows,
    join_requests_to_events,
)
from fleetsight.sources.parquet_tables import BATCH_COLUMN, BatchTable, KeyedTable
from fleetsight.sources.store import LogStore
from fleetsight.streaming.lateness import (
    max_out_of_order_seconds,
    filter_on_time_rows,
    with_watermark,
)
from fleetsight.streaming.queries import (
    TRIGGER_CONTINUOUSLY,
    MicroBatch,
    StreamingJob,
    get_streaming_table_path,
)
from fleetsight.tables import APP_LOGS, BIGINT, SECURITY_LOGS, TEXT, TIME, Table

ALERTED_BURSTS = Table.of(
    "alerted_bursts",
    key=(*CLIENT_KEY, "minute_start"),
    time="minute_start",
    server_id=BIGINT,
    client_ip=TEXT,
    minute_start=TIME,
    attempt_count=BIGINT,
    first_attempt=TIME,
    last_attempt=TIME,
)

CORRELATED_REQUESTS = Table.of(
    "correlated_requests",
    server_id=BIGINT,
    client_ip=TEXT,
    app_log_id=BIGINT,
    end_point=TEXT,
    app_timestamp=TIME,
    sec_log_id=BIGINT,
    sec_timestamp=TIME,
)

ALERT_EPISODES = Table.of(
    "alert_episodes",
    server_id=BIGINT,
    client_ip=TEXT,
    first_event=TIME,
    last_event=TIME,
    event_count=BIGINT,
    is_open=BooleanType(),
)

OUT_OF_ORDER_EVENTS = Table.of(
    "out_of_order_events",
    server_id=BIGINT,
    client_ip=TEXT,
    sec_timestamp=TIME,
    event_count=BIGINT,
)


def start_security_alerts(
    store: LogStore, security_logs: DataFrame, every: str = TRIGGER_CONTINUOUSLY
) -> StreamingJob:
    """Write an alert to the store for each Suspicious or Blocked event, regardless of lateness."""

    def write_alerts(events_df: DataFrame, batch: MicroBatch) -> None:
        raise_security_alerts(store, events_df, batch.name)

    with StreamingJob.starting(store, every) as job:
        job.for_each_batch("security_alerts", security_logs, write_alerts)
    return job


def get_alerted_bursts_table(store: LogStore) -> KeyedTable:
    """Return the table of alerted bursts. Counts include attempts received after the alert."""
    return KeyedTable(get_streaming_table_path(store, ALERTED_BURSTS), ALERTED_BURSTS)


def start_brute_force_alerts(
    store: LogStore,
    security_logs: DataFrame,
    every: str = "5 minutes",
    lateness_seconds: int | None = None,
    rule: BurstRule = BurstRule(),
) -> StreamingJob:
    """Write an alert on the first trigger at which a minute reaches the login attempt threshold.

    Without `lateness_seconds`, late attempts are never dropped, but state grows by one row for
    every server, client IP and minute with an attempt.
    """

    def write_bursts(bursts_df: DataFrame, _: MicroBatch) -> None:
        with cached(bursts_df):
            get_alerted_bursts_table(store).upsert(bursts_df)
            raise_burst_alerts(
                store, bursts_df, since=bursts_df.agg(F.min("first_attempt")).first()[0]
            )

    with StreamingJob.starting(store, every) as job:
        group_keys = list(ALERTED_BURSTS.key)
        attempts_df = filter_login_attempts(security_logs, rule).withColumn(
            "minute_start", floor_time("sec_timestamp", MINUTE)
        )
        if lateness_seconds is not None:
            attempts_df = filter_on_time_rows(
                job, ALERTED_BURSTS, SECURITY_LOGS, attempts_df, lateness_seconds
            )
            watermark_delay = max_out_of_order_seconds(lateness_seconds) + MINUTE
            attempts_df = with_watermark(
                attempts_df, "minute_start", "minute", watermark_delay
            )
            group_keys.append("minute")
        per_minute_df = attempts_df.groupBy(group_keys).agg(*attempt_summary_aggs())
        job.for_each_batch(
            ALERTED_BURSTS.name,
            per_minute_df.filter(col("attempt_count") >= rule.min_attempts),
            write_bursts,
        )
    return job


def start_correlate_security(
    store: LogStore,
    app_logs: DataFrame,
    security_logs: DataFrame,
    every: str = TRIGGER_CONTINUOUSLY,
    lateness_seconds: int = HOUR,
    level: str = "High",
    within_seconds: int = 10 * MINUTE,
    salts: int = 4,
) -> StreamingJob:
    """Join requests to subsequent security events and append the pairs to `CORRELATED_REQUESTS`.

    Requests with the same client IP and time are salted across up to `salts` tasks.
    """
    with StreamingJob.starting(store, every) as job:

        def prepare_join_input(
            log_table: Table, df: DataFrame, watermark_col: str, *extra_cols: str
        ) -> DataFrame:
            collapsed_df = collapse_duplicates(
                select_client_rows(df, log_table.time, log_table.row_id, *extra_cols)
            )
            return with_watermark(
                collapsed_df,
                log_table.time,
                watermark_col,
                max_out_of_order_seconds(lateness_seconds),
            )

        requests_df, events_df = (
            filter_on_time_rows(
                job, CORRELATED_REQUESTS, log_table, df, lateness_seconds
            )
            for log_table, df in [(APP_LOGS, app_logs), (SECURITY_LOGS, security_logs)]
        )
        joined_df = join_requests_to_events(
            prepare_join_input(APP_LOGS, requests_df, "requested", "end_point"),
            prepare_join_input(
                SECURITY_LOGS,
                events_df.filter(isin_ignore_case("security_level", [level])),
                "graded",
            ),
            within_seconds,
            ("requested", "graded"),
            salts,
        )
        job.append_to(CORRELATED_REQUESTS, repeat_rows(joined_df, col(COPIES)))
    return job


def read_alert_episodes(store: LogStore) -> DataFrame:
    """Read all closed episodes, plus the open episodes as of the latest micro-batch."""
    episodes_df = (
        _get_episode_batches_table(store)
        .scan()
        .withColumn(BATCH_COLUMN, col(BATCH_COLUMN).cast("bigint"))
    )
    is_latest_batch = col(BATCH_COLUMN) == episodes_df.agg(F.max(BATCH_COLUMN)).scalar()
    return episodes_df.filter(~col("is_open") | is_latest_batch).drop(
        "is_open", BATCH_COLUMN
    )


def get_out_of_order_events_table(store: LogStore) -> BatchTable:
    """Return the table of events that may belong to an episode that closed before they arrived."""
    return BatchTable(
        get_streaming_table_path(store, OUT_OF_ORDER_EVENTS), OUT_OF_ORDER_EVENTS
    )


def start_alert_episodes(
    store: LogStore,
    security_logs: DataFrame,
    every: str = TRIGGER_CONTINUOUSLY,
    lateness_seconds: int = HOUR,
    gap_seconds: int = 5 * MINUTE,
) -> StreamingJob:
    """Sessionize flagged events into episodes per server and client IP, split on inactivity gaps.

    Spark's session windows emit a session only after it ends. Instead, each micro-batch merges its
    events with the previous batch's open episodes and writes all of them, so ongoing episodes are
    visible. An episode closes once no on-time event could still extend it. An event that arrives
    too far out of order is still counted, possibly as a separate episode, and is also written to
    `OUT_OF_ORDER_EVENTS`.
    """
    episodes_table = _get_episode_batches_table(store)
    max_delay_seconds = max_out_of_order_seconds(lateness_seconds)
    episode_timeout = interval_literal(max_delay_seconds + gap_seconds)

    def merge_episodes(events_df: DataFrame, batch: MicroBatch) -> None:
        event_counts_df = events_df.groupBy(
            "server_id",
            normalized_client_ip(),
            col("sec_timestamp").alias("first_event"),
            col("sec_timestamp").alias("last_event"),
        ).agg(count("*").alias("event_count"))
        previous_batch = str(batch.number)
        current_batch = str(batch.number + 1)
        open_episodes_df = (
            episodes_table.read_batch(previous_batch).filter("is_open").drop("is_open")
        )
        watermark = open_episodes_df.agg(
            F.max("last_event")
        ).scalar() - interval_literal(max_delay_seconds)
        late_counts_df = event_counts_df.filter(col("last_event") < watermark)
        if not late_counts_df.isEmpty():
            out_of_order_df = late_counts_df.withColumnRenamed(
                "last_event", "sec_timestamp"
            )
            get_out_of_order_events_table(store).append(out_of_order_df, batch.name)
        with cached(
            event_counts_df.unionByName(open_episodes_df).coalesce(tasks_for(events_df))
        ) as intervals_df:
            max_event_time = intervals_df.agg(F.max("last_event")).scalar()
            episodes_df = (
                sessionize_intervals(
                    intervals_df,
                    CLIENT_KEY,
                    "first_event",
                    "last_event",
                    gap_seconds,
                    "began",
                )
                .groupBy(*CLIENT_KEY, col("began").alias("first_event"))
                .agg(
                    F.max("last_event").alias("last_event"),
                    F.sum("event_count").alias("event_count"),
                )
                .withColumn(
                    "is_open", col("last_event") + episode_timeout >= max_event_time
                )
            )
            episodes_table.append(episodes_df, current_batch)

    with StreamingJob.starting(store, every) as job:
        on_time_df = filter_on_time_rows(
            job, ALERT_EPISODES, SECURITY_LOGS, security_logs, lateness_seconds
        )
        job.for_each_batch(
            ALERT_EPISODES.name,
            on_time_df.filter(is_flagged() & all_not_null("client_ip")),
            merge_episodes,
        )
    return job


def _get_episode_batches_table(store: LogStore) -> BatchTable:
    return BatchTable(get_streaming_table_path(store, ALERT_EPISODES), ALERT_EPISODES)
