"""Test streaming jobs with multiple deliveries, restarts, late data and failures."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from fleetsight.functions.clock import DAY, HOUR
from fleetsight.jobs import follow_ups, loading, rollups
from fleetsight.jobs.fleet import get_fleet_status
from fleetsight.operators.copies import repeat_rows
from fleetsight.streaming import health, monitor, security, traffic
from fleetsight.streaming.inbox import Inbox
from fleetsight.streaming.lateness import get_late_rows_table
from fleetsight.streaming.queries import (
    TRIGGER_AVAILABLE_NOW,
    RowsDroppedError,
    StreamingJob,
    read_appended,
)
from fleetsight.tables import (
    APP_LOGS,
    HOURLY_ROLLUP,
    MEMORY,
    METRICS,
    SECURITY_LOGS,
    SESSIONS,
)
from tests.builders import time_at, values


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox, rows):
    """Return `deliver(table, *seconds)`, which writes one row per event time to the inbox.

    Each row's `received_at` defaults to its event time.
    """

    def deliver_rows(table, *seconds, received=None, **overrides):
        records = (
            {
                table.row_id: int(second),
                table.time: time_at(second),
                "received_at": time_at(second if received is None else received),
                **overrides,
            }
            for second in seconds
        )
        inbox.deliver(table, rows(table, *records))

    return deliver_rows


@pytest.fixture
def catch_up(store, inbox):
    def run_available_now(start_job, *tables, **options):
        job = start_job(
            store, *map(inbox.stream, tables), every=TRIGGER_AVAILABLE_NOW, **options
        )
        job.await_termination()
        return job

    return run_available_now


def count_state_rows(job):
    return sum(
        state.numRowsTotal for state in job.queries[-1].lastProgress.stateOperators
    )


@pytest.mark.parametrize(
    "lateness, first_hour, set_aside", [(None, 3, None), (HOUR, 2, [time_at(3)])]
)
def test_rollup_counts_late_request_unless_lateness_is_limited(
    store, deliver, catch_up, lateness, first_hour, set_aside
):
    deliver(APP_LOGS, 1, 2, 30 * DAY)
    catch_up(traffic.start_hourly_rollup, APP_LOGS, lateness_seconds=lateness)
    deliver(APP_LOGS, 3, received=30 * DAY)
    catch_up(traffic.start_hourly_rollup, APP_LOGS, lateness_seconds=lateness)

    counts = values(store.hourly_rollup.read(), "hour_bucket", "request_count")
    assert counts == [(time_at(0), first_hour), (time_at(30 * DAY), 1)]
    if set_aside:
        late_df = read_appended(store, get_late_rows_table(HOURLY_ROLLUP, APP_LOGS))
        assert values(late_df, "app_timestamp") == set_aside


@pytest.mark.parametrize("lateness", [None, HOUR])
def test_brute_force_alert_fires_once_on_third_attempt(
    store, deliver, catch_up, lateness
):
    alert_snapshots = []
    for seconds in ([1, 2], [3], [4]):
        deliver(SECURITY_LOGS, *seconds)
        catch_up(
            security.start_brute_force_alerts, SECURITY_LOGS, lateness_seconds=lateness
        )
        alert_snapshots.append(
            [details[:10] for details in values(store.alerts.read(), "details")]
        )
    assert alert_snapshots == [[], ["Detected 3"], ["Detected 3"]]
    assert values(security.get_alerted_bursts_table(store).read(), "attempt_count") == [
        4
    ]


def test_late_event_merges_two_episodes(store, deliver, catch_up):
    def run_and_read_episodes():
        catch_up(security.start_alert_episodes, SECURITY_LOGS)
        return values(security.read_alert_episodes(store), "first_event", "event_count")

    deliver(SECURITY_LOGS, 0, 600)
    deliver(SECURITY_LOGS, 300 + 2 * HOUR, received=300 + HOUR)
    assert run_and_read_episodes() == [
        (time_at(0), 1),
        (time_at(600), 1),
        (time_at(300 + 2 * HOUR), 1),
    ]
    deliver(SECURITY_LOGS, 300, received=300 + HOUR)
    assert run_and_read_episodes() == [(time_at(0), 3), (time_at(300 + 2 * HOUR), 1)]
    deliver(SECURITY_LOGS, DAY, security_level="Low")
    assert run_and_read_episodes() == [(time_at(0), 3), (time_at(300 + 2 * HOUR), 1)]
    assert security.get_out_of_order_events_table(store).read().isEmpty()


def test_event_for_closed_episode_is_recorded_as_out_of_order(store, deliver, catch_up):
    for second in (0, DAY, 7):
        deliver(SECURITY_LOGS, second)
        catch_up(security.start_alert_episodes, SECURITY_LOGS)
    assert values(security.read_alert_episodes(store), "event_count") == [1, 1, 1]
    assert values(
        security.get_out_of_order_events_table(store).read(), "sec_timestamp"
    ) == [time_at(7)]


def test_spike_state_is_retained_for_max_out_of_order_delay_then_evicted(
    store, deliver, catch_up
):
    deliveries = [
        ([0, 100, 200], 200, 0),
        ([300 + 2 * HOUR], 300 + HOUR, 0),
        ([300 + HOUR], 300 + HOUR, 0),
        ([300], 300 + HOUR, 9000),
        ([DAY], DAY, 0),
        ([DAY + HOUR], DAY + HOUR, 0),
    ]
    state_sizes = []
    for seconds, received, memory in deliveries:
        deliver(METRICS, *seconds, received=received, **{MEMORY: memory})
        catch_up(health.start_resource_spikes, METRICS)
        state_sizes.append(health.get_recent_readings_table(store).read().count())
    spikes_df = health.resource_spikes(store).read()
    assert values(spikes_df, "previous_reading_time") == [
        time_at(0),
        time_at(100),
        time_at(200),
    ]
    assert state_sizes[-1] < state_sizes[0]

    deliver(METRICS, 7)
    catch_up(health.start_resource_spikes, METRICS)
    assert values(
        health.get_out_of_order_readings_table(store).read(), "reading_time"
    ) == [time_at(7)]


def test_correlates_event_that_arrives_before_its_request(store, deliver, catch_up):
    def run_correlation():
        return catch_up(security.start_correlate_security, APP_LOGS, SECURITY_LOGS)

    deliver(SECURITY_LOGS, 600, 601, 602, 603, security_level="High")
    initial_state_size = count_state_rows(run_correlation())
    deliver(APP_LOGS, 0, received=HOUR)
    for day in (1, 2):
        deliver(APP_LOGS, day * DAY + 1)
        deliver(SECURITY_LOGS, day * DAY, security_level="High")
        final_state_size = count_state_rows(run_correlation())
    assert values(read_appended(store, security.CORRELATED_REQUESTS), "sec_log_id") == [
        600
    ]
    assert final_state_size < initial_state_size


def test_multi_server_state_evicts_expired_windows(store, deliver, catch_up):
    state_sizes = []
    for day, server_ids in enumerate([(1, 2, 3, 4, 5), (1,), (1,)]):
        for server_id in server_ids:
            deliver(APP_LOGS, day * DAY, server_id=server_id)
        state_sizes.append(
            count_state_rows(catch_up(traffic.start_multi_server_ips, APP_LOGS))
        )
    assert values(traffic.multi_server_ips(store).read(), "servers_accessed") == [5]
    assert state_sizes == [1, 2, 2]


@pytest.mark.parametrize(
    "caller, last_step",
    [(follow_ups, "add_to_hourly_rollup"), (monitor, "detect_brute_force")],
)
def test_monitor_is_idempotent_when_written_batch_is_retried(
    spark, store, deliver, catch_up, monkeypatch, caller, last_step
):
    deliver(SESSIONS, 5)
    deliver(APP_LOGS, 1, 2, 2)
    deliver(SECURITY_LOGS, 1, 2, 3)
    original_step = getattr(caller, last_step)

    def write_and_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(caller, last_step, write_and_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            catch_up(monitor.start_fleet_monitor, *monitor.MONITORED_LOGS)
    assert not spark.streams.active

    catch_up(monitor.start_fleet_monitor, *monitor.MONITORED_LOGS)
    status_df = get_fleet_status(store).filter("server_id = 1")
    counts = values(
        status_df, "last_seen", "requests", "block_alerts", "brute_force_alerts"
    )
    assert counts == [(time_at(5), 2, 3, 1)]
    assert values(store.alerts.read(), "alert_id") == [1, 2, 3, 4]
    assert store.quarantine(APP_LOGS).read().count() == 1


def test_running_job_processes_deliveries_until_stopped(store, inbox, deliver):
    job = security.start_security_alerts(store, inbox.stream(SECURITY_LOGS))
    try:
        for second in (1, 2):
            deliver(SECURITY_LOGS, second)
            job.queries[0].processAllAvailable()
            assert store.alerts.read().count() == second
    finally:
        job.stop()
    assert not job.queries[0].isActive


def test_duplicate_readings_are_collapsed_in_state_but_all_counted(
    store, inbox, rows, deliver, catch_up
):
    inbox.deliver(METRICS, repeat_rows(rows(METRICS, {}), lit(50_000)))
    deliver(METRICS, 1, 1, **{MEMORY: 9000})
    catch_up(health.start_resource_spikes, METRICS)
    assert health.get_recent_readings_table(store).read().count() < 100
    assert health.resource_spikes(store).read().count() == 100_000


def test_monitor_adds_to_incremental_run_and_tolerates_checkpoint_reset(
    store, rows, deliver, catch_up, monkeypatch
):
    rollups.add_to_hourly_rollup(store, rows(APP_LOGS, {}), run=1)
    deliver(APP_LOGS, 1, 2)
    catch_up(monitor.start_fleet_monitor, *monitor.MONITORED_LOGS)
    assert values(store.hourly_rollup.read(), "request_count") == [3]

    monkeypatch.setattr(
        StreamingJob, "_checkpoint", lambda job, name: store.root / "_new" / name
    )
    deliver(APP_LOGS, 3)
    catch_up(monitor.start_fleet_monitor, *monitor.MONITORED_LOGS)
    assert values(store.log(APP_LOGS).read(), "app_log_id") == [1, 2, 3]
    assert values(store.hourly_rollup.read(), "request_count") == [4]


@pytest.mark.parametrize("way_in", ["quarantine", "refuse-delivery", "ingest"])
def test_all_ingestion_paths_run_same_post_load_steps(
    spark, store, inbox, deliver, catch_up, way_in
):
    for table in monitor.MONITORED_LOGS:
        deliver(table, 4, 5)
        if way_in == "ingest":
            catch_up(monitor.start_ingest, table, table=table)
        else:
            delivered_df = spark.read.parquet(str(inbox.root / table.name))
            loading.load_batches(
                store, {table.name: {table: delivered_df}}, on_error=way_in
            )
    status_df = get_fleet_status(store).filter("server_id = 1")
    assert values(status_df, "last_seen", "requests", "block_alerts") == [
        (time_at(5), 2, 2)
    ]


def test_alerts_are_deduplicated_across_alert_and_ingest_jobs(store, deliver, catch_up):
    start_alerts = security.start_security_alerts
    start_ingest = partial(monitor.start_ingest, table=SECURITY_LOGS)
    for second, start_fns in enumerate(
        [(start_alerts, start_ingest), (start_ingest, start_alerts)]
    ):
        deliver(SECURITY_LOGS, second + 0.6)
        for start_job in start_fns:
            catch_up(start_job, SECURITY_LOGS)
    assert values(store.alerts.read(), "alert_id", "sec_log_id") == [(1, 0), (2, 1)]


def test_delivery_behind_watermark_raises_rows_dropped_error(deliver, catch_up):
    for day in (2, 3):
        deliver(APP_LOGS, day * DAY)
        catch_up(traffic.start_multi_server_ips, APP_LOGS)
    deliver(APP_LOGS, 1)
    with pytest.raises(RowsDroppedError):
        catch_up(traffic.start_multi_server_ips, APP_LOGS)


def test_state_size_is_bounded_by_lateness_limit_not_backlog(
    spark, store, inbox, deliver
):
    for day in range(8):
        deliver(APP_LOGS, *range(day * DAY, day * DAY + 50))
        deliver(SECURITY_LOGS, day * DAY + 9, security_level="High")
    streams = map(
        Inbox(spark, inbox.root, batch_bytes=1).stream, (APP_LOGS, SECURITY_LOGS)
    )
    job = security.start_correlate_security(
        store, *streams, TRIGGER_AVAILABLE_NOW, salts=1
    )
    job.await_termination()
    state_sizes = [
        progress.stateOperators[0].numRowsTotal
        for progress in job.queries[-1].recentProgress
    ]
    assert len(state_sizes) >= 8 and max(state_sizes) < 4 * 50
    assert read_appended(store, security.CORRELATED_REQUESTS).count() == 8 * 10
