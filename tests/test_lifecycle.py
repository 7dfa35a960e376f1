"""Store lifecycle tests covering repeated loads, failure recovery, retention and compaction."""

from __future__ import annotations
from pathlib import Path

import pytest

from fleetsight.functions.clock import DAY, HOUR
from fleetsight.jobs import loading, registry, retention, rollups
from fleetsight.jobs.fleet import get_fleet_status, run_maintenance
from fleetsight.jobs.lookups import search_logs
from fleetsight.sources.parquet_tables import ServerPartitionedTable
from fleetsight.sources.workspace import releasing_staged_tables, stage
from fleetsight.tables import APP_LOGS, METRICS, NEW_SERVERS, SERVERS, SESSIONS
from tests.builders import time_at, values


def power_cut(*arguments, **options):
    raise OSError("power cut")


@pytest.fixture
def requests(rows):
    """Return a factory that builds one request per given day, using the day as `app_log_id`."""
    return lambda *days: rows(
        APP_LOGS,
        *({"app_log_id": day, "app_timestamp": time_at(day * DAY)} for day in days),
    )


def test_key_lookup_file_count_stays_bounded_as_batches_accumulate(store, requests):
    log, file_counts = store.log(APP_LOGS), []
    for batch_id in range(50):
        log.append(requests(40 * batch_id - 100), str(batch_id))
        if batch_id in (1, 47, 48, 49):
            existing_keys = log.stored_keys(requests(-100, -99, 40 * batch_id - 100))
            assert values(existing_keys, "app_log_id") == [-100, 40 * batch_id - 100]
            assert all("/_keys=" in file for file in existing_keys.inputFiles())
            file_counts.append(len(existing_keys.inputFiles()))
    assert max(file_counts) <= file_counts[0] + 1


@pytest.mark.parametrize(
    "stopped_in", [(ServerPartitionedTable, "_note_change"), (loading, "follow_up")]
)
def test_row_is_counted_once_when_server_registers_before_load_retry(
    store, rows, monkeypatch, stopped_in
):
    loading.load_batches(
        store, {"first": {APP_LOGS: rows(APP_LOGS, {"client_ip": None})}}
    )
    batches = {"second": {APP_LOGS: rows(APP_LOGS, {}, {"server_id": 4})}}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*stopped_in, power_cut)
        loading.load_batches(store, batches)
    registry.onboard_servers(
        store, rows(NEW_SERVERS, {"server_id": 4, "ip_address": "::4"}), "a"
    )
    run_maintenance(store)
    retention.compact_store(store)
    loading.load_batches(store, batches)

    stored_count = store.log(APP_LOGS).read().count()
    assert stored_count + store.quarantine(APP_LOGS).read().count() == 3
    assert sum(values(get_fleet_status(store), "requests")) == stored_count


def test_maintenance_expires_compacts_and_releases_only_expired_keys(
    store, requests, monkeypatch
):
    batch_days = {"old": (1, 2), "mixed": (3, 10), "new": (11, 12)}
    loading.load_batches(
        store, {name: {APP_LOGS: requests(*batch_days[name])} for name in batch_days}
    )
    log = store.log(APP_LOGS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ServerPartitionedTable, "_write", power_cut)
        retention.maintain_store(store, time_at(40 * DAY), 30)
    assert log.read().count() == 6

    for expected in ([3], []):
        assert (
            values(
                retention.maintain_store(store, time_at(40 * DAY), 30), "dropped_rows"
            )
            == expected
        )
        assert values(log.read(), "app_log_id") == [10, 11, 12]
        assert len(list(Path(str(log.path)).glob("segment=*/*/*.parquet"))) == 1

    loading.write_batch(store, "new", {APP_LOGS: requests(11, 12)})
    loading.load_batches(store, {"again": {APP_LOGS: requests(1, 3, 10)}})
    assert values(log.read(), "app_log_id") == [1, 3, 10, 11, 12]
    assert values(store.quarantine(APP_LOGS).read(), "app_log_id") == [10]


def test_search_prunes_files_by_server_and_time_range(store, rows, requests, capsys):
    log = store.log(APP_LOGS)
    other_requests = rows(
        APP_LOGS, {"server_id": 2}, {"app_log_id": 7, "client_ip": "2001:db8::a"}
    )
    for batch_id, batch_df in enumerate(
        [requests(1, 3), requests(2, 4), other_requests]
    ):
        log.append(batch_df, str(batch_id))
    store.log(METRICS).append(
        rows(METRICS, {"metric_timestamp": time_at(4 * DAY)}), "0"
    )
    log.compact(rows_per_segment=5)

    time_matches = search_logs(store, 1, start=time_at(4 * DAY), end=time_at(5 * DAY))
    assert values(time_matches, "table_name", "row_id") == [
        ("app_logs", 4),
        ("server_metrics", 1),
    ]
    assert len(time_matches.inputFiles()) == 2
    ip_matches = search_logs(store, 1, address="2001:DB8::A")
    assert values(ip_matches, "row_id") == [7]
    ip_matches.explain("formatted")
    assert "EqualTo(client_ip,2001:db8::a)" in capsys.readouterr().out


def test_small_upsert_writes_only_affected_rows(store, rows):
    sessions = rows(SESSIONS, *({"server_id": n % 20} for n in range(500)))
    hourly_requests = rows(
        APP_LOGS, *({"app_timestamp": time_at(n * HOUR)} for n in range(500))
    )
    for run_id, batch_size in enumerate((500, 24), 1):
        loading.upsert_sessions(store, sessions.limit(batch_size))
        rollups.add_to_hourly_rollup(store, hourly_requests.limit(batch_size), run_id)
    for table in (loading.current_sessions(store), store.hourly_rollup):
        assert [segment.rows for segment in table.segments()] == [500, 24]
        assert table.read().count() == 500
    assert sum(values(store.hourly_rollup.read(), "request_count")) == 524


def test_sketches_keep_one_row_per_day_across_time_zones(spark, store, rows):
    original_tz = spark.conf.get("spark.sql.session.timeZone")
    monday_requests = rows(APP_LOGS, {"app_timestamp": time_at(DAY)})
    try:
        for tz in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rollups.refresh_site_sketches(store, monday_requests, rows(SERVERS, {}))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_tz)
    assert values(rollups.get_site_sketches_table(store).read(), "request_count") == [1]


def test_context_manager_deletes_only_tables_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with releasing_staged_tables():
        (inner_file,) = stage(spark.range(1).coalesce(1)).inputFiles()
    assert not Path(inner_file.removeprefix("file:")).exists() and outer_df.count() == 3
