"""Tests that batch jobs are idempotent across reruns and retries after a failure."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error

from fleetsight.functions.clock import DAY, HOUR
from fleetsight.jobs import (
    alerting,
    fleet,
    loading,
    publishing,
    quarantine,
    registry,
    retention,
    rollups,
)
from fleetsight.reports import quality
from fleetsight.reports.traffic import endpoint_hits
from fleetsight.sources.inputs import read_inputs
from fleetsight.sources.store import LogStore
from fleetsight.tables import (
    APP_LOGS,
    HOURLY_ROLLUP,
    LOGS,
    NEW_SERVERS,
    SECURITY_LOGS,
    SESSIONS,
)
from tests.builders import time_at, values


@pytest.fixture(scope="module")
def loaded_store(spark, awkward_dir, tmp_path_factory) -> LogStore:
    return fleet.run_fleet_pipeline(
        spark, awkward_dir, str(tmp_path_factory.mktemp("store")), "first"
    )


def test_every_row_is_stored_or_quarantined(spark, loaded_store, awkward_dir):
    counts = loading.reconcile_row_counts(
        loaded_store, {"first": read_inputs(spark, awkward_dir, LOGS)}
    )
    totals = values(counts, "delivered", "stored_rows", "quarantined_rows")
    assert len(totals) == len(LOGS)
    for delivered, stored, quarantined in totals:
        assert stored > 0 and quarantined > 0 and stored + quarantined == delivered


def test_fleet_pipeline_is_idempotent(spark, loaded_store, awkward_dir):
    def snapshot_store():
        return values(
            fleet.count_rows_by_table(loaded_store), "table_name", "row_count"
        ), sorted(fleet.get_fleet_status(loaded_store).collect())

    before = snapshot_store()
    fleet.run_fleet_pipeline(spark, awkward_dir, str(loaded_store.root), "first")
    assert snapshot_store() == before


def test_published_reports_are_complete_and_sorted(loaded_store, tmp_path: Path):
    period = datetime(2025, 3, 1), datetime(2025, 4, 1)
    row_counts = dict(
        publishing.publish_report_pack(loaded_store, str(tmp_path), *period).collect()
    )
    assert len(row_counts) == 13 and all(row_counts.values())
    assert row_counts == {
        path.name: pq.read_table(path).num_rows for path in tmp_path.iterdir()
    }

    files = sorted((tmp_path / "endpoint_hits").glob("*.parquet"))
    hits = pa.concat_tables(map(pq.read_table, files))
    assert hits.equals(
        hits.sort_by([("server_id", "ascending"), ("hit_count", "descending")])
    )
    assert (
        sum(hits["hit_count"].to_pylist()) == loaded_store.log(APP_LOGS).read().count()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        publishing.publish_report_pack(loaded_store, str(tmp_path), *period)


def test_retry_after_partial_failure_loads_rows_exactly_once(store, rows):
    events = rows(SECURITY_LOGS, {}, {"client_ip": None})
    requests = rows(APP_LOGS, {}, {})
    failing_df = requests.repartition(1).withColumn(
        "log_id", raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException, match="lost"):
        loading.load_batches(
            store, {"a": {SECURITY_LOGS: events, APP_LOGS: failing_df}}
        )
    assert store.log(SECURITY_LOGS).has_rows() and not store.is_finished("a")

    loading.load_batches(store, {"a": {SECURITY_LOGS: events, APP_LOGS: requests}})
    loading.load_batches(store, {"a": {SECURITY_LOGS: events, APP_LOGS: failing_df}})
    assert values(store.log(SECURITY_LOGS).read(), "sec_log_id") == [1]
    assert values(store.quarantine(SECURITY_LOGS).read(), "reasons") == [
        ["client_ip:missing"]
    ]
    assert store.log(APP_LOGS).read().count() == 2
    assert values(store.alerts.read(), "alert_id") == [1]


def test_fail_mode_writes_nothing_when_batch_has_invalid_rows(store, rows):
    inputs = {
        SESSIONS: rows(SESSIONS, {}),
        APP_LOGS: rows(APP_LOGS, {}, {"status_code": 99}),
    }
    with pytest.raises(loading.BatchRejectedError, match="status_code:out_of_range"):
        loading.load_batches(store, {"a": inputs}, on_error="fail")
    assert not store.log(SESSIONS).has_rows() and not store.log(APP_LOGS).has_rows()


def test_server_appears_in_reports_after_registration(store, rows):
    inputs = {APP_LOGS: rows(APP_LOGS, {"server_id": 4})}
    loading.load_batches(store, {"before": inputs})
    assert values(store.quarantine(APP_LOGS).read(), "reasons") == [
        ["server_id:unregistered"]
    ]

    new_servers = rows(
        NEW_SERVERS, {"server_id": 4, "ip_address": "192.0.2.4"}, {"server_id": 5}
    )
    for _ in range(2):
        registry.onboard_servers(store, new_servers, "spring")
    assert values(store.servers.read(), "server_id") == [1, 2, 4]
    assert values(store.quarantine(NEW_SERVERS).read(), "reasons") == [
        ["ip_address:taken"]
    ]

    loading.load_batches(store, {"after": inputs})
    assert values(endpoint_hits(store.log(APP_LOGS).read()), "server_id") == [4]


def test_last_seen_never_decreases(store, rows):
    for second in (50, 10):
        registry.update_last_seen(store, rows(SESSIONS, {"startup": time_at(second)}))
    assert values(store.servers.read(), "server_id", "last_seen") == [
        (1, time_at(50)),
        (2, None),
    ]


def test_replayed_open_record_does_not_overwrite_closed_session(store, rows):
    open_sessions = rows(SESSIONS, {}, {})
    closed_sessions = rows(
        SESSIONS, {"shutdown": time_at(9), "received_at": time_at(9)}
    )
    for batch_df in (open_sessions, closed_sessions, open_sessions):
        loading.upsert_sessions(store, batch_df)
    sessions = loading.current_sessions(store).read()
    assert values(sessions, "log_id", "shutdown") == [(1, time_at(9)), (2, None)]


def test_rollup_refresh_overwrites_counts_and_preserves_other_hours(store, rows):
    stale = (
        {"hour_bucket": time_at(t), "request_count": 9, "error_count": 9}
        for t in (-HOUR, 0)
    )
    store.hourly_rollup.upsert(rows(HOURLY_ROLLUP, *stale))
    requests = rows(APP_LOGS, {"status_code": 399}, {"status_code": 400})
    for _ in range(2):
        rollups.refresh_hourly_rollup(store, requests, now=time_at(DAY))
    counts = values(
        store.hourly_rollup.read(), "request_count", "error_count", "last_refreshed"
    )
    assert counts == [(2, 1, time_at(DAY)), (9, 9, None)]


def test_replayed_incremental_run_does_not_double_count(store, rows):
    for run_id in (1, 2, 2, 1):
        rollups.add_to_hourly_rollup(store, rows(APP_LOGS, {}), run_id)
    counts = values(
        store.hourly_rollup.read(), "request_count", "first_run", "last_run"
    )
    assert counts == [(2, 1, 2)]


def test_brute_force_alert_is_raised_again_only_if_burst_starts_earlier(store, rows):
    def detect(*seconds):
        events = rows(
            SECURITY_LOGS, *({"sec_timestamp": time_at(second)} for second in seconds)
        )
        return values(alerting.detect_brute_force(store, events), "alert_id", "details")

    template = "Detected {} suspicious attempts between 2025-03-09 02:00:{} and 2025-03-09 02:00:{}"
    assert detect(20, 21, 22) == [(1, template.format(3, 20, 22))]
    assert detect(20, 21, 22) == []
    assert detect(20, 21, 22, 30) == []
    assert detect(10, 20, 21, 22, 30) == [(2, template.format(5, 10, 30))]


def test_security_alert_ids_are_stable_on_batch_replay(store, rows):
    events = rows(SECURITY_LOGS, {}, {}, {"security_level": "High"})
    for batch_id in ("a", "b", "a"):
        alerts = alerting.raise_security_alerts(store, events, batch_id)
    assert values(alerts, "alert_id") == [1, 2]
    assert values(store.alerts.read(), "alert_id") == [1, 2, 3, 4]


def test_retention_rewrites_only_partially_expired_segments(store, rows):
    log = store.log(APP_LOGS)
    batches = {
        "old": [(1, time_at(-1)), (1, time_at(0)), (2, None), (3, time_at(-1))],
        "new": [(3, time_at(5))],
    }
    for batch_id, requests in batches.items():
        overrides = (
            {"server_id": server_id, "app_timestamp": ts} for server_id, ts in requests
        )
        log.append(rows(APP_LOGS, *overrides), batch_id)
    (unexpired_file,) = log.read_batch("new").inputFiles()
    assert unexpired_file not in log.expired(time_at(0)).inputFiles()

    dropped = retention.apply_retention(log, as_of=time_at(30 * DAY), keep_days=30)
    assert values(dropped, "server_id", "dropped_rows") == [(1, 1), (2, 1), (3, 1)]
    assert not list(Path(str(log.path)).glob("*/server_id=2"))
    assert values(log.read(), "server_id", "app_timestamp") == [
        (1, time_at(0)),
        (3, time_at(5)),
    ]
    assert unexpired_file in log.read().inputFiles()
    dropped_on_rerun = retention.apply_retention(
        log, as_of=time_at(30 * DAY), keep_days=30
    )
    assert values(
        retention.summarize_retention(log, dropped_on_rerun), "dropped_rows"
    ) == [0, 0]


def test_quarantined_rows_are_reprocessed_once_after_server_registration(store, rows):
    unregistered_rows = [
        {"server_id": 4},
        {"server_id": 4, "client_ip": None},
        {"server_id": 5},
    ]
    loading.load_batches(
        store, {"early": {SECURITY_LOGS: rows(SECURITY_LOGS, *unregistered_rows)}}
    )
    registry.onboard_servers(
        store, rows(NEW_SERVERS, {"server_id": 4, "ip_address": "::4"}), "a"
    )
    for batch_id in ("once", "twice"):
        quarantine.reprocess_unknown_server_rows(store, batch_id, [SECURITY_LOGS])
    assert values(store.log(SECURITY_LOGS).read(), "sec_log_id") == [1]
    assert values(store.alerts.read(), "server_id") == [4]
    assert store.quarantine(SECURITY_LOGS).read().count() == len(unregistered_rows)


def test_quarantine_summary_matches_data_quality_checks(
    spark, loaded_store, awkward_dir
):
    logs = read_inputs(spark, awkward_dir, LOGS)
    check_results = [
        quality.check_required_values(logs).withColumn("reason", lit("missing")),
        quality.check_value_ranges(logs).withColumn("reason", lit("out_of_range")),
        quality.check_domains(logs),
    ]
    expected = Counter(
        (row.table_name, f"{row.column_name}:{row.reason}")
        for violations in check_results
        for row in violations.collect()
    )
    summary = quarantine.summarize_quarantine(loaded_store).collect()
    actual = {(row.table_name, row.reason): row.row_count for row in summary}
    assert expected.items() <= actual.items()
    extra_reasons = {
        reason.split(":")[1] for _, reason in actual.keys() - expected.keys()
    }
    assert extra_reasons == {"unregistered", "repeated"}
