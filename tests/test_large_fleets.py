"""Tests for fleets too large for one partition directory per server. All data is synthetic."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetsight.functions.clock import DAY
from fleetsight.jobs import loading, retention
from fleetsight.plans import sql
from fleetsight.plans.catalog import get_all_plans
from fleetsight.sources import workspace
from fleetsight.sources.files import SharedPath
from fleetsight.sources.store import LogStore
from fleetsight.tables import APP_LOGS, LOGS, SERVERS
from tests.awkward_fleet import generate_edge_case_fleet
from tests.builders import time_at, values, write_tables
from tests.comparison import assert_matches_sql

SERVER_IDS = list(range(1, 201))
STORE_WRITING_PLANS = [
    "maintain_log_store",
    "backfill_then_stream",
    "resume_interrupted_load",
    "stream_fleet_monitor",
    "apply_retention",
    "fleet_end_to_end_run",
    "unified_alert_table",
    "publish_report_pack",
    "lookup_server_logs",
    "stream_ingest_app_logs",
]


@pytest.fixture(scope="module")
def large_fleet_dir(tmp_path_factory) -> str:
    """Write 20 replicas of the edge-case fleet with distinct server IDs and return the path."""
    tables = generate_edge_case_fleet(seed=1)
    for table in (SERVERS, *LOGS):
        tables[table] = [
            {**record, "server_id": record["server_id"] + 1000 * replica}
            for replica in range(20)
            for record in tables[table]
        ]
    return write_tables(tmp_path_factory.mktemp("large_fleet"), tables)


@pytest.fixture
def on_every_server(rows):
    """Return a factory that builds a DataFrame with one row per server and override dict."""
    return lambda table, *overrides: rows(
        table,
        *(
            {"server_id": server_id, **fields}
            for server_id in SERVER_IDS
            for fields in overrides
        ),
    )


@pytest.fixture
def fleet_store(spark, on_every_server, tmp_path) -> LogStore:
    store = LogStore(spark, str(tmp_path / "store"))
    store.servers.insert_missing(on_every_server(SERVERS, {}))
    return store


def request_on(day: int) -> dict:
    return {
        "app_log_id": day,
        "app_timestamp": time_at(day * DAY),
        "received_at": time_at(day * DAY),
    }


def assert_no_listing_job_and_few_files(log) -> None:
    """Assert that `log` needs no file-listing job and has far fewer files per segment than servers."""
    sc = log.path.spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        files = log.read().inputFiles()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)
    assert 0 < len(files) < len(log.segments()) * len(SERVER_IDS) / 3


def test_maintained_store_has_few_files_and_needs_no_listing_job(
    fleet_store, on_every_server
):
    def load_batch(batch_id: str, *days: int) -> None:
        requests = on_every_server(APP_LOGS, *map(request_on, days))
        loading.load_batches(fleet_store, {batch_id: {APP_LOGS: requests}})

    load_batch("first", 1, 11)
    dropped = retention.maintain_store(fleet_store, time_at(40 * DAY), 30)
    load_batch("last", 1, 11)
    retention.compact_store(fleet_store)

    log = fleet_store.log(APP_LOGS)
    assert values(dropped, "server_id", "dropped_rows") == [
        (server_id, 1) for server_id in SERVER_IDS
    ]
    stored_keys = values(log.read(), "server_id", "app_log_id")
    assert stored_keys == [
        (server_id, day) for server_id in SERVER_IDS for day in (1, 11)
    ]
    assert values(fleet_store.quarantine(APP_LOGS).read(), "app_log_id") == [11] * len(
        SERVER_IDS
    )
    assert_no_listing_job_and_few_files(log)


def test_reads_servers_from_shared_and_per_server_partitions(store, rows):
    server_ids = [-(2**63), -5, *SERVER_IDS, *range(2**63 - 20, 2**63)]
    log = store.log(APP_LOGS)
    log.arrange_and_append(
        rows(APP_LOGS, *({"server_id": n} for n in [*server_ids, None])), "many"
    )
    log.arrange_and_append(rows(APP_LOGS, {"server_id": 7}, {"server_id": 900}), "few")

    assert values(log.read(), "server_id") == [*sorted([*server_ids, 7, 900]), None]
    assert values(log.read([7, 900, 901]), "server_id") == [7, 7, 900]
    for offset in range(15):
        selected_ids = [
            server_id for server_id in server_ids[offset::15] if server_id != 7
        ]
        assert values(log.read(selected_ids), "server_id") == selected_ids
    assert log.read([]).isEmpty() and log.read([8]).schema == APP_LOGS.schema
    for file in Path(str(log.path)).glob("*-many/*/*.parquet"):
        written_ids = pq.ParquetFile(file).read()["server_id"].drop_null().to_pylist()
        assert written_ids == sorted(written_ids)


@pytest.mark.parametrize("name", STORE_WRITING_PLANS)
def test_plan_limits_partition_count_for_large_fleet(
    spark, large_fleet_dir, tmp_path, monkeypatch, name
):
    scratch_dir = SharedPath(spark, str(tmp_path))
    monkeypatch.setattr(
        workspace, "_new_folder", lambda _: scratch_dir / uuid.uuid4().hex
    )
    result = get_all_plans()[name](spark, large_fleet_dir)
    if statement := sql.load_statements().get(name):
        assert assert_matches_sql(result, statement, large_fleet_dir) > 0
    else:
        assert not result.isEmpty()
    partition_counts = [
        len(list(segment.glob("*=*"))) for segment in tmp_path.glob("*/*/segment=*")
    ]
    assert 1 < max(partition_counts) <= 32
