"""Tests for memory use, recomputation and broadcasts during loads. All data is synthetic."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from fleetsight.jobs import loading
from fleetsight.operators import key_sets
from fleetsight.operators.validation import get_valid_rows, judge_log
from fleetsight.sources import workspace
from fleetsight.sources.files import SharedPath
from fleetsight.sources.parquet_tables import BatchTable
from fleetsight.tables import APP_LOGS
from tests.builders import values


def test_key_bitmap_lookup_does_not_broadcast(rows):
    bitmaps = key_sets.build_key_bitmap(
        rows(APP_LOGS, {}, {}, {"app_log_id": 70}), "app_log_id"
    )
    lookup_keys = rows(APP_LOGS, *({"app_log_id": key} for key in (2, 3, 70, 70, 200)))
    matched_keys = key_sets.find_keys_in_bitmaps(bitmaps, lookup_keys, "app_log_id")
    assert sorted(row.app_log_id for row in matched_keys.collect()) == [2, 70]
    assert (
        "Broadcast" not in matched_keys._jdf.queryExecution().executedPlan().toString()
    )


def test_stored_key_lookup_is_materialized_once_and_cleaned_up(
    spark, store, rows, tmp_path, monkeypatch
):
    scratch_dir = SharedPath(spark, str(tmp_path / "scratch"))
    monkeypatch.setattr(
        workspace, "_new_folder", lambda _: scratch_dir / uuid.uuid4().hex
    )
    files_read = []

    def validation_spy(df, table, servers, stored_keys):
        files_read.extend([] if stored_keys is None else stored_keys.inputFiles())
        return judge_log(df, table, servers, stored_keys)

    monkeypatch.setattr(loading, "judge_log", validation_spy)
    first_df = rows(APP_LOGS, {})
    second_df = rows(APP_LOGS, {}, {})
    loading.load_batches(
        store, {"first": {APP_LOGS: first_df}, "second": {APP_LOGS: second_df}}
    )
    assert scratch_dir.names("*") == []
    assert values(store.log(APP_LOGS).read(), "app_log_id") == [1, 2]
    assert files_read and not any("_keys=" in file for file in files_read)


@pytest.mark.parametrize("strangers", [1, 50])
def test_batch_is_stored_and_quarantined_without_caching(
    store, rows, monkeypatch, strangers
):
    unknown_ids = [*range(100, 100 + strangers), None]
    requests = rows(
        APP_LOGS, {}, {"status_code": 7}, *({"server_id": n} for n in unknown_ids)
    )
    monkeypatch.setattr(
        type(requests), "persist", lambda *_: pytest.fail("The batch was cached")
    )
    loading.load_log(store, APP_LOGS, requests, "first", store.servers.read())

    log = store.log(APP_LOGS)
    quarantined = store.quarantine(APP_LOGS).read()
    assert values(log.read(), "server_id", "app_log_id") == [(1, 1)]
    assert (
        values(log.read([1]), "app_log_id") == [1]
        and log.read().schema == APP_LOGS.schema
    )
    assert values(quarantined, "server_id") == [1, *unknown_ids]
    assert values(quarantined.filter("server_id = 1"), "reasons") == [
        ["status_code:out_of_range"]
    ]
    assert not list(Path(str(log.path)).glob("_draft*"))


def test_batch_is_not_committed_when_quarantine_write_fails(store, rows, monkeypatch):
    def failing_append(*_) -> None:
        raise OSError("The disk is full")

    batches = {"first": {APP_LOGS: rows(APP_LOGS, {}, {"status_code": 7})}}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "append", failing_append)
        loading.load_batches(store, batches)
    assert store.log(APP_LOGS).read().isEmpty()

    loading.load_batches(store, batches)
    assert values(store.log(APP_LOGS).read(), "app_log_id") == [1]
    assert values(store.quarantine(APP_LOGS).read(), "app_log_id") == [2]
    assert not list(Path(str(store.log(APP_LOGS).path)).glob("_draft*"))


def test_partition_count_scales_with_row_count_not_input_splits(
    store, rows, monkeypatch
):
    monkeypatch.setattr(
        "fleetsight.operators.validation._ROWS_PER_TASK", 10, raising=False
    )
    validated = judge_log(
        rows(APP_LOGS, *[{}] * 200).coalesce(1), APP_LOGS, store.servers.read()
    )
    assert validated.rdd.getNumPartitions() == 20
    assert values(get_valid_rows(validated), "app_log_id") == list(range(1, 201))


def test_deduplication_distinguishes_keys_with_hash_collisions(store, rows):
    keys = [
        (1, -(2**63)),
        (1, 5),
        (1, 1 << 32),
        (2, 2 << 32),
        (2, (3 << 32) + 5),
        (2, 2**63 - 1),
    ]
    duplicated = rows(
        APP_LOGS, *({"server_id": s, "app_log_id": n} for s, n in keys * 2)
    )
    validated = judge_log(duplicated, APP_LOGS, store.servers.read())
    assert values(get_valid_rows(validated), "server_id", "app_log_id") == keys
