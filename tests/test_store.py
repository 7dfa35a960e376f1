"""Test Parquet tables, the log store and temporary workspaces."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fleetsight.functions.clock import HOUR, WEEK
from fleetsight.jobs.fleet import count_rows_by_table
from fleetsight.jobs.registry import create_store
from fleetsight.sources.files import SharedPath
from fleetsight.sources.seeds import seed_dimensions
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import Workspace, get_shared_dir
from fleetsight.tables import APP_LOGS, HOURLY_ROLLUP, METRICS
from tests.builders import time_at, values


def make_hourly_row(seconds, request_count):
    return {
        "hour_bucket": time_at(seconds),
        "request_count": request_count,
        "error_count": 0,
    }


def test_new_store_has_nine_tables_with_expected_schemas(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    for _ in range(2):
        create_store(store, *seed_dimensions(spark))
    assert values(count_rows_by_table(store), "row_count") == [0] * 7 + [3, 8]
    for stored_table in store.tables():
        assert stored_table.read().schema == stored_table.table.schema


def test_create_raises_on_schema_mismatch(store):
    store.log(APP_LOGS).create()
    with pytest.raises(ValueError, match="other columns"):
        store.log(replace(METRICS, name=APP_LOGS.name)).create()


def test_read_by_server_scans_only_matching_partitions(store, rows):
    log = store.log(APP_LOGS)
    log.arrange_and_append(
        rows(APP_LOGS, *({"server_id": n} for n in (1, 2, 2, 3))), "first"
    )
    assert all("/server_id=2/" in file for file in log.read([2]).inputFiles())
    assert values(log.read([2]), "app_log_id") == [2, 3]
    assert values(log.read([3, 1, 9]), "server_id") == [1, 3]
    assert log.read().count() == 4
    assert log.read([9]).isEmpty() and log.read([9]).schema == APP_LOGS.schema


def test_append_overwrites_batch_with_same_name(store, rows):
    log = store.log(APP_LOGS)
    for batch in ("01", "1", "01"):
        log.append(rows(APP_LOGS, {}), batch)
    assert values(log.scan(), "batch") == ["01", "1"]
    assert log.has_batch("01") and not log.has_batch("2")


def test_upsert_does_not_rewrite_existing_files(store, rows):
    rollup = store.hourly_rollup
    rollup.upsert(
        rows(
            HOURLY_ROLLUP,
            make_hourly_row(-WEEK, 1),
            make_hourly_row(0, 2),
            make_hourly_row(HOUR, 3),
        )
    )
    files_before = set(rollup.read().inputFiles())
    rollup.upsert(
        rows(HOURLY_ROLLUP, make_hourly_row(HOUR, 30), make_hourly_row(2 * HOUR, 40))
    )
    assert values(rollup.read(), "request_count") == [1, 2, 30, 40]
    assert files_before < set(rollup.read().inputFiles())


def test_repeated_upserts_trigger_segment_compaction(store, rows):
    rollup = store.hourly_rollup
    for count in range(1, 9):
        rollup.upsert(
            rows(
                HOURLY_ROLLUP,
                make_hourly_row(0, -count),
                make_hourly_row(count * HOUR, count),
            )
        )
    assert values(rollup.read(), "request_count") == [-8, *range(1, 9)]
    assert len(rollup.segments()) < 4


def test_failed_upsert_leaves_table_unchanged(store, rows):
    store.hourly_rollup.upsert(rows(HOURLY_ROLLUP, make_hourly_row(0, 1)))
    failing_df = rows(HOURLY_ROLLUP, make_hourly_row(0, 2)).repartition(1)
    failing_df = failing_df.withColumn(
        "error_count", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.hourly_rollup.merge(
            rows(HOURLY_ROLLUP, make_hourly_row(0, 2)),
            lambda existing_df, _: failing_df,
        )
    assert values(store.hourly_rollup.read(), "request_count") == [1]


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "any*"])
def test_rejects_path_unsafe_batch_names(store, name):
    with pytest.raises(ValueError, match="batch name"):
        store.is_finished(name)


def test_workspace_root_is_under_shared_dir(spark):
    assert str(Workspace(spark).root).startswith(get_shared_dir(spark))


def test_workspace_refuses_to_delete_paths_it_did_not_create(spark, tmp_path: Path):
    workspace = Workspace(spark)
    other_workspace = Workspace(spark)
    sibling_dir = workspace.root / ".." / Path(str(other_workspace.root)).name
    for path in (SharedPath(spark, str(tmp_path)), sibling_dir, workspace.root):
        with pytest.raises(ValueError, match="not made in this workspace"):
            workspace.discard(path)
        assert path.exists()
