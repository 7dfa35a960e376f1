"""Test that every plan with a SQL equivalent returns the same result as its SQL statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetsight.plans import lifecycle, loading, maintenance, replays, sql
from fleetsight.plans.catalog import get_all_plans
from tests.comparison import assert_matches_sql

PLANS = get_all_plans()
STATEMENTS = sql.load_statements()

_WRITING_MODULES = {
    module.__name__ for module in (lifecycle, loading, maintenance, replays)
}
REPORTS = [
    name for name in STATEMENTS if PLANS[name].__module__ not in _WRITING_MODULES
]
CASES = [
    *((name, "awkward") for name in STATEMENTS),
    *((name, "sample") for name in REPORTS),
    *(
        (name, "empty")
        for name in [*REPORTS, "apply_retention", "stream_fleet_monitor"]
    ),
]

# Sort columns for each sorted report. A "-" prefix means descending, with nulls last.
SORT_KEYS = {
    "peak_hours": ["-total_requests"],
    "crash_messages": ["-prod_timestamp"],
    "server_cost": ["-total_cost"],
    "brute_force_bursts": ["-attempt_count"],
    "multi_server_ips": ["hour_window", "client_ip"],
    "correlate_security": ["server_id", "client_ip", "app_timestamp"],
    "session_resources": ["-avg_cpu"],
    "resource_spikes": ["server_id", "log_id", "reading_time"],
    "production_errors": ["-prod_timestamp"],
    "frequent_restarts": ["-restart_count"],
    "endpoint_hits": ["server_id", "-hit_count"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently as none saturates the cores."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}

    def compare_with_sql(name: str, dataset: str) -> int:
        result_df = PLANS[name](spark, data_dirs[dataset])
        return assert_matches_sql(result_df, STATEMENTS[name], data_dirs[dataset])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["logs"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(PLANS.keys() - STATEMENTS.keys() - {"publish_report_pack"})
)
def test_plan_without_sql_is_empty_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).isEmpty()


def is_sorted(report: pa.Table, name: str) -> bool:
    sort_order = [
        (column.lstrip("-"), "descending" if column.startswith("-") else "ascending")
        for column in SORT_KEYS[name]
    ]
    keys = report.select([column for column, _ in sort_order])
    return keys.equals(keys.sort_by(sort_order))


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_is_sorted(spark, awkward_dir, name):
    assert is_sorted(PLANS[name](spark, awkward_dir).toArrow(), name)


def test_published_reports_are_sorted(spark, awkward_dir, tmp_path):
    assert PLANS["publish_report_pack"](spark, awkward_dir, str(tmp_path)).count() == 13
    for name in SORT_KEYS:
        files = sorted((tmp_path / name).glob("*.parquet"))
        assert is_sorted(pa.concat_tables(map(pq.read_table, files)), name)


@pytest.mark.parametrize("name, logs", CASES)
def test_plan_matches_sql(comparisons, name, logs):
    row_count = comparisons[name, logs].result()
    assert row_count > 0 or logs == "empty"
