"""Test the properties of Spark's physical plans that determine whether a report scales."""

from __future__ import annotations

import re

import pytest

from fleetsight.plans import health, production, quality, security, traffic, uptime
from fleetsight.plans.catalog import get_all_plans
from fleetsight.reports.traffic import server_status_summary
from fleetsight.tables import APP_LOGS

_REPORT_MODULES = {
    module.__name__
    for module in (health, production, quality, security, traffic, uptime)
}
REPORTS = {
    name: plan
    for name, plan in get_all_plans().items()
    if plan.__module__ in _REPORT_MODULES
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", REPORTS)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, explain, name
):
    plan = explain(REPORTS[name](spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|InPandas", plan)


def test_server_filter_prunes_partitions_and_columns(store, rows, explain):
    store.log(APP_LOGS).append(rows(APP_LOGS, {}, {"server_id": 2}), "first")
    plan = explain(server_status_summary(store.log(APP_LOGS).read(), server_id=2))
    assert re.search(r"PartitionFilters: .*\(server_id#\d+L = 2\)", plan)
    assert "ReadSchema: struct<status_code:smallint>" in plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("high_cpu_readings", "GreaterThan(cpu_utilization_pct,90"),
        ("requests_by_method", "EqualTo(server_id,2)"),
        ("production_errors", "GreaterThanOrEqual(status_code,400)"),
        ("server_cost", "LessThan(startup,2025-04-01"),
        ("check_required_values", "IsNull(startup)"),
    ],
)
def test_filters_are_pushed_down_to_parquet(spark, sample_dir, explain, name, pushed):
    assert pushed in explain(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["server_health", "requests_by_method", "check_value_ranges"]
)
def test_row_level_reports_do_not_shuffle(spark, sample_dir, explain, name):
    assert "Exchange" not in explain(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["correlate_security", "resource_spikes", "signins_after_bursts"]
)
def test_join_key_includes_time_bucket(spark, sample_dir, explain, name):
    assert re.search(r"Left keys .*_slot", explain(REPORTS[name](spark, sample_dir)))
