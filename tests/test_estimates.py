"""Tests that sketch and sampling estimates stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetsight.plans import health, maintenance, traffic
from fleetsight.reports.traffic import downsample_requests
from fleetsight.sources.inputs import read_input
from fleetsight.tables import APP_LOGS, CPU, DISK, MEMORY, TEMPERATURE
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_to_exact(approx_df, exact_sql, data_dir):
    """Assert that approximate client counts are within 3% of the exact SQL result.

    Both results must have two key columns, an exact request count and a distinct client count.
    """
    exact_counts = {
        tuple(row.values())[:3]: row["clients"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    approx_counts = {tuple(row[:3]): row.approx_clients for row in approx_df.collect()}
    assert approx_counts.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert abs(approx_counts[key] - exact_count) <= 0.03 * exact_count


def test_approx_daily_clients_within_error_bound(spark, data_dir):
    exact_sql = """
        SELECT server_id, app_timestamp::DATE, count(*), count(DISTINCT lower(client_ip)) AS clients
        FROM app_logs WHERE client_ip IS NOT NULL AND app_timestamp IS NOT NULL GROUP BY ALL
    """
    assert_close_to_exact(
        traffic.approx_distinct_clients(spark, data_dir), exact_sql, data_dir
    )


def test_approx_weekly_clients_within_error_bound(spark, data_dir):
    exact_sql = """
        WITH visits AS (
            SELECT location, app_timestamp::DATE AS visited, lower(client_ip) AS client
            FROM app_logs JOIN servers USING (server_id) WHERE client_ip IS NOT NULL)
        SELECT location, last_day, count(*), count(DISTINCT client) AS clients
        FROM (SELECT DISTINCT location, visited AS last_day FROM visits)
        JOIN visits USING (location)
        WHERE last_day - visited BETWEEN 0 AND 6 GROUP BY ALL
    """
    assert_close_to_exact(
        traffic.approx_weekly_clients(spark, data_dir), exact_sql, data_dir
    )


def test_approx_percentiles_within_rank_error_bound(spark, data_dir):
    columns = {"cpu": CPU, "memory": MEMORY, "disk": DISK, "temperature": TEMPERATURE}
    by_server = (
        run_sql("FROM server_metrics", data_dir).to_pandas().groupby("server_id")
    )
    percentiles = health.approx_resource_percentiles(spark, data_dir).collect()
    assert len(percentiles) == len(columns) * by_server.ngroups
    for row in percentiles:
        observed = (
            by_server.get_group(row.server_id)[columns[row.measure]]
            .dropna()
            .astype(float)
        )
        assert row.value_count == len(observed)
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert np.any(observed == estimate)
            assert np.mean(observed < estimate) <= quantile + 0.005
            assert np.mean(observed <= estimate) >= quantile - 0.005


def test_downsampling_keeps_all_errors_and_samples_by_client(spark, data_dir):
    requests = run_sql("FROM app_logs", data_dir).to_pandas()
    eligible = requests[(requests.status_code < 400) & requests.client_ip.notna()]
    client_counts = eligible.client_ip.str.lower().value_counts()

    sampled = maintenance.thin_request_log(spark, data_dir).toArrow().to_pandas()
    sampled_counts = sampled[sampled.weight == 10].client_ip.str.lower().value_counts()
    assert (sampled.weight == 1).sum() == len(requests) - len(eligible)
    assert sampled_counts.to_dict() == client_counts[sampled_counts.index].to_dict()
    assert abs(len(sampled_counts) - len(client_counts) / 10) <= 1 + 1.5 * math.sqrt(
        len(client_counts)
    )


def test_downsampling_is_independent_of_other_rows(spark, sample_dir):
    requests = read_input(spark, sample_dir, APP_LOGS)
    actual = downsample_requests(requests.where("server_id = 2").repartition(5))
    expected = downsample_requests(requests).where("server_id = 2")
    assert actual.count() == expected.count() and actual.exceptAll(expected).isEmpty()
