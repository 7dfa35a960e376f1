"""Tests that models are accurate on held-out data and free of data leakage."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, reverse

from fleetsight.functions.clock import DAY, HOUR, timestamp_literal
from fleetsight.models import detectors, forecasts, templates, workloads
from fleetsight.plans import fleet, models
from fleetsight.plans.defaults import TRAIN_BEFORE
from fleetsight.sources.inputs import read_input
from fleetsight.tables import (
    APP_LOGS,
    CPU,
    INCIDENTS,
    MEMORY,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SESSION_KEY,
    TEMPERATURE,
)
from tests.builders import time_at, values
from tests.comparison import assert_matches_sql, run_sql

# Reference SQL for each detector's expected cases and labels when the training set is empty.
ALL_CASES_SQL = {
    "learn_brute_force": """
        SELECT *, EXISTS (
            FROM incidents WHERE kind = 'brute_force' AND server_id = c.server_id
            AND lower(client_ip) = c.client_ip AND incident_at >= minute_start - INTERVAL 10 MINUTE
            AND incident_at < minute_start + INTERVAL 1 MINUTE) AS is_attack
        FROM (SELECT DISTINCT server_id, lower(client_ip) AS client_ip,
                     date_trunc('minute', sec_timestamp) AS minute_start FROM security_logs) AS c
        WHERE COLUMNS(*) IS NOT NULL
    """,
    "learn_spike_readings": """
        SELECT *, EXISTS (
            FROM incidents WHERE kind = 'spike' AND server_id = c.server_id AND log_id = c.log_id
            AND abs(epoch_us(incident_at) - epoch_us(metric_timestamp)) < 300000000) AS is_spike
        FROM (SELECT DISTINCT server_id, log_id, metric_timestamp FROM server_metrics) AS c
        WHERE COLUMNS(*) IS NOT NULL
    """,
    "learn_crash_risk": """
        SELECT *, EXISTS (
            FROM incidents WHERE kind = 'crash' AND server_id = c.server_id
            AND log_id = c.log_id) AS crashed
        FROM (SELECT server_id, log_id, min(metric_timestamp) AS first_reading
              FROM server_metrics GROUP BY ALL) AS c
        WHERE COLUMNS(*) IS NOT NULL
    """,
}


def compute_roc_auc(scored) -> float:
    cases = scored.toArrow().to_pandas()
    is_positive = cases.iloc[:, -2]
    assert cases.score.between(0, 1).all()
    mean_rank = cases.score.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def collect_scores_by_case(scored) -> dict:
    return {tuple(row[:-2]): row.score for row in scored.collect()}


@pytest.mark.parametrize(
    "name, least_area",
    [
        ("learn_brute_force", 0.95),
        ("learn_spike_readings", 0.93),
        ("learn_crash_risk", 0.75),
    ],
)
def test_detectors_meet_min_auc_on_held_out_data(
    spark, large_sample_dir, name, least_area
):
    assert compute_roc_auc(getattr(models, name)(spark, large_sample_dir)) >= least_area


@pytest.mark.parametrize("name", ALL_CASES_SQL)
def test_all_edge_cases_are_labelled_and_scored(spark, awkward_dir, name):
    scored = getattr(models, name)(
        spark, awkward_dir, train_before=datetime(2000, 1, 1)
    )
    assert_matches_sql(scored.drop("score"), ALL_CASES_SQL[name], awkward_dir)
    assert set(values(scored, "score")) == {0.5}


def test_brute_force_scores_ignore_future_data_and_literal_ip_values(spark, sample_dir):
    events = read_input(spark, sample_dir, SECURITY_LOGS)
    incidents = read_input(spark, sample_dir, INCIDENTS)
    cutoff = timestamp_literal(datetime(2025, 3, 30))
    reversed_ip = reverse("client_ip")

    full_scores = detectors.learn_brute_force(events, incidents, TRAIN_BEFORE)
    masked_scores = detectors.learn_brute_force(
        events.where(col("sec_timestamp") < cutoff).withColumn(
            "client_ip", reversed_ip
        ),
        incidents.where(
            col("incident_at") < timestamp_literal(TRAIN_BEFORE)
        ).withColumn("client_ip", reversed_ip),
        TRAIN_BEFORE,
    )
    expected = collect_scores_by_case(full_scores.where(col("minute_start") < cutoff))
    assert collect_scores_by_case(
        masked_scores.withColumn("client_ip", reversed_ip)
    ) == pytest.approx(expected)


def test_crash_scores_ignore_metrics_after_first_30_minutes(spark, sample_dir):
    metrics = read_input(spark, sample_dir, METRICS)
    incidents = read_input(spark, sample_dir, INCIDENTS)
    session_starts = metrics.groupBy(*SESSION_KEY).agg(
        F.min("metric_timestamp").alias("began")
    )
    early_metrics = metrics.join(session_starts, list(SESSION_KEY)).where(
        "metric_timestamp <= began + INTERVAL 30 MINUTE"
    )
    expected = collect_scores_by_case(
        detectors.learn_crash_risk(metrics, incidents, TRAIN_BEFORE)
    )
    actual = collect_scores_by_case(
        detectors.learn_crash_risk(early_metrics, incidents, TRAIN_BEFORE)
    )
    assert actual == pytest.approx(expected)


def test_traffic_forecast_beats_seasonal_naive_and_mean_baselines(
    spark, large_sample_dir
):
    requests = run_sql(
        "SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket FROM app_logs",
        large_sample_dir,
    ).to_pandas()
    hours = pd.date_range("2025-03-01", "2025-04-07 23:00", freq="h")
    actual = pd.crosstab(requests.hour_bucket, requests.server_id).reindex(
        hours, fill_value=0
    )
    train = actual.to_numpy()[:-168]
    holdout = actual.to_numpy()[-168:]

    forecast = (
        models.forecast_hourly_traffic(spark, large_sample_dir).toArrow().to_pandas()
    )
    predicted = forecast.pivot(index="hour_bucket", columns="server_id").to_numpy()
    predictions = predicted, train[-168:], train.mean(axis=0)
    model_sse, *baseline_sses = (np.sum((pred - holdout) ** 2) for pred in predictions)
    assert model_sse <= 0.85 * min(baseline_sses)


def test_forecast_captures_daily_seasonality_and_ignores_future_data(rows):
    timestamps = [time_at(-day * DAY + HOUR) for day in (1, 2, 3)] + [
        time_at(0),
        time_at(DAY),
        None,
    ]
    requests = [{"app_timestamp": ts} for ts in timestamps]
    requests.append({"server_id": 2, "app_timestamp": datetime(1970, 1, 1)})
    forecast = forecasts.forecast_hourly_traffic(rows(APP_LOGS, *requests), time_at(0))
    assert forecast.count() == 2 * 168
    nonzero = values(forecast.where("predicted_requests > 0"), *forecast.columns)
    assert nonzero == [
        (1, time_at(day * DAY + HOUR), pytest.approx(1)) for day in range(7)
    ]


def test_forecast_uses_old_history(rows):
    requests = ({"app_timestamp": time_at(-day * DAY)} for day in range(57, 157))
    forecast = forecasts.forecast_hourly_traffic(rows(APP_LOGS, *requests), time_at(0))
    nonzero = values(
        forecast.where("predicted_requests > 0"), "hour_bucket", "predicted_requests"
    )
    assert nonzero == [(time_at(day * DAY), pytest.approx(1)) for day in range(7)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_load_clusters_have_low_within_cluster_variance(spark, request, folder):
    sessions = models.cluster_session_loads(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = sessions[["avg_cpu", "avg_memory", "avg_disk"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(sessions.cluster_id).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(sq_distances.argmin(axis=1) == sessions.cluster_id) >= 0.97
    assert sq_distances.min(axis=1).sum() <= 0.5 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize("loads, profiles", [([7, 7, 7], 1), ([7, 7, 90], 2)])
def test_cluster_count_is_capped_by_distinct_loads(rows, loads, profiles):
    readings = (
        {"log_id": log_id, CPU: Decimal(load)} for log_id, load in enumerate(loads)
    )
    clustered = workloads.cluster_session_loads(rows(METRICS, *readings))
    assert len(set(values(clustered, "cluster_id"))) == profiles


def test_anomaly_scores_are_mahalanobis_distances(rows):
    def make_readings(server_id, points):
        return [
            {
                "server_id": server_id,
                CPU: Decimal(cpu),
                TEMPERATURE: Decimal(temp),
                MEMORY: memory,
            }
            for cpu, temp, memory in points.tolist()
        ]

    baseline = np.random.default_rng(0).integers(0, 50, (30, 3)) @ [
        [1, 1, 900],
        [0, 1, 0],
        [1, 0, 70],
    ]
    metrics = rows(
        METRICS,
        *make_readings(1, baseline),
        *make_readings(1, np.array([[101, 0, 0], [0, -127, 0], [0, 0, -1]])),
        {MEMORY: None},
        *make_readings(2, baseline[:29]),
        *make_readings(3, baseline * [1, 0, 1]),
        *make_readings(4, baseline[:, [0, 0, 2]]),
    )
    scored = workloads.score_metric_anomalies(metrics)
    scores = [score for _, score in values(scored, "metric_id", "anomaly_score")]
    centred = baseline - baseline.mean(axis=0)
    precision = np.linalg.inv(np.cov(baseline.T, bias=True))
    assert scores[:30] == pytest.approx(
        np.sqrt((centred @ precision * centred).sum(axis=1))
    )
    assert scores[30:] == [None] * 89


def test_mines_templates_and_flags_new_and_surging(rows):
    def make_messages(day, pattern, numbers):
        timestamps = {
            "prod_timestamp": time_at(day * DAY),
            "received_at": time_at(day * DAY),
        }
        services = ["cart", "cart", "cart", "mail", "search"]
        return [
            {"message": pattern.format(service=services[n % 5], n=n), **timestamps}
            for n in numbers
        ]

    steady_pattern = "{service} sent {n} items out"
    surging_pattern = "lease x{n} was lost"
    logs = rows(
        PRODUCTION_LOGS,
        *make_messages(0, steady_pattern, range(200)),
        *make_messages(20, steady_pattern, range(100)),
        *make_messages(0, surging_pattern, range(4)),
        *make_messages(20, surging_pattern, range(30)),
        *make_messages(20, "the disk {n} is now full\n\tat line {n}", range(5)),
        *make_messages(0, "ready", range(3)),
        {"message": None},
        {"message": " \n"},
        {"message": "ready", "prod_timestamp": time_at(9000 * DAY)},
    )
    mined = templates.mine_message_templates(logs)
    assert values(mined, "template", "line_count", "is_new", "is_surging") == [
        ("<*> sent <*> items out", 300, False, False),
        ("at line <*>", 5, True, False),
        ("lease <*> was lost", 34, False, True),
        ("ready", 4, False, False),
        ("the disk <*> is now full", 5, True, False),
    ]


def test_multiple_low_cardinality_parameters_yield_single_template(rows):
    param_values = [
        "cart mail search",
        "north south west",
        "red green blue",
        "fast slow late",
    ]
    combinations = product(*map(str.split, param_values))
    logs = rows(
        PRODUCTION_LOGS,
        *({"message": " ".join([*tokens, "moved"])} for tokens in combinations),
    )
    assert values(templates.mine_message_templates(logs), "template") == [
        "<*> <*> <*> <*> moved"
    ]


def test_recovers_rollout_log_templates(spark, sample_dir):
    # Service, region and release track names that appear in the sample messages.
    names_regex = (
        "tallyd|parcel-router|quotebook|shelf-index|mailspool|tillgate|thumbnailer|ledger-sync|"
        "brackwater|eastmere|fennhollow|highcairn|l\u00f6vdal|amber|teal|violet"
    )
    param_regex = re.compile(f".*[0-9@/].*|({names_regex})[:,]?")
    logs = run_sql(
        "SELECT message FROM rollout_logs WHERE message NOT NULL", sample_dir
    )
    expected = Counter(
        " ".join(
            templates.WILDCARD if param_regex.fullmatch(token) else token
            for token in line.split()
        )
        for message in logs["message"].to_pylist()
        for line in filter(str.strip, message.lower().split("\n"))
    )
    mined = models.mine_rollout_templates(spark, sample_dir)
    assert dict(values(mined, "template", "line_count")) == expected


def test_templates_count_all_lines_and_match_their_examples(spark, awkward_dir):
    logs = run_sql(
        "SELECT message FROM production_logs WHERE message NOT NULL", awkward_dir
    )
    lines = [
        line for message in logs["message"].to_pylist() for line in message.split("\n")
    ]
    mined = models.mine_message_templates(spark, awkward_dir).collect()
    assert sum(row.line_count for row in mined) == sum(
        bool(line.strip()) for line in lines
    )
    for row in mined:
        for template_token, token in zip(
            row.template.split(), row.example.lower().split(), strict=True
        ):
            assert template_token in (token, templates.WILDCARD)


def test_dependency_ranks_match_exact_pagerank(spark, sample_dir):
    calls = run_sql(
        """SELECT caller.server_id AS source, called.server_id AS target
           FROM app_logs AS called JOIN servers AS caller ON lower(client_ip) = lower(ip_address)
           WHERE source <> target""",
        sample_dir,
    ).to_pandas()
    ranks = (
        fleet.server_dependency_rank(spark, sample_dir)
        .toPandas()
        .set_index("server_id")
    )
    call_counts = pd.crosstab(calls.source, calls.target)
    weights = call_counts.reindex(
        index=ranks.index, columns=ranks.index, fill_value=0
    ).to_numpy()
    assert weights.sum() > 0 and list(ranks.calls_received) == list(weights.sum(axis=0))

    adjacency = weights + (weights.sum(axis=1, keepdims=True) == 0)
    damped_transition = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(ranks)) - damped_transition, np.full(len(ranks), 0.15 / len(ranks))
    )
    assert ranks.score.to_numpy() == pytest.approx(expected)
