"""Plans that train a model on the raw logs and return its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetsight.models import detectors, forecasts, templates, workloads
from fleetsight.plans.defaults import PERIOD_END, TRAIN_BEFORE
from fleetsight.sources.inputs import read_input
from fleetsight.tables import (
    APP_LOGS,
    INCIDENTS,
    METRICS,
    PRODUCTION_LOGS,
    ROLLOUT_LOGS,
    SECURITY_LOGS,
    Table,
)


def learn_brute_force(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score the probability of a fast or slow brute-force attack per server, IP and minute."""
    events = read_input(spark, data_dir, SECURITY_LOGS)
    incidents = read_input(spark, data_dir, INCIDENTS)
    return detectors.learn_brute_force(events, incidents, train_before)


def learn_spike_readings(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score the probability that each reading is part of a true spike."""
    metrics = read_input(spark, data_dir, METRICS)
    incidents = read_input(spark, data_dir, INCIDENTS)
    return detectors.learn_spike_readings(metrics, incidents, train_before)


def learn_crash_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score each session's crash probability from its first 30 minutes."""
    metrics = read_input(spark, data_dir, METRICS)
    incidents = read_input(spark, data_dir, INCIDENTS)
    return detectors.learn_crash_risk(metrics, incidents, train_before)


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, start: datetime = PERIOD_END
) -> DataFrame:
    """Forecast hourly request counts per server for the next week."""
    return forecasts.forecast_hourly_traffic(
        read_input(spark, data_dir, APP_LOGS), start
    )


def forecast_disk_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disk's growth rate and the time until its usage becomes critical."""
    return forecasts.forecast_disk_growth(read_input(spark, data_dir, METRICS))


def cluster_session_loads(
    spark: SparkSession, data_dir: str, profiles: int = 5
) -> DataFrame:
    """Cluster sessions into load profiles for capacity planning."""
    return workloads.cluster_session_loads(
        read_input(spark, data_dir, METRICS), profiles
    )


def metric_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its deviation from its server's baseline."""
    return workloads.score_metric_anomalies(read_input(spark, data_dir, METRICS))


def mine_message_templates(
    spark: SparkSession, data_dir: str, log: Table = PRODUCTION_LOGS
) -> DataFrame:
    """Extract log templates from process messages and flag new or surging templates."""
    return templates.mine_message_templates(read_input(spark, data_dir, log))


def mine_rollout_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates from a canary release's messages to identify new patterns."""
    return mine_message_templates(spark, data_dir, ROLLOUT_LOGS)
