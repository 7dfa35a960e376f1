"""Plans for fleet-wide pipelines and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetsight.jobs import fleet, publishing
from fleetsight.plans.defaults import PERIOD_END, PERIOD_START, RUN_TIME
from fleetsight.plans.stores import FIRST_BATCH, create_store_with_logs
from fleetsight.reports import activity, dependencies, scoring
from fleetsight.sources.inputs import read_input, read_inputs
from fleetsight.sources.workspace import Workspace
from fleetsight.tables import (
    APP_LOGS,
    INCIDENTS,
    LOGS,
    METRICS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SERVERS,
)


def fleet_end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Load all inputs into a store, run maintenance and summarize its contents per server."""
    store_root = store_root or str(Workspace(spark).root)
    store = fleet.run_fleet_pipeline(spark, data_dir, store_root, FIRST_BATCH, now)
    status = fleet.get_fleet_status(store).drop("requests", "alerted_bursts")
    return fleet.count_rows_by_server(store).join(status, "server_id")


def publish_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Validate the logs, write the thirteen standard reports and return their sizes."""
    store = create_store_with_logs(spark, data_dir, *LOGS)
    output_dir = output_dir or str(store.root / "reports")
    return publishing.publish_report_pack(store, output_dir, start, end)


def server_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per server and day with the key metric from each log."""
    return activity.server_daily_scorecard(
        read_inputs(spark, data_dir, LOGS), read_input(spark, data_dir, SERVERS)
    )


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's activity and cost."""
    return activity.session_activity(read_inputs(spark, data_dir, LOGS))


def score_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detection rule's recall and precision against the labelled incidents."""
    detections = scoring.run_detection_rules(
        read_input(spark, data_dir, SECURITY_LOGS),
        read_input(spark, data_dir, METRICS),
        read_input(spark, data_dir, PRODUCTION_LOGS),
    )
    labels = scoring.build_incident_labels(read_input(spark, data_dir, INCIDENTS))
    return scoring.score_detections(detections, labels)


def outage_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servers that would be affected by an outage of the busiest server."""
    return dependencies.outage_blast_radius(
        read_input(spark, data_dir, APP_LOGS), read_input(spark, data_dir, SERVERS)
    )


def server_dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servers by how heavily other servers depend on them."""
    return dependencies.server_dependency_rank(
        read_input(spark, data_dir, APP_LOGS), read_input(spark, data_dir, SERVERS)
    )
