"""Plans that run data quality checks on the raw logs, before validation rejects any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.reports import quality
from fleetsight.sources.inputs import read_input, read_inputs
from fleetsight.tables import (
    APP_LOGS,
    CHILD_LOGS,
    LOGS,
    METRICS,
    NEW_SERVERS,
    PRODUCTION_LOGS,
    SECURITY_LOGS,
    SERVERS,
    SESSIONS,
)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in required columns."""
    return quality.check_required_values(read_inputs(spark, data_dir, LOGS))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range costs, metrics and status codes."""
    tables = (SESSIONS, METRICS, APP_LOGS, PRODUCTION_LOGS)
    return quality.check_value_ranges(read_inputs(spark, data_dir, tables))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings over their length limit and security levels outside the five allowed."""
    tables = (APP_LOGS, SECURITY_LOGS, PRODUCTION_LOGS)
    return quality.check_domains(read_inputs(spark, data_dir, tables))


def check_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row IDs and whether their content differs."""
    return quality.check_key_collisions(read_inputs(spark, data_dir, LOGS))


def check_unknown_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report servers that appear in the logs but not in the registry."""
    return quality.check_unknown_servers(
        read_inputs(spark, data_dir, LOGS),
        read_input(spark, data_dir, SERVERS),
        read_input(spark, data_dir, NEW_SERVERS),
    )


def check_session_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows that reference a missing session."""
    return quality.check_session_links(
        read_inputs(spark, data_dir, CHILD_LOGS), read_input(spark, data_dir, SESSIONS)
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the row ID sequences."""
    return quality.missing_id_ranges(read_inputs(spark, data_dir, CHILD_LOGS))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag, to help choose streaming watermark delays."""
    return quality.delivery_lag_report(read_inputs(spark, data_dir, CHILD_LOGS))
