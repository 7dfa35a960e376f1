"""Plans that report on production log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.reports import production
from fleetsight.sources.inputs import read_input
from fleetsight.tables import APP_LOGS, METRICS, PRODUCTION_LOGS, SESSIONS


def crash_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that contain a crash keyword."""
    return production.crash_messages(read_input(spark, data_dir, PRODUCTION_LOGS))


def production_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with an error status code."""
    return production.production_errors(read_input(spark, data_dir, PRODUCTION_LOGS))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by signature and return a contact for each."""
    return production.error_signatures(read_input(spark, data_dir, PRODUCTION_LOGS))


def crash_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and traffic just before each crash, and the server's restart time."""
    return production.crash_context(
        read_input(spark, data_dir, PRODUCTION_LOGS),
        read_input(spark, data_dir, METRICS),
        read_input(spark, data_dir, APP_LOGS),
        read_input(spark, data_dir, SESSIONS),
    )
