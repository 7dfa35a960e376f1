"""Plans that report on uptime sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetsight.plans.defaults import PERIOD_END, PERIOD_START
from fleetsight.reports import uptime
from fleetsight.sources.inputs import read_input
from fleetsight.tables import SERVERS, SESSIONS


def server_cost(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the total cost per server for the given period."""
    return uptime.server_cost(
        read_input(spark, data_dir, SESSIONS),
        read_input(spark, data_dir, SERVERS),
        start,
        end,
    )


def avg_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average uptime per server, in hours."""
    return uptime.avg_uptime(read_input(spark, data_dir, SESSIONS))


def frequent_restarts(
    spark: SparkSession, data_dir: str, more_than: int = 2
) -> DataFrame:
    """Return the days on which a server's restart count exceeded `more_than`."""
    return uptime.frequent_restarts(read_input(spark, data_dir, SESSIONS), more_than)


def server_availability(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return each server's availability and outages for the given period."""
    return uptime.server_availability(
        read_input(spark, data_dir, SESSIONS),
        read_input(spark, data_dir, SERVERS),
        start,
        end,
    )


def daily_cost_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost per site, splitting overnight sessions at midnight."""
    return uptime.daily_cost_by_location(
        read_input(spark, data_dir, SESSIONS), read_input(spark, data_dir, SERVERS)
    )
