"""Plans that report on security events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.reports import alerts, security
from fleetsight.sources.inputs import read_input
from fleetsight.tables import APP_LOGS, SECURITY_LOGS


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which one IP made at least three login attempts on a server."""
    return security.brute_force_bursts(read_input(spark, data_dir, SECURITY_LOGS))


def sliding_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute-force bursts across minute boundaries using a 60-second sliding window."""
    return security.sliding_brute_force(read_input(spark, data_dir, SECURITY_LOGS))


def replay_detector_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the detector's five-minute schedule and return its alerts with detection times."""
    return alerts.replay_detector_schedule(read_input(spark, data_dir, SECURITY_LOGS))


def correlate_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's requests in the ten minutes before each High security event."""
    return security.correlate_security(
        read_input(spark, data_dir, APP_LOGS),
        read_input(spark, data_dir, SECURITY_LOGS),
    )


def signins_after_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins just after a brute-force burst, which may indicate a compromise."""
    return security.signins_after_bursts(
        read_input(spark, data_dir, SECURITY_LOGS),
        read_input(spark, data_dir, APP_LOGS),
    )


def attacker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet-wide activity for each flagged IP."""
    return security.attacker_profiles(
        read_input(spark, data_dir, SECURITY_LOGS),
        read_input(spark, data_dir, APP_LOGS),
    )


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brute-force source IPs that appear to be coordinated into campaigns."""
    return security.attack_campaigns(read_input(spark, data_dir, SECURITY_LOGS))
