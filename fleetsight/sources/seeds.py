"""Default seed data for a new store created without a server registry or event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsight.tables import EVENT_TYPES, SERVERS

# Default servers: ID, IP address, log format, location and last-seen time.
SEED_SERVERS = (
    (1, "192.168.1.1", "JSON", "New York", None),
    (2, "192.168.1.2", "XML", "Mumbai", None),
    (3, "192.168.1.3", "PlainText", "Tokyo", None),
)

# Standard event types. IDs are assigned in order, starting at 1.
STANDARD_EVENT_TYPES = (
    "PAGE_VIEW",
    "LOGIN_ATTEMPT",
    "LOGIN_SUCCESS",
    "LOGIN_FAILURE",
    "API_CALL",
    "ADMIN_ACCESS",
    "FILE_DOWNLOAD",
    "FIREWALL_BLOCK",
)


def seed_dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of the default servers and the standard event types."""
    return (
        spark.createDataFrame(list(SEED_SERVERS), SERVERS.schema),
        spark.createDataFrame(
            list(enumerate(STANDARD_EVENT_TYPES, 1)), EVENT_TYPES.schema
        ),
    )
