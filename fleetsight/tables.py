"""Fleet table definitions: columns, types, keys and row constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

SESSION_KEY = ("server_id", "log_id")

# Resource metric column names.
CPU = "cpu_utilization_pct"
MEMORY = "memory_space_usage_mb"
DISK = "disk_space_usage_mb"
TEMPERATURE = "temperature_c"

# Security event levels, in ascending order of severity.
SECURITY_LEVELS = ("Low", "Medium", "High", "Suspicious", "Blocked")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Ranges are inclusive; lengths are measured in code points."""

    name: str
    type: DataType
    required: bool = True
    minimum: int | None = None
    maximum: int | None = None
    max_length: int | None = None
    levels: tuple[str, ...] = ()
    case: Literal["lower", "upper"] | None = None
    whole_seconds: bool = False
    defaults_to_now: bool = False
    unique: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. `time` is the name of the event-time column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    time: str | None = None

    @classmethod
    def of(
        cls,
        name: str,
        key: tuple[str, ...] = (),
        time: str | None = None,
        **column_types: DataType,
    ) -> Table:
        """Define a derived table with column types but no constraints."""
        fields = tuple(
            Field(column, data_type, required=False)
            for column, data_type in column_types.items()
        )
        return cls(name, fields, key, time)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def content(self) -> list[str]:
        """The columns reported by a server, excluding the `received_at` timestamp."""
        return [name for name in self.columns if name != RECEIVED_AT.name]

    @property
    def row_id(self) -> str:
        """The name of the ID column that increments per server."""
        return self.key[-1]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def with_fields(self, *fields: Field) -> Table:
        return replace(self, fields=self.fields + fields)


SERVER_ID = Field("server_id", BIGINT)
LOG_ID = Field("log_id", BIGINT)
RECEIVED_AT = Field("received_at", TIME, defaults_to_now=True)
CLIENT_IP = Field("client_ip", TEXT, max_length=45, case="lower")
EVENT_TYPE_ID = Field("event_type_id", BIGINT)
END_POINT = Field("end_point", TEXT, max_length=255)
STATUS_CODE = Field("status_code", ShortType(), minimum=100, maximum=599)

_SERVER_DETAILS = (
    SERVER_ID,
    Field("ip_address", TEXT, max_length=45, unique=True),
    Field("log_format", TEXT, max_length=50),
    Field("location", TEXT, max_length=100),
)

SERVERS = Table(
    "servers",
    (*_SERVER_DETAILS, Field("last_seen", TIME, required=False)),
    key=("server_id",),
)

NEW_SERVERS = Table("new_servers", (*_SERVER_DETAILS, RECEIVED_AT), key=("server_id",))

EVENT_TYPES = Table(
    "event_types",
    (EVENT_TYPE_ID, Field("event_name", TEXT, max_length=100, unique=True)),
    key=("event_type_id",),
)

SESSIONS = Table(
    "server_sessions",
    (
        SERVER_ID,
        LOG_ID,
        Field("startup", TIME, whole_seconds=True),
        Field("shutdown", TIME, required=False, whole_seconds=True),
        Field("cost", DecimalType(15, 2), required=False, minimum=0),
        RECEIVED_AT,
    ),
    key=SESSION_KEY,
    time="startup",
)


def _define_child_log(name: str, row_id: str, time: str, *fields: Field) -> Table:
    """Define a log table whose rows reference a session by (server_id, log_id)."""
    common_fields = (
        SERVER_ID,
        Field(row_id, BIGINT),
        LOG_ID,
        Field(time, TIME, whole_seconds=True),
    )
    return Table(
        name,
        (*common_fields, *fields, RECEIVED_AT),
        key=("server_id", row_id),
        time=time,
    )


METRICS = _define_child_log(
    "server_metrics",
    "metric_id",
    "metric_timestamp",
    Field(TEMPERATURE, DecimalType(5, 2), minimum=-50, maximum=150),
    Field(DISK, BIGINT, minimum=0),
    Field(MEMORY, BIGINT, minimum=0),
    Field(CPU, DecimalType(5, 2), minimum=0, maximum=100),
)

APP_LOGS = _define_child_log(
    "app_logs",
    "app_log_id",
    "app_timestamp",
    CLIENT_IP,
    Field("http_method", TEXT, max_length=10, case="upper"),
    EVENT_TYPE_ID,
    END_POINT,
    STATUS_CODE,
)

SECURITY_LOGS = _define_child_log(
    "security_logs",
    "sec_log_id",
    "sec_timestamp",
    CLIENT_IP,
    Field("security_level", TEXT, levels=SECURITY_LEVELS),
    EVENT_TYPE_ID,
    END_POINT,
)

PRODUCTION_LOGS = _define_child_log(
    "production_logs",
    "prod_log_id",
    "prod_timestamp",
    Field("developer_id", BIGINT),
    Field("process_id", BIGINT),
    STATUS_CODE,
    Field("message", TEXT, max_length=500),
)

# Logs from processes running a canary release. Not persisted in the store.
ROLLOUT_LOGS = replace(PRODUCTION_LOGS, name="rollout_logs")

CHILD_LOGS = (METRICS, APP_LOGS, SECURITY_LOGS, PRODUCTION_LOGS)
LOGS = (SESSIONS, *CHILD_LOGS)

ALERTS = Table(
    "alerts",
    (
        Field("alert_id", BIGINT),
        SERVER_ID,
        Field("alert_type", TEXT, max_length=50),
        replace(CLIENT_IP, required=False),
        Field("detected_at", TIME, required=False, defaults_to_now=True),
        Field("details", TEXT, max_length=500),
        # ID of the triggering security event, for alerts raised by a single event.
        Field("sec_log_id", BIGINT, required=False),
    ),
    key=("alert_id",),
)

HOURLY_ROLLUP = Table(
    "hourly_rollup",
    (
        SERVER_ID,
        Field("hour_bucket", TIME),
        Field("request_count", BIGINT),
        Field("error_count", BIGINT),
        Field("last_refreshed", TIME, required=False, defaults_to_now=True),
        # The first and last incremental runs that added to the row; null after it is recomputed.
        Field("first_run", IntegerType(), required=False),
        Field("last_run", IntegerType(), required=False),
    ),
    key=("server_id", "hour_bucket"),
    time="hour_bucket",
)

# Exports from a previous installation, used to bootstrap a new store.
STORED_ALERTS = replace(ALERTS, name="stored_alerts")
STORED_ROLLUP = replace(HOURLY_ROLLUP, name="stored_rollup")

SHARD_REQUESTS = Table(
    "shard_requests",
    tuple(
        Field(name, TEXT)
        for name in ("shard_name", *APP_LOGS.content)
        if name != "server_id"
    ),
)

INCIDENTS = Table(
    "incidents",
    (
        Field("kind", TEXT),
        SERVER_ID,
        replace(CLIENT_IP, required=False),
        replace(LOG_ID, required=False),
        Field("incident_at", TIME),
    ),
)
