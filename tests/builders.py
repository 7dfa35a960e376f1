"""Helpers for building small test tables. All values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetsight.tables import (
    CPU,
    DISK,
    LOGS,
    MEMORY,
    STORED_ALERTS,
    STORED_ROLLUP,
    Table,
)

# Start of the hour skipped by the daylight saving transition in America/New_York.
START = datetime(2025, 3, 9, 2)

_VALID_VALUES = {
    "server_id": 1,
    "log_id": 1,
    "ip_address": "192.0.2.1",
    "log_format": "json",
    "location": "North",
    "startup": START,
    "metric_timestamp": START,
    "app_timestamp": START,
    "sec_timestamp": START,
    "prod_timestamp": START,
    "received_at": START,
    "temperature_c": Decimal(40),
    DISK: 1000,
    MEMORY: 1000,
    CPU: Decimal(10),
    "client_ip": "198.51.100.7",
    "http_method": "GET",
    "event_type_id": 1,
    "event_name": "VIEW",
    "end_point": "/login",
    "status_code": 200,
    "security_level": "Blocked",
    "developer_id": 1,
    "process_id": 1,
    "message": "all is well",
}

# Columns added by the store that are absent from a previous installation's exports.
_NON_EXPORTED_COLUMNS = {
    STORED_ALERTS: ["sec_log_id"],
    STORED_ROLLUP: ["first_run", "last_run"],
}


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def frame(
    spark: SparkSession, table: Table, *changes: Mapping[str, object]
) -> DataFrame:
    """Build one `table` row per mapping in `changes`, applied over valid default values.

    Log rows get sequential IDs starting at 1.
    """
    records = [
        {
            **_VALID_VALUES,
            **({table.row_id: row_id} if table in LOGS else {}),
            **overrides,
        }
        for row_id, overrides in enumerate(changes, 1)
    ]
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def write_tables(
    data_dir: Path, tables: Mapping[Table, Sequence[dict]], num_files: int = 3
) -> str:
    """Write each table as multiple Parquet files so that Spark reads multiple partitions."""
    for table, records in tables.items():
        path = data_dir / f"{table.name}.parquet"
        path.mkdir()
        for part in range(num_files):
            arrow_table = _to_arrow_table(table, records[part::num_files])
            pq.write_table(
                arrow_table.drop(_NON_EXPORTED_COLUMNS.get(table, [])),
                path / f"{part}.parquet",
            )
    return str(data_dir)


def _to_arrow_table(table: Table, records: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))
