"""Look up one server's log rows without a full table scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from fleetsight.operators.frames import union_by_name
from fleetsight.sources.store import LogStore
from fleetsight.tables import LOGS, Table


def search_logs(
    store: LogStore,
    server_id: int,
    address: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return a server's rows, optionally filtered by client `address` and a [`start`, `end`) range.

    Rows from all log tables are unioned, with `table_name`, `row_id`, `event_time` and their own
    columns. Only the server's partitions in segments overlapping the range are read. Within them,
    Parquet skips row groups using timestamp statistics and the `client_ip` dictionary or Bloom
    filter.
    """

    def search_table(table: Table) -> DataFrame:
        df = store.log(table).read([server_id], start, end)
        if address is not None:
            df = df.filter(col("client_ip") == lower(lit(address)))
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.row_id).alias("row_id"),
            "log_id",
            col(table.time).alias("event_time"),
            *(
                name
                for name in table.content
                if name not in (*table.key, "log_id", table.time)
            ),
        )

    return union_by_name(
        search_table(table)
        for table in LOGS
        if address is None or "client_ip" in table.columns
    )
