"""The log store: nine Parquet tables, quarantine tables and batch completion markers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from fleetsight.reports.alerts import latest_time_mentioned
from fleetsight.sources.files import SharedPath
from fleetsight.sources.parquet_tables import (
    BatchTable,
    KeyedTable,
    ParquetTable,
    ServerPartitionedTable,
    SnapshotTable,
    validate_batch_name,
)
from fleetsight.sources.workspace import Workspace
from fleetsight.tables import (
    ALERTS,
    EVENT_TYPES,
    HOURLY_ROLLUP,
    LOGS,
    SERVERS,
    TEXT,
    Field,
    Table,
)


class LogStore:
    """Provides access to the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: SharedPath | str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root))
        self.servers = SnapshotTable(self.root / SERVERS.name, SERVERS)
        self.event_types = SnapshotTable(self.root / EVENT_TYPES.name, EVENT_TYPES)
        self.alerts = BatchTable(
            self.root / ALERTS.name, ALERTS, dated_by=latest_time_mentioned
        )
        self.hourly_rollup = KeyedTable(self.root / HOURLY_ROLLUP.name, HOURLY_ROLLUP)

    @classmethod
    def scratch(cls, spark: SparkSession) -> LogStore:
        """Create an empty store in a new workspace."""
        return cls(spark, Workspace(spark).root)

    def exists(self) -> bool:
        return self.servers.path.exists()

    def log(self, table: Table) -> ServerPartitionedTable:
        """Return the server-partitioned table that stores the given log."""
        return ServerPartitionedTable(self.root / table.name, table)

    def quarantine(self, table: Table) -> BatchTable:
        """Return the quarantine table for `table`, holding rejected rows and their reasons."""
        quarantine_table = table.with_fields(Field("reasons", ArrayType(TEXT)))
        return BatchTable(self.root / "quarantine" / table.name, quarantine_table)

    def tables(self) -> list[ParquetTable]:
        """Return the nine core tables of the store."""
        log_tables = [self.log(table) for table in LOGS]
        return [
            self.servers,
            self.event_types,
            *log_tables,
            self.alerts,
            self.hourly_rollup,
        ]

    def register_views(self) -> None:
        """Register the current snapshot of each core table as a temp view of the same name."""
        for parquet_table in self.tables():
            parquet_table.read().createOrReplaceTempView(parquet_table.table.name)

    def is_finished(self, batch_name: str) -> bool:
        """Return whether all tables of the batch have been written."""
        return self._marker(batch_name).exists()

    def mark_finished(self, batch_name: str) -> None:
        self._marker(batch_name).write_text("")

    def _marker(self, batch_name: str) -> SharedPath:
        return self.root / "_finished_batches" / validate_batch_name(batch_name)
