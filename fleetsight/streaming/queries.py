"""Start, await and stop the streaming queries of a job."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetsight.sources.files import SharedPath
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import releasing_staged_tables
from fleetsight.tables import Table

# Trigger values for a job's `every` argument, which also accepts an interval such as "5 minutes".
TRIGGER_CONTINUOUSLY = "0 seconds"
TRIGGER_AVAILABLE_NOW = "until caught up"

_POLL_INTERVAL_SECONDS = 1


class MicroBatch(NamedTuple):
    """A micro-batch identifier: `stream` is unique per checkpoint and `number` starts at 0."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        """A unique batch name, reused only when the batch is replayed."""
        return f"{self.stream}-{self.number}"


class RowsDroppedError(RuntimeError):
    """Out-of-order rows were dropped because the watermark had already evicted their state."""


def get_streaming_table_path(store: LogStore, table: Table) -> SharedPath:
    """Return the path of a table that is written only by a streaming job."""
    return store.root / "live" / table.name


def read_appended(store: LogStore, table: Table) -> DataFrame:
    """Read the committed rows of a table written by `StreamingJob.append_to`."""
    return store.spark.read.schema(table.schema).parquet(
        str(get_streaming_table_path(store, table))
    )


class StreamingJob:
    """Streaming queries that run and stop together, with checkpoints in the target store."""

    def __init__(self, store: LogStore, every: str) -> None:
        self.queries: list[StreamingQuery] = []
        self._store = store
        self._trigger = (
            {"availableNow": True}
            if every == TRIGGER_AVAILABLE_NOW
            else {"processingTime": every}
        )

    @classmethod
    @contextmanager
    def starting(cls, store: LogStore, every: str) -> Iterator[StreamingJob]:
        """Yield a job to add queries to. If one fails to start, stop those already running."""
        job = cls(store, every)
        try:
            yield job
        except BaseException:
            job.stop()
            raise

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append `df` to a streaming table with exactly-once semantics."""
        path = str(get_streaming_table_path(self._store, table))
        writer = (
            df.select(table.columns).writeStream.format("parquet").option("path", path)
        )
        self._start(table.name, writer)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, MicroBatch], None],
    ) -> None:
        """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads((self._checkpoint(name) / "metadata").read_text())[
                "id"
            ]
            with releasing_staged_tables():
                write_batch(batch_df, MicroBatch(f"stream-{stream_id[-12:]}", batch_id))

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def await_termination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error.

        Spark only reports a count of rows dropped by a watermark, so this method raises
        `RowsDroppedError` for them. The rows remain in the inbox, and a restart resumes after them.
        """
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
                self._require_nothing_dropped()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _require_nothing_dropped(self) -> None:
        for progress in (
            batch for query in self.queries for batch in query.recentProgress
        ):
            if any(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                raise RowsDroppedError(
                    f"Batch {progress.batchId} of {progress.sources[0].description} held rows from "
                    f"before {progress.eventTime['watermark']}, which were left out"
                )

    def _checkpoint(self, name: str) -> SharedPath:
        return self._store.root / "_checkpoints" / name

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_path = str(self._checkpoint(name))
        self.queries.append(
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**self._trigger)
            .start()
        )
