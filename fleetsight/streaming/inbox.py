"""Landing directories for incoming logs, and replay of archived logs through them."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from fleetsight.concurrency import choose_range_partitions, run_concurrently
from fleetsight.operators.frames import union_by_name
from fleetsight.sources.files import SharedPath
from fleetsight.sources.inputs import split_by_arrival_time
from fleetsight.streaming.queries import StreamingJob
from fleetsight.tables import Table


class Inbox:
    """A landing zone for Parquet files, with one directory per log table.

    A backlog is processed oldest file first, in micro-batches of about `batch_bytes`, so streaming
    state is bounded by the allowed lateness rather than the length of an outage.
    """

    def __init__(
        self, spark: SparkSession, root: SharedPath | str, batch_bytes: int = 4 << 30
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root))
        self._batch_bytes = batch_bytes

    def stream(self, table: Table) -> DataFrame:
        """Read `table` as a stream, using its declared schema."""
        landing_dir = self.root / table.name
        landing_dir.make_folder()
        reader = self.spark.readStream.option("maxBytesPerTrigger", self._batch_bytes)
        return reader.schema(table.schema).parquet(str(landing_dir))

    def deliver(self, table: Table, rows: DataFrame) -> None:
        """Write `rows` as files ordered by `received_at`, keeping equal timestamps in one file.

        This makes every file boundary a safe micro-batch boundary.
        """
        landing_dir = self.root / table.name
        staging_dir = self.root / "_drafts" / uuid.uuid4().hex
        rows.repartitionByRange(
            choose_range_partitions(rows), "received_at"
        ).write.parquet(str(staging_dir))
        landing_dir.make_folder()
        for name in staging_dir.names("part-*"):
            # Spark orders files by modification time, at millisecond resolution.
            time.sleep(0.002)
            staging_dir.file_system.setTimes(
                (staging_dir / name).hadoop_path, time.time_ns() // 10**6, -1
            )
            if not (staging_dir / name).rename(landing_dir / name):
                raise OSError(
                    f"Could not deliver {staging_dir / name} to {landing_dir}"
                )
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)


def replay(
    inbox: Inbox,
    logs: Mapping[Table, DataFrame],
    start_job: Callable[[], StreamingJob],
    deliveries: int = 3,
) -> None:
    """Replay archived logs through a streaming job in arrival order.

    `start_job` must start a job that stops once the inbox is drained. It is called after each
    delivery, so every run after the first restarts from the checkpoint.
    """
    for delivery in split_by_arrival_time(
        logs, _compute_arrival_boundaries(logs, deliveries)
    ):
        run_concurrently(
            inbox.spark, (partial(inbox.deliver, *log) for log in delivery.items())
        )
        start_job().await_termination()


def _compute_arrival_boundaries(
    logs: Mapping[Table, DataFrame], num_splits: int
) -> set[datetime]:
    """Return the arrival times that divide `logs` into `num_splits` roughly equal parts."""
    if num_splits == 1:
        return set()
    arrival_times_df = union_by_name(df.select("received_at") for df in logs.values())
    quantiles = [i / num_splits for i in range(1, num_splits)]
    return set(
        arrival_times_df.agg(percentile_approx("received_at", quantiles, 100)).first()[
            0
        ]
        or ()
    )
