"""Bound streaming state by diverting rows whose event time is far from their arrival time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fleetsight.functions.clock import to_utc_instant, seconds_between
from fleetsight.streaming.queries import StreamingJob
from fleetsight.tables import Table


def get_late_rows_table(output_table: Table, log_table: Table) -> Table:
    """Return the table definition for `log_table` rows that were excluded from `output_table`."""
    return replace(log_table, name=f"{output_table.name}_set_aside_{log_table.name}")


def filter_on_time_rows(
    job: StreamingJob,
    output_table: Table,
    log_table: Table,
    df: DataFrame,
    lateness_seconds: int,
) -> DataFrame:
    """Return the rows whose event time is within `lateness_seconds` before or after arrival.

    All other rows, whether late or affected by clock skew, go to the table given by
    `get_late_rows_table`. Otherwise, a single future-dated row would advance the watermark past
    every valid row.
    """
    lag_seconds = F.abs(seconds_between(log_table.time, "received_at"))
    is_on_time = coalesce(lag_seconds <= lateness_seconds, lit(False))
    job.append_to(get_late_rows_table(output_table, log_table), df.filter(~is_on_time))
    return df.filter(is_on_time)


def max_out_of_order_seconds(lateness_seconds: int) -> int:
    """Return how far an on-time row's event time can lag that of a row that arrived before it.

    In the worst case, the first row is maximally early and the second is maximally late.
    """
    return 2 * lateness_seconds


def with_watermark(
    df: DataFrame, time_col: str, watermark_col: str, delay_seconds: int
) -> DataFrame:
    """Add `watermark_col` as a UTC instant, watermarked to keep rows up to `delay_seconds` late."""
    return df.withColumn(watermark_col, to_utc_instant(time_col)).withWatermark(
        watermark_col, f"{delay_seconds + 1} seconds"
    )
