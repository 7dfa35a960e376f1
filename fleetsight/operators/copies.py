"""Collapse duplicate rows so each is processed once, then expand them again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence
from pyspark.sql.types import LongType, StructField, StructType

from fleetsight.operators.frames import sort_result

COPIES = "copies"
_COPIES_PER_CHUNK = 100_000


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in `COPIES`.

    A streaming aggregation would delay output until the watermark passes, so streams are
    deduplicated per Arrow batch instead. That still reduces many thousands of duplicates to one.
    """
    columns = df.columns
    if not df.isStreaming:
        return df.groupBy(columns).agg(count("*").alias(COPIES))

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, COPIES]).to_batches()

    return df.mapInArrow(
        count_per_batch, StructType([*df.schema, StructField(COPIES, LongType())])
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, order_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row `num_copies` times, optionally sorted by `order_by`.

    Rows are split into chunks before the sort and fully exploded after it. This keeps the shuffle
    small while still distributing a heavily repeated row across many tasks.
    """
    chunk_offsets = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("_chunk", explode(chunk_offsets))
    if order_by:
        chunks = sort_result(chunks, *order_by, "_chunk")
    chunk_size = least(num_copies - col("_chunk"), lit(_COPIES_PER_CHUNK))
    exploded_df = chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size)))
    return exploded_df.drop("_chunk", "_copy")
