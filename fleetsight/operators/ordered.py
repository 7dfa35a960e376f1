"""Order-dependent operators that are robust to skewed keys.

A plain window sends all rows of a key to one task. These operators split each key into slices,
process the slices in parallel and then combine them using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsight.operators.frames import union_by_name
from fleetsight.sources.workspace import materialize, stage

SLICE_COLUMN = "_slice"
_ORIGIN_COLUMN = "_origin"
_BUCKETS_PER_TASK = 64
_HOT_BUCKETS_PER_TASK = 4
_MIN_HOT_BUCKET_ROWS = 1000

SortOrder = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def greatest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum, which is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum, which is null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def add_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, MergeableAggregate],
    keep: Column | None = None,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same key.

    `df` needs a `SLICE_COLUMN` that is non-decreasing along `order_by`, such as a time bucket or
    the output of `assign_range_slices`. Keys must not be null. Only rows matching `keep` are
    returned, and slices with no such row are aggregated but never sorted.
    """
    keep = lit(True) if keep is None else keep
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )

    slice_summaries = df.groupBy(*keys, SLICE_COLUMN).agg(
        bool_or(keep).alias("_needed"),
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
    )
    slice_prefixes = slice_summaries.select(
        *keys,
        SLICE_COLUMN,
        "_needed",
        struct(
            *(
                agg.aggregate(name).over(preceding_slices).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    ).filter("_needed")
    prefix_columns = {
        name: agg.merge(
            col("_carried")[name], agg.aggregate(agg.value).over(preceding_rows)
        )
        for name, agg in aggregates.items()
    }
    return (
        df.join(slice_prefixes, [*keys, SLICE_COLUMN])
        .withColumns(prefix_columns)
        .filter(keep)
        .drop(SLICE_COLUMN, "_needed", "_carried")
    )


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a `SLICE_COLUMN` that splits the ordered rows into ranges of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def assign_ids(
    df: DataFrame,
    id_column: str,
    order_by: SortOrder,
    existing: DataFrame | None = None,
    per: Sequence[str] = ("server_id",),
    partitions: int | None = None,
) -> DataFrame:
    """Add consecutive IDs in `id_column`, starting after its maximum in `existing`, or at 1.

    Each value of `per` has its own sequence and must not be null; an empty `per` gives one global
    sequence. After a distributed sort, each partition numbers its rows and offsets them by the IDs
    used in preceding partitions. Spark chooses the partition count unless `partitions` is given.
    """
    sequence_keys = {name: col(name) for name in per} or {"_sequence": lit(0)}
    position_columns = {
        SLICE_COLUMN: spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    partition_args = [partitions] if partitions else []
    sort_keys = [*per, *order_by, _ORIGIN_COLUMN]
    indexed_df = materialize(
        df.withColumn(_ORIGIN_COLUMN, spark_partition_id())
        .repartitionByRange(*partition_args, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({**sequence_keys, **position_columns})
    )
    slice_counts = indexed_df.groupBy(*sequence_keys, SLICE_COLUMN).agg(
        count("*").alias("_ids"), F.max("_position").alias("_last_position")
    )
    if existing is not None:
        max_ids = (
            existing.withColumns(sequence_keys)
            .groupBy(*sequence_keys)
            .agg(F.max(id_column).alias("_ids"))
        )
        slice_counts = union_by_name(
            [slice_counts, max_ids.withColumn(SLICE_COLUMN, lit(-1))]
        )
    last_id = F.sum("_ids").over(
        Window.partitionBy(*sequence_keys).orderBy(SLICE_COLUMN)
    )
    offsets = slice_counts.select(
        *sequence_keys, SLICE_COLUMN, (last_id - col("_last_position")).alias("_offset")
    )
    # Broadcast only for a global sequence (one offset per partition); otherwise offsets grow with
    # the number of keys.
    offsets = stage(offsets) if per else broadcast(offsets)
    return indexed_df.join(offsets, [*sequence_keys, SLICE_COLUMN]).select(
        *df.columns, (col("_position") + col("_offset")).alias(id_column)
    )


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    flag_column: str,
    partitions: int,
    key_hash: Column | None = None,
) -> DataFrame:
    """Add a boolean column that is true for exactly one row per key: the first by `order_by`.

    The result is range-partitioned by key into `partitions` balanced partitions, ready to write,
    and most rows need only that shuffle. Hot keys are first ranked within each input partition, and
    only those first rows are compared globally, so a hot key never lands in a single task.

    Sorting is fastest when the first column resolves most comparisons. To exploit this, pass as
    `key_hash` a high-cardinality number derived only from `keys`. It never changes which row is
    first.
    """
    window_keys = keys if key_hash is None else [key_hash, *keys]
    is_first = (
        row_number().over(
            Window.partitionBy(*window_keys, _ORIGIN_COLUMN).orderBy(*order_by)
        )
        == 1
    )
    is_hot = _is_hot_bucket(df, keys, partitions)
    ranked_hot_df = (
        df.filter(is_hot)
        .withColumn(_ORIGIN_COLUMN, spark_partition_id())
        .repartition(partitions, *keys, _ORIGIN_COLUMN)
        .withColumn(_ORIGIN_COLUMN, when(~is_first, col(_ORIGIN_COLUMN)))
    )
    return (
        union_by_name([ranked_hot_df, df.filter(~is_hot)])
        .repartitionByRange(partitions, *keys, _ORIGIN_COLUMN)
        .withColumn(flag_column, col(_ORIGIN_COLUMN).isNull() & is_first)
        .drop(_ORIGIN_COLUMN)
    )


def _is_hot_bucket(df: DataFrame, keys: Sequence[str], num_tasks: int) -> Column:
    """Return a predicate matching hot keys and the few other keys that share their hash buckets.

    Counting buckets instead of keys makes map-side aggregation effective. Fewer than
    `_HOT_BUCKETS_PER_TASK` buckets per task can be hot, which bounds what the driver collects.
    """
    bucket = pmod(xxhash64(*keys), _BUCKETS_PER_TASK * num_tasks)
    bucket_counts = df.groupBy(bucket).count()
    row_count = col("count")
    threshold = bucket_counts.agg(F.sum(row_count)).scalar() / (
        _HOT_BUCKETS_PER_TASK * num_tasks
    )
    hot_buckets = bucket_counts.filter(
        (row_count >= _MIN_HOT_BUCKET_ROWS) & (row_count > threshold)
    )
    return bucket.isin([bucket_id for bucket_id, _ in hot_buckets.collect()])


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of `order_by` values for each key, with nulls sorting lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")
