"""Joins and aggregates over time ranges.

Spark evaluates a range condition on every pair of rows that share a key. These operators add a
time bucket to the key, so a row is only compared with rows in nearby buckets, and a hot key is
spread over as many tasks as it has buckets. Callers must filter out rows with a null key or time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from fleetsight.functions.clock import (
    HOUR,
    MINUTE,
    to_utc_instant,
    interval_literal,
    time_bucket_join_key,
    time_bucket_start,
)
from fleetsight.operators.frames import union_by_name
from fleetsight.operators.ordered import (
    SLICE_COLUMN,
    add_prefix_aggregates,
    greatest,
    least,
    sum_aggregate,
)
from fleetsight.sources.workspace import materialize, stage

_COUNT_BUCKET_SECONDS = 10 * MINUTE
_PAIRS_PER_ROW = 16
_SALTS_PER_TASK = 4
_INTERVALS_PER_WIDE_BUCKET = 6
_MAX_ROWS_PER_WIDE_BUCKET = 200


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time: str,
    later_time: str,
    within_seconds: int,
    stream_salts: int = 1,
) -> DataFrame:
    """Join rows on `keys` where `later_time` is 0 to `within_seconds` after `earlier_time`.

    Both bounds are inclusive. Each row of `later` is replicated to two buckets, so it should be the
    smaller side. A bucket with many `later` rows produces far more output than its input size
    suggests, so it is salted: its `earlier` rows are hashed across several tasks and its `later`
    rows are replicated to each. Bucket sizes cannot be counted up front for a stream, so every
    bucket gets `stream_salts` salts. Streams are joined on their watermarked columns, which lets
    Spark evict state that can no longer match.
    """
    earlier, later = _add_time_buckets(
        earlier, later, earlier_time, later_time, within_seconds
    )
    join_keys = [*keys, "_slot"]
    if later.isStreaming:
        earlier, later = _add_salt(earlier, later, lit(stream_salts))
    else:
        num_partitions = int(
            later.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = F.least(
            ceil(count("*") / _PAIRS_PER_ROW), lit(_SALTS_PER_TASK * num_partitions)
        )
        salt_counts = later.groupBy(join_keys).agg(num_salts.alias("_salts"))
        salted = _add_salt(
            earlier.join(salt_counts, join_keys),
            later.join(salt_counts, join_keys),
            col("_salts"),
        )
        # An explicit partition count stops AQE from coalescing the small partitions.
        earlier, later = (
            df.repartition(num_partitions, *join_keys, "_salt") for df in salted
        )
    upper_bound = col(earlier_time) + interval_literal(within_seconds)
    return (
        earlier.join(later, [*join_keys, "_salt"])
        .filter(col(later_time).between(col(earlier_time), upper_bound))
        .drop("_slot", "_salt")
    )


def filter_join_candidates(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time: str,
    later_time: str,
    within_seconds: int,
) -> DataFrame:
    """Return the rows of `earlier` that `interval_join` would compare with any row of `later`."""
    earlier, later = _add_time_buckets(
        earlier, later, earlier_time, later_time, within_seconds
    )
    return earlier.join(later, [*keys, "_slot"], "left_semi").drop("_slot")


def split_by_density(
    rows: DataFrame, keys: Sequence[str], time: str, within_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by key into (sparse, dense). Sparse keys suit `sparse_interval_join`."""
    dense_keys = stage(
        rows.groupBy(*keys, _wide_time_bucket(time, within_seconds))
        .count()
        .filter(col("count") > _MAX_ROWS_PER_WIDE_BUCKET)
        .select(*keys)
        .distinct()
    )
    return rows.join(dense_keys, list(keys), "left_anti"), rows.join(
        dense_keys, list(keys), "left_semi"
    )


def sparse_interval_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time: str,
    later_time: str,
    within_seconds: int,
) -> DataFrame:
    """Compute `interval_join` in one shuffle, for keys that never have many rows close in time.

    Sparse buckets need no counting or salting. The buckets are wide, so few rows are replicated.
    """
    upper_bound = col(earlier_time) + interval_literal(within_seconds)
    overlapping_buckets = sequence(
        *(_wide_time_bucket(time, within_seconds) for time in (earlier_time, "_latest"))
    )
    bucketed_earlier = earlier.withColumn("_latest", upper_bound).withColumn(
        "_slot", explode(overlapping_buckets)
    )
    bucketed_later = later.withColumn(
        "_slot", _wide_time_bucket(later_time, within_seconds)
    )
    return (
        bucketed_earlier.join(bucketed_later, [*keys, "_slot"])
        .filter(col(later_time).between(col(earlier_time), col("_latest")))
        .drop("_slot", "_latest")
    )


def _wide_time_bucket(time: str, within_seconds: int) -> Column:
    return time_bucket_join_key(
        time, _INTERVALS_PER_WIDE_BUCKET * max(within_seconds, 1)
    )


def _add_time_buckets(
    earlier: DataFrame,
    later: DataFrame,
    earlier_time: str,
    later_time: str,
    within_seconds: int,
) -> tuple[DataFrame, DataFrame]:
    bucket_seconds = max(within_seconds, 1)
    later_bucket = time_bucket_join_key(later_time, bucket_seconds)
    return (
        earlier.withColumn("_slot", time_bucket_join_key(earlier_time, bucket_seconds)),
        later.withColumn("_slot", explode(array(later_bucket - 1, later_bucket))),
    )


def _add_salt(
    hashed_df: DataFrame, replicated_df: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    all_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    return (
        hashed_df.withColumn(
            "_salt", pmod(xxhash64(*hashed_df.columns), num_salts)
        ).drop("_salts"),
        replicated_df.withColumn("_salt", all_salts).drop("_salts"),
    )


def flag_nearby_events(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    within_seconds: int,
    output_col: str,
    ends_included: bool = True,
) -> DataFrame:
    """Flag rows that have an event with the same key up to `within_seconds` before or after.

    This avoids a pairwise join. Each bucket is aggregated to the latest event time in it or the
    previous bucket, and the earliest in the next bucket. Those two values determine the flag for
    every row in the bucket.
    """
    if within_seconds < 1:
        raise ValueError("within_seconds must be at least 1")
    bucket = time_bucket_join_key(time, within_seconds)
    tolerance = interval_literal(within_seconds)
    nearest_times = (
        events.select(*keys, time, explode(lit([-1, 0, 1])).alias("_shift"))
        .groupBy(*keys, (bucket + col("_shift")).alias("_slot"))
        .agg(
            F.max(when(col("_shift") >= 0, col(time))).alias("_behind"),
            F.min(when(col("_shift") < 0, col(time))).alias("_ahead"),
        )
    )
    distance = F.least(col(time) - col("_behind"), col("_ahead") - col(time))
    is_near = distance <= tolerance if ends_included else distance < tolerance
    return (
        rows.withColumn("_slot", bucket)
        .join(nearest_times, [*keys, "_slot"], "left")
        .select(*rows.columns, coalesce(is_near, lit(False)).alias(output_col))
    )


def asof_join_backward(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before its time."""
    return _asof_join(rows, events, keys, row_time, event_time, forward=False)


def asof_join_forward(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Left-join each row to the first event with the same key strictly after its time."""
    return _asof_join(rows, events, keys, row_time, event_time, forward=True)


def _asof_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool,
) -> DataFrame:
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    timeline = union_by_name(
        [
            events.select(
                *keys,
                col(event_time).alias("_time"),
                lit(False).alias("_asks"),
                struct(event_time, *payload_cols).alias("_event"),
            ),
            rows.withColumns({"_time": col(row_time), "_asks": lit(True)}),
        ]
    )
    sort_order, aggregate, sign = (desc, least, -1) if forward else (asc, greatest, 1)
    matched = add_prefix_aggregates(
        timeline.withColumn(SLICE_COLUMN, time_bucket_join_key("_time", HOUR) * sign),
        keys,
        [sort_order("_time"), sort_order("_asks")],
        {"_nearest": aggregate("_event")},
        keep=col("_asks"),
    )
    return matched.select(*rows.columns, "_nearest.*")


def count_events_in_ranges(
    ranges: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    event_time: str,
    conditions: Mapping[str, Column],
    ends_included: bool = True,
) -> DataFrame:
    """For each distinct row of `ranges`, count events with the same key from `start` to `end`.

    `conditions` maps each output column to the predicate that an event must satisfy. Each count is
    the difference of two running totals, so long or overlapping ranges add no cost.
    """
    # Tie-break for equal timestamps: events (priority 1) sort after the boundaries whose running
    # total must exclude them, and before those whose total must include them.
    start_priority, end_priority = (0, 2) if ends_included else (2, 0)

    def build_boundary(time: Column, priority: int, sign: int) -> Column:
        return struct(
            time.alias("_time"), lit(priority).alias("_turn"), lit(sign).alias("_sign")
        )

    exploded_boundaries = inline(
        array(
            build_boundary(start, start_priority, -1),
            build_boundary(end, end_priority, 1),
        )
    )
    boundaries = materialize(
        ranges.select("*", exploded_boundaries).withColumn(
            SLICE_COLUMN, time_bucket_join_key("_time", _COUNT_BUCKET_SECONDS)
        )
    )
    # Exact times only matter in buckets with a boundary. Pre-aggregate the others to one row each.
    boundary_buckets = stage(
        boundaries.groupBy(*keys, SLICE_COLUMN).agg(lit(True).alias("_has_edge"))
    )
    coarse_time = when(col("_has_edge"), col(event_time)).otherwise(
        time_bucket_start(SLICE_COLUMN, _COUNT_BUCKET_SECONDS)
    )
    event_counts = (
        events.withColumn(
            SLICE_COLUMN, time_bucket_join_key(event_time, _COUNT_BUCKET_SECONDS)
        )
        .join(boundary_buckets, [*keys, SLICE_COLUMN], "left")
        .groupBy(*keys, coarse_time.alias("_time"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumns(
            {
                "_turn": lit(1),
                SLICE_COLUMN: time_bucket_join_key("_time", _COUNT_BUCKET_SECONDS),
            }
        )
    )
    running_totals = add_prefix_aggregates(
        union_by_name([boundaries, event_counts]),
        keys,
        ["_time", "_turn"],
        {name: sum_aggregate(name) for name in conditions},
        keep=col("_turn") != 1,
    )
    return running_totals.groupBy(*ranges.columns).agg(
        *(F.sum(col(name) * col("_sign")).alias(name) for name in conditions)
    )


def add_rolling_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of `value_col` over the trailing window `(time - seconds, time]`."""
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("_time")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_sum = F.sum(when(col("_expiry"), col(value_col)).otherwise(0)).over(
        full_bucket_window
    )
    delta = when(col("_expiry"), -col(value_col)).otherwise(col(value_col))
    return (
        _add_expiry_rows(rows, time, seconds)
        .withColumn(output_col, initial_sum + F.sum(delta).over(bucket_window))
        .filter(~col("_expiry"))
        .select(*rows.columns, output_col)
    )


def trailing_minima(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: int,
    minima: Mapping[str, str],
) -> DataFrame:
    """Add per-key minimums over the trailing window `[time - seconds, time)`, or null if empty.

    `minima` maps each output column to its source column.
    """
    bucket_window = Window.partitionBy(*keys, "_slot")
    preceding_window = bucket_window.orderBy("_micros").rangeBetween(
        Window.unboundedPreceding, -1
    )
    unexpired_window = bucket_window.orderBy(desc("_time"))
    min_exprs = {
        output_col: F.least(
            F.min(when(~col("_expiry"), col(value_col))).over(preceding_window),
            F.min(when(col("_expiry"), col(value_col))).over(unexpired_window),
        )
        for output_col, value_col in minima.items()
    }
    return (
        _add_expiry_rows(rows, time, seconds)
        .withColumn("_micros", unix_micros(to_utc_instant("_time")))
        .withColumns(min_exprs)
        .filter(~col("_expiry"))
        .select(*rows.columns, *minima)
    )


def _add_expiry_rows(rows: DataFrame, time: str, seconds: int) -> DataFrame:
    """Emit each row twice: when it enters a trailing window, and one bucket later when it expires.

    Each bucket then contains everything needed to compute its rows' aggregates in a single pass.
    """
    offset = col("_expiry").cast("int") * interval_literal(seconds)
    return (
        rows.withColumn("_expiry", explode(lit([False, True])))
        .withColumn("_time", col(time) + offset)
        .withColumn("_slot", time_bucket_join_key("_time", seconds))
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the start time of each interval's session. A gap over `gap_seconds` ends a session.

    Intervals that start in the same `gap_seconds`-wide bucket always share a session, so sessions
    are computed from one row per bucket. The size of a key's window partition is therefore bounded
    by its time span, regardless of data volume.
    """
    bucketed = intervals.withColumn("_slot", time_bucket_join_key(start, gap_seconds))
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = coalesce(
        col("_start") <= previous_max_end + interval_literal(gap_seconds), lit(False)
    )
    session_starts = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(start).alias("_start"), F.max(end).alias("_end"))
        .withColumn("_opens", when(~continues_session, col("_start")))
        .select(*keys, "_slot", F.max("_opens").over(key_window).alias(output_col))
    )
    return bucketed.join(session_starts, [*keys, "_slot"]).drop("_slot")
