"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestamp_diff` convert these values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. The functions here avoid those
built-ins, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    localtimestamp,
    substring_index,
    timestamp_micros,
    unix_timestamp,
    when,
)

from fleetsight.functions.numbers import integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# Midnight on a Monday before any log timestamp, so bucket indexes are never negative.
_ORIGIN = datetime.min
_UNIX_EPOCH = datetime(1970, 1, 1)
_SECONDS_TO_EPOCH = (_UNIX_EPOCH - _ORIGIN).days * DAY

TimeColumn = Column | str


def _to_column(column: TimeColumn) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_literal(value: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, or the current local timestamp if `value` is `None`."""
    if value is None:
        return localtimestamp()
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(seconds: float) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {seconds:f} SECOND")


def time_bucket(ts: TimeColumn, width: int) -> Column:
    """Return the index of the `width`-second bucket that contains `ts`."""
    ts = _to_column(ts)
    # `unix_timestamp` is cheap and applies no time zone conversion to `timestamp_ntz`, but it
    # rounds pre-1970 values up to the next second.
    seconds = when(
        ts < timestamp_literal(_UNIX_EPOCH),
        whole_seconds_between(timestamp_literal(_ORIGIN), ts),
    ).otherwise(unix_timestamp(ts) + _SECONDS_TO_EPOCH)
    return integer_divide(seconds, width)


def to_second_bucket(ts: datetime) -> int:
    """Return the one-second bucket index of a Python datetime, matching `time_bucket`."""
    return (ts - _ORIGIN) // timedelta(seconds=1)


def time_bucket_join_key(ts: TimeColumn, width: int) -> Column:
    """Return `time_bucket` as a non-nullable join key, mapping null timestamps to bucket -1.

    Spark would evaluate a nullable key a second time to filter nulls on each side of the join.
    """
    return coalesce(time_bucket(ts, width), lit(-1))


def time_bucket_start(bucket: Column | str, width: int) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_literal(_ORIGIN) + _to_column(bucket) * interval_literal(width)


def floor_time(ts: TimeColumn, width: int) -> Column:
    """Truncate `ts` to the start of its calendar minute, hour, day or other bucket."""
    return time_bucket_start(time_bucket(ts, width), width)


def ceil_time(ts: TimeColumn, width: int) -> Column:
    """Return the first bucket boundary at or after `ts`."""
    return floor_time(
        _to_column(ts) + interval_literal(width - 1 / MICROS_PER_SECOND), width
    )


def round_to_second(ts: TimeColumn) -> Column:
    """Round `ts` half up to the nearest second."""
    return floor_time(_to_column(ts) + interval_literal(0.5), 1)


def micros_between(start: TimeColumn, end: TimeColumn) -> Column:
    """Return `end` minus `start` as an exact number of microseconds."""
    return integer_divide(
        _to_column(end) - _to_column(start), interval_literal(1 / MICROS_PER_SECOND)
    )


def seconds_between(start: TimeColumn, end: TimeColumn) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: TimeColumn, end: TimeColumn) -> Column:
    """Return `end` minus `start` in seconds, truncated toward zero."""
    return integer_divide(_to_column(end) - _to_column(start), interval_literal(1))


def format_timestamp(ts: TimeColumn) -> Column:
    """Format `ts` as yyyy-MM-dd HH:mm:ss, dropping fractional seconds."""
    return substring_index(_to_column(ts).cast("string"), ".", 1)


def to_utc_instant(ts: TimeColumn) -> Column:
    """Interpret `ts` as a UTC instant, since watermarks do not accept `timestamp_ntz`."""
    return timestamp_micros(micros_between(timestamp_literal(_UNIX_EPOCH), ts))
