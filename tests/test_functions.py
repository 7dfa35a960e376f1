"""Tests for wall-clock timestamp arithmetic and exact means."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from fleetsight.functions import clock
from fleetsight.functions.clock import HOUR, MINUTE, WEEK, timestamp_literal
from fleetsight.functions.numbers import exact_mean
from tests.builders import time_at


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    gap_timestamp = timestamp_literal(time_at(1830.25))
    assert evaluate(clock.floor_time(gap_timestamp, HOUR)) == time_at(0)
    assert evaluate(clock.format_timestamp(gap_timestamp)) == "2025-03-09 02:30:30"
    assert (
        evaluate(
            clock.seconds_between(
                timestamp_literal(time_at(-HOUR)), timestamp_literal(time_at(HOUR))
            )
        )
        == 2 * HOUR
    )


def test_pre_epoch_timestamps_are_floored_not_truncated(evaluate):
    timestamp = timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 1))
    assert evaluate(clock.floor_time(timestamp, MINUTE)) == datetime(
        1969, 12, 31, 23, 59
    )


def test_weeks_start_on_monday(evaluate):
    assert evaluate(clock.floor_time(timestamp_literal(time_at(0)), WEEK)) == datetime(
        2025, 3, 3
    )


@pytest.mark.parametrize("seconds, expected", [(59.499999, 59), (59.5, 60), (60, 60)])
def test_round_to_second_rounds_half_up(evaluate, seconds, expected):
    assert evaluate(
        clock.round_to_second(timestamp_literal(time_at(seconds)))
    ) == time_at(expected)


@pytest.mark.parametrize("seconds, expected", [(0, 0), (0.000001, 300), (300, 300)])
def test_ceil_time_leaves_boundary_values_unchanged(evaluate, seconds, expected):
    assert evaluate(
        clock.ceil_time(timestamp_literal(time_at(seconds)), 300)
    ) == time_at(expected)


@pytest.mark.parametrize("seconds, expected", [(1.9, 1), (-1.9, -1)])
def test_whole_seconds_between_truncates_toward_zero(evaluate, seconds, expected):
    assert (
        evaluate(
            clock.whole_seconds_between(
                timestamp_literal(time_at(0)), timestamp_literal(time_at(seconds))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "first, others, count, expected",
    [
        (1, 0, 200, Decimal("0.01")),
        (-1, 0, 200, Decimal("-0.01")),
        (50_000, 0, 10_000_001, Decimal("0.00")),
        (2**32 + 102, -1, 200, Decimal("21474836.00")),
        (2**63 - 2, 2**63 - 1, 3, 2**63 - Decimal("1.33")),
        (-(2**63), -(2**63), 3, Decimal(-(2**63))),
        (None, None, 2, None),
    ],
)
def test_exact_mean_avoids_overflow_and_precision_loss(
    spark, first, others, count, expected
):
    value = when(col("id") == 0, first).otherwise(others).cast("bigint")
    df = spark.range(count).select(value.alias("value"))
    assert df.agg(exact_mean("value").cast("decimal(21,2)")).first()[0] == expected
