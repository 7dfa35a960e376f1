"""Forecasts for capacity planning."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    regr_slope,
    when,
)

from fleetsight.functions.clock import (
    DAY,
    HOUR,
    interval_literal,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from fleetsight.functions.signals import MODERATE_THRESHOLDS, all_not_null
from fleetsight.sources.workspace import materialize
from fleetsight.tables import DISK

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_HOURS_PER_WEEK = _DAYS_PER_WEEK * _HOURS_PER_DAY

# A day below this fraction of the typical volume, such as one containing only records with bad
# timestamps, is weighted proportionally as a partial day.
_MIN_FULL_DAY_RATIO = 0.25

# Trends measure days from a recent origin to preserve sub-second precision in a double.
_TREND_ORIGIN = datetime(2025, 1, 1)


def forecast_hourly_traffic(
    app_logs: DataFrame, start: datetime, half_life_weeks: float = 8
) -> DataFrame:
    """Forecast hourly requests per known server for the week beginning at `start`.

    Servers are only up part of the time, so per-server counts are too noisy to estimate weekly
    seasonality. It is estimated fleet-wide instead and scaled by each server's share of traffic.
    All earlier requests are used, with exponential decay controlled by `half_life_weeks`.
    """
    hour_offset = (
        time_bucket("app_timestamp", HOUR) - time_bucket(timestamp_literal(start), HOUR)
    ).alias("hour")
    hourly_counts = materialize(
        app_logs.filter(col("app_timestamp") < timestamp_literal(start))
        .groupBy("server_id", hour_offset)
        .count()
    )
    day_offset = floor(col("hour") / _HOURS_PER_DAY)
    age_days = (hourly_counts.agg(F.max(day_offset)).first()[0] or 0) - day_offset
    weight = F.pow(0.5, age_days / (half_life_weeks * _DAYS_PER_WEEK))
    requests = weight * col("count")
    weighted_df = hourly_counts.withColumns(
        {"day": day_offset, "weight": weight, "requests": requests}
    )

    seasonal_rates = lit(_estimate_weekly_seasonality(weighted_df).tolist())
    return (
        weighted_df.groupBy("server_id")
        .agg(F.sum("requests").alias("past_requests"))
        .select("*", posexplode(seasonal_rates).alias("hour", "rate"))
        .select(
            "server_id",
            (timestamp_literal(start) + col("hour") * interval_literal(HOUR)).alias(
                "hour_bucket"
            ),
            F.round(col("past_requests") * col("rate"), 9).alias("predicted_requests"),
        )
    )


def _estimate_weekly_seasonality(weighted_df: DataFrame) -> np.ndarray:
    """Estimate requests in each hour of the next week, per weighted historical request.

    Each estimate is the weekday's mean volume times the hour's share of daily traffic. Weekdays
    with little data are shrunk towards the overall daily mean.
    """

    def sum_by_period(
        df: DataFrame, key: str, period: int, *values: Column
    ) -> np.ndarray:
        sums = np.zeros((period, len(values)))
        grouped_df = df.groupBy(pmod(key, lit(period))).agg(*map(F.sum, values))
        for index, *group_sums in grouped_df.collect():
            sums[index] = group_sums
        return sums.T

    requests = col("requests")
    (hourly_totals,) = sum_by_period(weighted_df, "hour", _HOURS_PER_DAY, requests)
    if not hourly_totals.any():
        return np.zeros(_HOURS_PER_WEEK)
    daily_df = weighted_df.groupBy("day", "weight").agg(
        F.sum("count").alias("volume"), F.sum(requests).alias("requests")
    )
    typical_volume = (
        daily_df.agg(F.sum(requests * col("volume"))).first()[0] / hourly_totals.sum()
    )
    coverage = least(col("volume") / (_MIN_FULL_DAY_RATIO * typical_volume), lit(1.0))
    volumes, observed_days = sum_by_period(
        daily_df, "day", _DAYS_PER_WEEK, requests, coverage * col("weight")
    )
    prior_weight = np.maximum(_MIN_FULL_DAY_RATIO - observed_days, 0)
    weekday_means = (volumes + prior_weight * volumes.sum() / observed_days.sum()) / (
        observed_days + prior_weight
    )
    return np.outer(weekday_means, hourly_totals).ravel() / hourly_totals.sum() ** 2


def forecast_disk_growth(
    metrics: DataFrame,
    limit_mb: int = MODERATE_THRESHOLDS.disk_space_usage_mb,
    min_span_seconds: int = DAY,
    min_mb_per_day: float = 1,
) -> DataFrame:
    """Fit a least-squares disk usage trend per server and estimate the days until `limit_mb`."""
    day_offset = (
        seconds_between(timestamp_literal(_TREND_ORIGIN), "metric_timestamp") / DAY
    )
    slope = regr_slope(DISK, day_offset)
    headroom_mb = limit_mb - col("fitted_mb")
    days_to_limit = when(headroom_mb <= 0, 0.0).when(
        col("mb_per_day") >= min_mb_per_day, headroom_mb / col("mb_per_day")
    )
    return (
        metrics.filter(all_not_null("metric_timestamp") & (col(DISK) >= 0))
        .groupBy("server_id")
        .agg(
            count("*").alias("reading_count"),
            slope.alias("mb_per_day"),
            (avg(DISK) + slope * (F.max(day_offset) - avg(day_offset))).alias(
                "fitted_mb"
            ),
            seconds_between(F.min("metric_timestamp"), F.max("metric_timestamp")).alias(
                "span"
            ),
        )
        .filter(col("span") >= min_span_seconds)
        .withColumn("days_to_limit", days_to_limit)
        .drop("span")
    )
