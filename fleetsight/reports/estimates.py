"""Approximate aggregations that shuffle mergeable per-group sketches instead of raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    lower,
    percentile_approx,
    sequence,
    struct,
    to_date,
    xxhash64,
)

from fleetsight.functions.signals import all_not_null
from fleetsight.tables import CPU, DISK, MEMORY, TEMPERATURE

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_SKETCH_BITS = 14
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_MEASURES = {"cpu": CPU, "memory": MEMORY, "disk": DISK, "temperature": TEMPERATURE}


def build_daily_client_sketches(app_logs: DataFrame, group_column: str) -> DataFrame:
    """Return the request count and a HyperLogLog client sketch per `group_column` and day."""
    # Hash the IP first because the sketch would otherwise ignore empty strings.
    client_hash = xxhash64(lower("client_ip"))
    return (
        app_logs.filter(all_not_null("client_ip", "app_timestamp"))
        .groupBy(group_column, to_date("app_timestamp").alias("log_date"))
        .agg(
            count("*").alias("request_count"),
            hll_sketch_agg(client_hash, _SKETCH_BITS).alias("clients"),
        )
    )


def approx_distinct_clients(app_logs: DataFrame) -> DataFrame:
    """Return the request count and estimated distinct clients per server and day."""
    return (
        build_daily_client_sketches(app_logs, "server_id")
        .withColumn("approx_clients", hll_sketch_estimate("clients"))
        .drop("clients")
    )


def approx_weekly_clients(site_sketches: DataFrame) -> DataFrame:
    """Return trailing 7-day requests and estimated distinct clients per site and active day."""
    return (
        site_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("location", date_add("log_date", "days_later").alias("log_date"))
        .agg(
            F.sum("request_count").alias("week_requests"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
            (F.min("days_later") == 0).alias("had_traffic"),
        )
        .filter("had_traffic")
        .drop("had_traffic")
    )


def approx_resource_percentiles(
    metrics: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 of CPU, memory, disk and temperature for each server."""

    def summarize_measure(name: str, column: str) -> Column:
        percentiles = percentile_approx(
            col(column).cast("double"), list(_PERCENTILES.values()), int(1 / rank_error)
        )
        return struct(
            lit(name).alias("measure"),
            count(column).alias("value_count"),
            *(
                percentiles[index].alias(label)
                for index, label in enumerate(_PERCENTILES)
            ),
        )

    summaries = array(
        *(summarize_measure(name, column) for name, column in _MEASURES.items())
    )
    return (
        metrics.groupBy("server_id")
        .agg(summaries.alias("summaries"))
        .select("server_id", inline_outer("summaries"))
        .filter(col("value_count") > 0)
    )
