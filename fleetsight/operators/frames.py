"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, spark_partition_id, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, needs no Python workers."""
    structs = (struct(*map(lit, row)) for row in rows)
    return spark.range(0, 1, 1, 1).select(inline(array(*structs))).toDF(*columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Safe to nest."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(
    rows: DataFrame, keys: Sequence[str], *summaries: DataFrame
) -> DataFrame:
    """Left join each summary to `rows` on `keys`. Summaries must have at most one row per key."""
    return reduce(
        lambda acc, summary: acc.join(summary, list(keys), "left"), summaries, rows
    )


def aggregate_after_join(
    joined_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply `groupBy(keys).agg(...)` to the result of a join on a subset of `keys`.

    A plain aggregation would reuse the join's partitioning, which Spark preserves by leaving a hot
    key in one task. Grouping by a struct forces a separate shuffle, so a skewed join can be split.
    """
    aggregated_df = joined_df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])


def sort_result(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a result that is small relative to the cost of computing it.

    A global sort runs the preceding stage twice, first to sample it. Rebalancing beforehand makes
    that stage a cheap shuffle read. Ties are broken by partition ID, so rows with the same sort key
    can be split across tasks.
    """
    return rows.hint("rebalance").orderBy(*order_by, spark_partition_id())
