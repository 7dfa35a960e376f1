"""Helpers for running Spark jobs concurrently and choosing partition counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MIN_ROWS_PER_PARTITION = 20_000
_MOST_ROWS_PER_RANGE = 1_000_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `jobs` concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def tasks_for(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at max(cores, partitions of `rows`).

    Intended for stages that adaptive query execution does not coalesce, such as cached and
    stateful ones.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    cores = spark.sparkContext.defaultParallelism
    if shuffle_partitions <= cores:
        return shuffle_partitions
    return min(shuffle_partitions, max(cores, rows.rdd.getNumPartitions()))


def choose_range_partitions(rows: DataFrame) -> int:
    """Return a range partition count that uses the cores and lets each partition fit in memory.

    Spark collects on the order of a hundred sample rows per requested partition, even if it later
    coalesces them. The result is therefore based on a count of `rows`, not on the session config.
    """
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, row_count // _MIN_ROWS_PER_PARTITION)
    return max(1, usable_cores, math.ceil(row_count / _MOST_ROWS_PER_RANGE))


def clone_session_with_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """Clone the session with its own shuffle partition count, leaving other queries unaffected.

    A streaming query's number of state partitions is fixed when it first starts.
    """
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    new_session.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
    return new_session
