"""Helpers for inspecting the physical plans that Spark executes."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run `action` and return the physical plan text of each query it executes."""

    def get_recent_executions(limit: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())[-limit:]]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions(200)
        if execution.executionId() > last_id
    ]


def max_sampled_ranges(plans: list[str]) -> int:
    """Return the largest partition count of any range partitioning in `plans`, or 1 if none.

    Range partitioning samples its input to determine the partition bounds.
    """
    partition_counts = re.findall(
        r"rangepartitioning\(.*, (\d+)\), [A-Z_]+", "\n".join(plans)
    )
    return max(map(int, partition_counts), default=1)
