"""Readers for raw input tables, each stored as `<table>.parquet` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsight.functions.clock import timestamp_literal
from fleetsight.sources.files import SharedPath
from fleetsight.tables import Table


def get_input_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return SharedPath(spark, get_input_path(data_dir, table)).exists()


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the raw rows of `table`, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(get_input_path(data_dir, table))


def read_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read_input(spark, data_dir, table) for table in tables}


def split_by_arrival_time(
    logs: Mapping[Table, DataFrame], cutoffs: Iterable[datetime]
) -> list[dict[Table, DataFrame]]:
    """Split logs into batches by `received_at`, starting a new batch at each of `cutoffs`."""

    def filter_by_arrival(
        df: DataFrame, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        if start is not None:
            df = df.filter(col("received_at") >= timestamp_literal(start))
        return (
            df
            if end is None
            else df.filter(col("received_at") < timestamp_literal(end))
        )

    return [
        {table: filter_by_arrival(df, start, end) for table, df in logs.items()}
        for start, end in pairwise([None, *sorted(cutoffs), None])
    ]
