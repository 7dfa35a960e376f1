"""Merge legacy per-server shard tables into a single table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, trim, when

from fleetsight.operators.frames import union_by_name
from fleetsight.operators.validation import normalize_value
from fleetsight.tables import (
    APP_LOGS,
    RECEIVED_AT,
    SHARD_REQUESTS,
    TEXT,
    TIME,
    Field,
    Table,
)

MERGED_REQUESTS = Table(
    "merged_requests",
    (
        *(field for field in APP_LOGS.fields if field != RECEIVED_AT),
        Field("bad_columns", TEXT),
    ),
    time=APP_LOGS.time,
)

_SHARD_NAME_PATTERN = r"\Asrv_([0-9]{1,18})_requests\z"

# Stricter than Spark's casts, which also accept plus signs, decimals, time zones and date-only
# values. Valid exports never contain those.
_NUMBER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!9999)[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def union_shards(shards: Mapping[int, DataFrame]) -> DataFrame:
    """Union typed per-server tables, keyed by server ID, without deduplicating."""
    return union_by_name(
        shard_df.select(lit(server_id).cast("bigint").alias("server_id"), "*")
        for server_id, shard_df in shards.items()
    )


def parse_request_exports(exports_df: DataFrame) -> DataFrame:
    """Parse text exports into typed, normalized requests.

    Values that fail to parse become null, and their column names are listed in `bad_columns`.
    """
    fields = [
        field for field in APP_LOGS.fields if field.name in SHARD_REQUESTS.columns
    ]
    parsed_cols = {
        field.name: _parse_field(field) for field in fields if field.type != TEXT
    }
    parse_failures = [
        when(col(name).isNotNull() & value.isNull(), name)
        for name, value in parsed_cols.items()
    ]
    return exports_df.select(
        regexp_extract("shard_name", _SHARD_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("server_id"),
        *(
            normalize_value(field, parsed_cols.get(field.name, col(field.name)))
            for field in fields
        ),
        concat_ws(",", *parse_failures).alias("bad_columns"),
    )


def _parse_field(field: Field) -> Column:
    text = trim(field.name)
    return when(
        text.rlike(_TIMESTAMP_PATTERN if field.type == TIME else _NUMBER_PATTERN),
        text.try_cast(field.type),
    )
