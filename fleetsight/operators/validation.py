"""Row normalization and validation against table rules."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    length,
    lit,
    lower,
    shiftleft,
    split,
    struct,
    upper,
    when,
)

from fleetsight.concurrency import tasks_for
from fleetsight.functions.clock import timestamp_literal, round_to_second
from fleetsight.functions.signals import any_of, isin_ignore_case, canonicalize_case
from fleetsight.operators.frames import union_by_name
from fleetsight.operators.ordered import flag_first_per_key
from fleetsight.sources.workspace import stage
from fleetsight.tables import Field, Table

REASONS_COLUMN = "reasons"

# Rejection reasons that other jobs look for in the quarantine.
UNREGISTERED_SERVER_REASON = "server_id:unregistered"
DELIVERY_REJECTED_REASON = "delivery:refused"

# Logs compress so well that one input split holds more rows than a task can sort in memory.
_ROWS_PER_TASK = 1_000_000


class ValidationRule(NamedTuple):
    """A rule on one column. `broken` is true for rows that violate it, otherwise false or null."""

    column: str
    reason: str
    broken: Column


def required_rules(table: Table) -> list[ValidationRule]:
    """Build not-null rules for required fields. Empty strings pass."""
    return [
        ValidationRule(field.name, "missing", col(field.name).isNull())
        for field in table.fields
        if field.required
    ]


def range_rules(table: Table) -> list[ValidationRule]:
    """Build minimum and maximum rules for numeric fields. Nulls pass."""
    rules = []
    for field in table.fields:
        out_of_range = []
        if field.minimum is not None:
            out_of_range.append(col(field.name) < field.minimum)
        if field.maximum is not None:
            out_of_range.append(col(field.name) > field.maximum)
        if out_of_range:
            rules.append(
                ValidationRule(field.name, "out_of_range", any_of(out_of_range))
            )
    return rules


def domain_rules(table: Table) -> list[ValidationRule]:
    """Build maximum-length and allowed-value rules for string fields. Nulls pass."""
    rules = []
    for field in table.fields:
        if field.max_length is not None:
            rules.append(
                ValidationRule(
                    field.name, "too_long", length(field.name) > field.max_length
                )
            )
        if field.levels:
            rules.append(
                ValidationRule(
                    field.name,
                    "unknown_level",
                    ~isin_ignore_case(field.name, field.levels),
                )
            )
    return rules


def build_value_rules(table: Table) -> list[ValidationRule]:
    """Build all rules that can be evaluated on a single row."""
    return required_rules(table) + range_rules(table) + domain_rules(table)


def are_in_range(table: Table, *columns: str) -> Column:
    """Return a predicate that is true when all `columns` are non-null and within range."""
    return ~any_of(rule.broken for rule in range_rules(table) if rule.column in columns)


def nullify_out_of_range(df: DataFrame, table: Table) -> DataFrame:
    """Replace out-of-range numbers with null."""
    return df.withColumns(
        {
            rule.column: when(~rule.broken, col(rule.column))
            for rule in range_rules(table)
        }
    )


def flag_violations(df: DataFrame, rules: Iterable[ValidationRule]) -> DataFrame:
    """Append rule violations to `REASONS_COLUMN` as comma-separated `column:reason` entries.

    Reasons are kept as a string, null for valid rows, because that is the cheapest to shuffle.
    """
    rules = list(rules)
    existing_reasons = [col(REASONS_COLUMN)] if REASONS_COLUMN in df.columns else []
    new_reasons = [when(rule.broken, f"{rule.column}:{rule.reason}") for rule in rules]
    has_violation = any_of(
        [
            *(reasons != "" for reasons in existing_reasons),
            *(rule.broken for rule in rules),
        ]
    )
    return df.withColumn(
        REASONS_COLUMN,
        when(has_violation, concat_ws(",", *existing_reasons, *new_reasons)),
    )


def is_valid_row() -> Column:
    return col(REASONS_COLUMN).isNull()


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rule violations."""
    return validated_df.filter(is_valid_row()).drop(REASONS_COLUMN)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, with their rejection reasons as an array."""
    return validated_df.filter(~is_valid_row()).withColumn(
        REASONS_COLUMN, split(REASONS_COLUMN, ",")
    )


def normalize_value(field: Field, value: Column) -> Column:
    """Normalize `value` to the storage format of `field` and alias it to the field name."""
    if field.whole_seconds:
        value = round_to_second(value)
    if field.case:
        value = lower(value) if field.case == "lower" else upper(value)
    if field.levels:
        value = canonicalize_case(value, field.levels)
    return value.alias(field.name)


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Cast `df` to the schema of `table` and normalize its values.

    A value that cannot be cast becomes null and is flagged as unreadable. A missing column is
    filled with null, or with `now` if that is its default.
    """
    input_types = {column.name.lower(): column.dataType for column in df.schema}
    output_cols, cast_rules = [], []
    for field in table.fields:
        if field.name in input_types:
            raw = col(field.name)
        else:
            raw = timestamp_literal(now) if field.defaults_to_now else lit(None)
        typed = raw
        if input_types.get(field.name) != field.type:
            typed = raw.try_cast(field.type)
            cast_rules.append(
                ValidationRule(
                    field.name, "unreadable", raw.isNotNull() & typed.isNull()
                )
            )
        output_cols.append(normalize_value(field, typed))
    return flag_violations(df.drop(REASONS_COLUMN), cast_rules).select(
        *output_cols, REASONS_COLUMN
    )


def flag_unknown_servers(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Flag rows whose `server_id` is not in the `servers` registry."""
    registered = servers.select("server_id", lit(True).alias("_registered"))
    rule = ValidationRule("server_id", "unregistered", col("_registered").isNull())
    return flag_violations(df.join(registered, "server_id", "left"), [rule]).drop(
        "_registered"
    )


def flag_duplicate_keys(
    validated_df: DataFrame,
    table: Table,
    stored_df: DataFrame | None,
    num_partitions: int,
) -> DataFrame:
    """Flag all but the first valid row per key as duplicates, or all if the key is already stored.

    Rows are ordered by `received_at`, with ties broken by the other columns in ascending order.
    """
    key_cols = list(table.key)
    candidates = validated_df.withColumn("_stored", lit(False))
    if stored_df is not None:
        stored_keys = stored_df.select(key_cols).withColumn("_stored", lit(True))
        candidates = union_by_name([candidates, stored_keys])
    sort_cols = [
        "received_at",
        *(name for name in table.content if name not in key_cols),
    ]
    order = [
        desc("_stored"),
        asc_nulls_first(REASONS_COLUMN),
        *map(asc_nulls_last, sort_cols),
    ]
    packed_key = shiftleft("server_id", 32).bitwiseXOR(col(table.row_id))
    ranked = flag_first_per_key(
        candidates, key_cols, order, "_first", num_partitions, packed_key
    )
    rule = ValidationRule(table.row_id, "repeated", is_valid_row() & ~col("_first"))
    return flag_violations(ranked.filter(~col("_stored")), [rule]).drop(
        "_stored", "_first"
    )


def judge_log(
    df: DataFrame,
    table: Table,
    servers: DataFrame,
    stored_df: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return all rows, normalized, with their rejection reasons, evenly range-partitioned by key."""
    validated_df = flag_unknown_servers(
        flag_violations(conform_to_schema(df, table, now), build_value_rules(table)),
        servers,
    )
    num_partitions = max(tasks_for(df), math.ceil(df.count() / _ROWS_PER_TASK))
    return flag_duplicate_keys(validated_df, table, stored_df, num_partitions)


def validate_deliveries(
    df: DataFrame, table: Table, servers: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Validate deliveries all-or-nothing: one invalid row rejects its entire delivery.

    A delivery is the rows that share a `server_id` and `received_at`. Values are checked without
    normalization. A row is a duplicate unless it arrived strictly before every other row with its
    key. Valid rows in a rejected delivery get the reason `DELIVERY_REJECTED_REASON`.
    """
    key_cols = list(table.key)
    delivery_cols = ["server_id", "received_at"]
    arrivals = df.select(*key_cols, "received_at")
    if stored_df is not None:
        # Stored keys get a null time, which sorts first and equals nothing, so they take precedence.
        arrivals = union_by_name([arrivals, stored_df.select(key_cols)])
    duplicate_keys = stage(
        arrivals.groupBy(*key_cols, "received_at")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.min(struct("received_at", "count")).alias("_first"),
            F.sum("count").alias("count"),
        )
        .filter(col("count") > 1)
        .select(*key_cols, "_first")
    )
    is_earliest = col("_first.received_at").eqNullSafe(col("received_at"))
    is_duplicate = col("_first").isNotNull() & ~(
        is_earliest & (col("_first.count") == 1)
    )
    validated_df = flag_violations(
        flag_unknown_servers(df, servers).join(duplicate_keys, key_cols, "left"),
        [
            *build_value_rules(table),
            ValidationRule(table.row_id, "repeated", is_duplicate),
        ],
    )
    rejected_deliveries = (
        get_rejected_rows(validated_df)
        .groupBy(delivery_cols)
        .agg(lit(DELIVERY_REJECTED_REASON).alias("_why"))
    )
    return validated_df.join(stage(rejected_deliveries), delivery_cols, "left").select(
        *table.columns, coalesce(REASONS_COLUMN, "_why").alias(REASONS_COLUMN)
    )


def validate_new_entries(
    entries: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Validate the distinct new rows for a registry or lookup table with unique ids and names.

    An entry is rejected if it violates a value rule or one of its unique values is already in
    `existing`, ignoring case. Of the rest, any that shares a unique value with an earlier entry is
    rejected as a duplicate.
    """
    unique_exprs = {name: col(name) for name in table.key}
    unique_exprs |= {
        field.name: lower(field.name) for field in table.fields if field.unique
    }
    sort_key = struct(*sorted(table.columns, key=lambda name: name != "received_at"))

    validated_df = flag_violations(
        entries.select(table.columns).distinct(), build_value_rules(table)
    )
    for name, value in unique_exprs.items():
        existing_values = existing.select(value.alias("_taken")).distinct()
        validated_df = validated_df.join(
            existing_values, value == col("_taken"), "left"
        )
        validated_df = flag_violations(
            validated_df, [ValidationRule(name, "taken", col("_taken").isNotNull())]
        ).drop("_taken")

    eligible_df = get_valid_rows(validated_df)
    validated_df = validated_df.withColumn("_eligible", is_valid_row())
    for name, value in unique_exprs.items():
        first_per_value = eligible_df.groupBy(value.alias("_value")).agg(
            F.min(sort_key).alias("_first")
        )
        validated_df = validated_df.join(
            first_per_value, value == col("_value"), "left"
        )
        rule = ValidationRule(
            name, "repeated", col("_eligible") & (sort_key > col("_first"))
        )
        validated_df = flag_violations(validated_df, [rule]).drop("_value", "_first")
    return validated_df.drop("_eligible")
