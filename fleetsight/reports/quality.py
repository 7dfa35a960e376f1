"""Data quality checks on raw logs. Each takes any set of logs and tags results by table name."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    inline,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    try_add,
    try_subtract,
    when,
)

from fleetsight.functions.clock import DAY, HOUR, MINUTE, seconds_between
from fleetsight.functions.signals import any_of, all_not_null
from fleetsight.operators.frames import aggregate_after_join, union_by_name
from fleetsight.operators.ordered import (
    add_prefix_aggregates,
    greatest,
    assign_range_slices,
)
from fleetsight.operators.validation import (
    ValidationRule,
    domain_rules,
    range_rules,
    required_rules,
)
from fleetsight.sources.workspace import stage
from fleetsight.tables import SESSION_KEY, Table

LogsByTable = Mapping[Table, DataFrame]

_SOURCE_KEY = ("table_name", "server_id")
_BITS_PER_WORD = 64


def check_required_values(logs: LogsByTable) -> DataFrame:
    """Return one row per missing required value."""
    return _find_violations(logs, required_rules, lambda rule: [])


def check_value_ranges(logs: LogsByTable) -> DataFrame:
    """Return one row per out-of-range numeric value."""
    return _find_violations(
        logs,
        range_rules,
        lambda rule: [col(rule.column).cast("decimal(21,2)").alias("bad_value")],
    )


def check_domains(logs: LogsByTable) -> DataFrame:
    """Return one row per unknown security level or string exceeding the store's length limit."""

    def get_detail_columns(rule: ValidationRule) -> list[Column]:
        return [
            lit(rule.reason).alias("reason"),
            length(rule.column).alias("char_count"),
        ]

    return _find_violations(logs, domain_rules, get_detail_columns)


def check_key_collisions(logs: LogsByTable) -> DataFrame:
    """Return duplicate keys. `versions` > 1 means the duplicates have conflicting content."""
    # Duplicate keys are rare, so find them first and compare content only for those rows.
    key = [*_SOURCE_KEY, "row_id"]
    duplicate_keys = stage(
        _audit_each_log(
            logs,
            lambda table, df: df.select("server_id", _row_id(table), "received_at"),
        )
        .groupBy(key)
        .agg(count("*").alias("deliveries"), *_received_range_aggs())
        .filter(col("deliveries") > 1)
    )
    contents = _audit_each_log(
        logs, lambda table, df: df.select(_row_id(table), *table.content)
    )
    duplicate_rows = contents.join(duplicate_keys, key)
    return (
        aggregate_after_join(
            duplicate_rows, duplicate_rows.columns, count("*").alias("copies")
        )
        .groupBy(duplicate_keys.columns)
        .agg(count("*").alias("versions"))
        .select(*key, "deliveries", "versions", "first_received", "last_received")
    )


def check_unknown_servers(
    logs: LogsByTable, servers: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return unregistered servers that send logs, flagging those that have applied to register."""
    applicants = applications.groupBy("server_id").agg(lit(True).alias("has_applied"))
    return (
        _audit_each_log(logs, lambda table, df: df.select("server_id", "received_at"))
        .groupBy(*_SOURCE_KEY)
        .agg(count("*").alias("row_count"), *_received_range_aggs())
        .join(servers, "server_id", "left_anti")
        .join(applicants, "server_id", "left")
        .fillna({"has_applied": False})
        .select(
            *_SOURCE_KEY, "row_count", "first_received", "last_received", "has_applied"
        )
    )


def check_session_links(child_logs: LogsByTable, sessions: DataFrame) -> DataFrame:
    """Return orphan rows whose `log_id` matches no session on the same server."""
    child_keys = _audit_each_log(
        child_logs, lambda table, df: df.select("server_id", _row_id(table), "log_id")
    )
    session_keys = stage(sessions.select(*SESSION_KEY).distinct())
    return child_keys.join(session_keys, list(SESSION_KEY), "left_anti").select(
        child_keys.columns
    )


def delivery_lag_report(logs: LogsByTable) -> DataFrame:
    """Summarize delivery lag per table and server. Negative lag indicates clock skew."""
    lags = _audit_each_log(
        logs,
        lambda table, df: df.filter(all_not_null(table.time)).select(
            "server_id", seconds_between(table.time, "received_at").alias("lag")
        ),
    )
    lag = col("lag")
    return lags.groupBy(*_SOURCE_KEY).agg(
        count("*").alias("row_count"),
        count_if(lag < 0).alias("early_rows"),
        count_if(lag > 5 * MINUTE).alias("over_5_minutes"),
        count_if(lag > HOUR).alias("over_1_hour"),
        count_if(lag > DAY).alias("over_1_day"),
        F.max(lag).alias("max_lag_seconds"),
    )


def missing_id_ranges(logs: LogsByTable) -> DataFrame:
    """Return gaps in each server's row ID sequence, which indicate lost rows."""
    ids = _audit_each_log(
        logs, lambda table, df: df.select("server_id", _row_id(table))
    )
    id_ranges = assign_range_slices(
        _find_consecutive_id_ranges(ids), _SOURCE_KEY, ["first"]
    )
    first_id = col("first")
    previous_id = col("previous")
    return (
        add_prefix_aggregates(
            id_ranges, _SOURCE_KEY, ["first"], {"previous": greatest("last")}
        )
        .filter(previous_id + 1 < first_id)
        .select(
            *_SOURCE_KEY,
            (previous_id + 1).alias("first_missing"),
            (first_id - 1).alias("last_missing"),
            try_subtract(first_id - 1, previous_id).alias("missing_count"),
        )
    )


def _find_consecutive_id_ranges(ids: DataFrame) -> DataFrame:
    """Return ranges of consecutive IDs. Packing IDs into bitmaps shrinks the shuffle 64-fold."""
    bit_index = pmod("row_id", lit(_BITS_PER_WORD))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    bitmaps = ids.groupBy(*_SOURCE_KEY, (col("row_id") - bit_index).alias("base")).agg(
        bit_or(mask).alias("bits")
    )
    run_start_bits = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    # Adding 1 flips the trailing ones and the next zero. If that zero is the sign bit, the
    # addition overflows and `try_add` returns null.
    shifted_bits = call_function("shiftrightunsigned", col("bits"), col("position"))
    flipped_bits = shifted_bits.bitwiseXOR(try_add(shifted_bits, lit(1)))
    run_length = bit_count(
        coalesce(shifted_bits.bitwiseAND(flipped_bits), shifted_bits)
    )
    first_id = col("base") + col("position")
    return (
        bitmaps.withColumn(
            "position", explode(sequence(lit(0), lit(_BITS_PER_WORD - 1)))
        )
        .filter(getbit(run_start_bits, "position") == 1)
        .select(
            *_SOURCE_KEY,
            first_id.alias("first"),
            (first_id + (run_length - 1)).alias("last"),
        )
    )


def _audit_each_log(
    logs: LogsByTable, audit: Callable[[Table, DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        audit(table, df).select(lit(table.name).alias("table_name"), "*")
        for table, df in logs.items()
    )


def _find_violations(
    logs: LogsByTable,
    get_rules: Callable[[Table], list[ValidationRule]],
    get_detail_columns: Callable[[ValidationRule], list[Column]],
) -> DataFrame:
    def validate_table(table: Table, df: DataFrame) -> DataFrame:
        rules = get_rules(table)
        violations = [
            when(
                rule.broken,
                struct(
                    lit(rule.column).alias("column_name"), *get_detail_columns(rule)
                ),
            )
            for rule in rules
        ]
        return (
            df.filter(any_of(rule.broken for rule in rules))
            .select("server_id", _row_id(table), inline(array(*violations)))
            .filter(all_not_null("column_name"))
        )

    return _audit_each_log(
        {table: df for table, df in logs.items() if get_rules(table)}, validate_table
    )


def _row_id(table: Table) -> Column:
    return col(table.row_id).alias("row_id")


def _received_range_aggs() -> list[Column]:
    return [
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ]
