"""Log template mining based on token frequencies, with no hand-written masks.

Every line of a message gets a template, so stack traces are covered too. A token slot is variable
if otherwise matching lines have several distinct tokens in it. A token class (a specific word, or
all tokens with a shape such as `0x1f`) that often fills variable slots is treated as a parameter
everywhere, even in lines too rare to show variation. Parameters are masked iteratively until no
more are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fleetsight.functions.clock import WEEK, interval_literal
from fleetsight.sources.workspace import stage

WILDCARD = "<*>"

# Minimum number of distinct tokens for a slot to be considered variable.
_MIN_VARIANTS = 3
# A token class is a parameter if more than this fraction of its occurrences are in variable slots.
_PARAMETER_RATIO = 1 / 3
# Matches letters and inner hyphens, with optional surrounding punctuation.
_PLAIN_WORD_PATTERN = r"^[^\p{L}\p{N}_]*(\p{L}(?:[\p{L}-]*\p{L})?)[^\p{L}\p{N}_]*$"


def mine_message_templates(
    production_logs: DataFrame,
    recent_seconds: int = WEEK,
    surge_factor: float = 3,
    min_surge_lines: int = 10,
) -> DataFrame:
    """Return one row per lowercased template, with line counts, an example and two flags.

    `is_new` marks a template first seen in the last `recent_seconds` of the log. `is_surging`
    marks an older one whose share of all lines in that period is at least `surge_factor` times its
    earlier share. Missing or future timestamps fall back to `received_at`.
    """
    templates = stage(
        _aggregate_by_template(_count_distinct_lines(production_logs, recent_seconds))
    )
    while not (parameters := stage(_find_parameter_positions(templates))).isEmpty():
        templates = stage(
            _aggregate_by_template(_mask_parameters(templates, parameters))
        )

    recent_count = col("recent_count")
    earlier_count = col("line_count") - col("recent_count")
    volume_ratio = templates.agg(
        try_divide(F.sum(recent_count), F.sum(earlier_count))
    ).scalar()
    is_frequent = (recent_count >= min_surge_lines) & (
        recent_count >= surge_factor * earlier_count * volume_ratio
    )
    return templates.select(
        array_join("words", " ").alias("template"),
        "line_count",
        "recent_count",
        "first_seen",
        "last_seen",
        ((earlier_count == 0) & volume_ratio.isNotNull()).alias("is_new"),
        ((earlier_count > 0) & is_frequent).alias("is_surging"),
        "example",
    )


def _count_distinct_lines(production_logs: DataFrame, recent_seconds: int) -> DataFrame:
    timestamped_df = production_logs.withColumn(
        "time", least("prod_timestamp", "received_at")
    )
    recent_cutoff = timestamped_df.agg(
        F.max("time") - interval_literal(recent_seconds)
    ).scalar()
    return (
        timestamped_df.withColumn("is_recent", col("time") > recent_cutoff)
        .withColumn("line", explode(split("message", "\n")))
        .groupBy(trim(regexp_replace("line", r"\s+", " ")).alias("example"))
        .agg(
            count("*").alias("line_count"),
            count_if("is_recent").alias("recent_count"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
        .filter(col("example") != "")
        .withColumn("words", split(lower("example"), " "))
    )


def _find_parameter_positions(templates: DataFrame) -> DataFrame:
    """Return the `positions` of the unmasked parameters in each template."""
    tokens = _explode_words(templates)
    is_wildcard = col("word") == WILDCARD
    has_variants = (count_distinct("word") >= _MIN_VARIANTS) | bool_or(is_wildcard)
    variable_slots = (
        tokens.groupBy("place").agg(has_variants.alias("varies")).filter("varies")
    )
    flagged_tokens = stage(
        tokens.filter(~is_wildcard)
        .join(stage(variable_slots), "place", "left")
        .withColumn("varies", col("varies").isNotNull() & col("has_context"))
        .drop("place", "word")
    )
    variable_ratio = F.sum(when(col("varies"), col("line_count"))) / F.sum("line_count")
    token_classes = flagged_tokens.groupBy("kind").agg(
        (variable_ratio > _PARAMETER_RATIO).alias("is_parameter")
    )
    return (
        flagged_tokens.join(stage(token_classes.filter("is_parameter")), "kind", "left")
        .filter(col("varies") | col("is_parameter"))
        .groupBy("id")
        .agg(collect_list("position").alias("positions"))
    )


def _id() -> Column:
    return unhex(md5("example")).alias("id")


def _explode_words(templates: DataFrame) -> DataFrame:
    """Return one row per token, with its class (`kind`) and slot key (`place`).

    The slot key hashes the line length, the token's position and the other plain words. Numbers
    and codes are excluded, because otherwise no two lines would share a slot.
    """

    def hash_token(token: Column, position: Column) -> Column:
        return when(
            token.rlike(_PLAIN_WORD_PATTERN), xxhash64(position, token)
        ).otherwise(0)

    # Combine token hashes with XOR so that excluding one token takes a single operation.
    zero = lit(0).cast("bigint")
    line_hash = aggregate(
        transform("words", hash_token), zero, lambda acc, x: acc.bitwiseXOR(x)
    )
    token, position = col("word"), col("position")
    context_hash = col("whole").bitwiseXOR(hash_token(token, position))
    token_shape = regexp_replace(
        regexp_replace(token, r"\p{L}+", "a"), r"a?\p{N}[a\p{N}]*", "0"
    )
    plain_word = nullif(regexp_extract(token, _PLAIN_WORD_PATTERN, 1), lit(""))
    return (
        templates.select(
            _id(), "*", line_hash.alias("whole"), size("words").alias("length")
        )
        .select("*", posexplode("words").alias("position", "word"))
        .select(
            *("id", "line_count", "position", "word"),
            xxhash64("length", position, context_hash).alias("place"),
            (context_hash != 0).alias("has_context"),
            coalesce(plain_word, token_shape).alias("kind"),
        )
    )


def _mask_parameters(lines: DataFrame, parameters: DataFrame) -> DataFrame:
    def mask_token(token: Column, position: Column) -> Column:
        return when(array_contains("positions", position), WILDCARD).otherwise(token)

    joined_df = lines.select("*", _id()).join(parameters, "id", "left")
    return joined_df.withColumn("words", transform("words", mask_token))


def _aggregate_by_template(lines: DataFrame) -> DataFrame:
    return lines.groupBy("words").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("recent_count").alias("recent_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )
