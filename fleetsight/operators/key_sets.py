"""Bitmap sets of (server, row ID) keys. IDs are sequential, so one row encodes up to 64 keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from fleetsight.tables import BIGINT, Table

KEY_BITMAP_SCHEMA = Table.of(
    "key_set", server_id=BIGINT, word=BIGINT, bits=BIGINT
).schema


def build_key_bitmap(df: DataFrame, id_column: str) -> DataFrame:
    """Return a single-bit bitmap row for each key in `df`, to be combined by `xor_bitmaps`."""
    return df.select(
        "server_id", _word_index(id_column), _bit_mask(id_column).alias("bits")
    )


def xor_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """XOR `bitmaps`, keeping keys that occur an odd number of times. Re-adding a key removes it."""
    merged_df = bitmaps.groupBy("server_id", "word").agg(bit_xor("bits").alias("bits"))
    return merged_df.filter(col("bits") != 0)


def find_keys_in_bitmaps(
    bitmaps: DataFrame, keys: DataFrame, id_column: str
) -> DataFrame:
    """Return the distinct `keys` present in `xor_bitmaps(bitmaps)`, scanning only their ID range.

    Both sides grow with the logs and are grouped by word anyway, so neither is broadcast.
    """
    join_keys = ["server_id", "word"]
    min_word, max_word = (
        keys.select(_word_index(id_column)).agg(F.min("word"), F.max("word")).first()
    )
    lookup_masks = (
        build_key_bitmap(keys, id_column)
        .groupBy(join_keys)
        .agg(bit_or("bits").alias("asked"))
    )
    matched_df = xor_bitmaps(
        bitmaps.filter(col("word").between(min_word, max_word))
        .join(lookup_masks.hint("merge"), join_keys)
        .withColumn("bits", col("bits").bitwiseAND(col("asked")))
    )
    return (
        matched_df.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", "bit") == 1)
        .select("server_id", (shiftleft("word", 6) + col("bit")).alias(id_column))
    )


def _word_index(id_column: str) -> Column:
    return shiftright(id_column, 6).alias("word")


def _bit_mask(id_column: str) -> Column:
    bit_position = col(id_column).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
