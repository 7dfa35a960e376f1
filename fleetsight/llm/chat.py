"""Format conversations for training, with a loss mask over the text the model should learn.

A turn is serialized as `### role:\\n`, its text and `</turn>\\n`. Roles and texts are escaped by
doubling each backslash and inserting one after the first character of every delimiter, so they
never contain a delimiter and unescaping restores the original.

Formatting is vectorized and builds no per-turn strings. A batch of turns is five columns of
segments, each scattered into one preallocated Arrow buffer at offsets computed from their lengths.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from fleetsight.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    positions_to_indices,
    concat_ranges,
    build_struct_lists,
)
from fleetsight.llm.columns import sanitize_text
from fleetsight.llm.tasks import Columns, map_batches
from fleetsight.sources.workspace import stage

_TURN_MARK, _ROLE_END, _TURN_END = "###", ":\n", "</turn>"
_OPENING = f"{_TURN_MARK} "
_CLOSING = f"{_TURN_END}\n"
_ESCAPE_BYTE = ord("\\")
_PARTS_PER_SLICE = 32
_PIECE_BITS = 32

_TURN_PATTERN = re.compile(f"{_OPENING}(.*?){_ROLE_END}(.*?){_CLOSING}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_FORMATTED_SCHEMA = (
    "conv_id bigint, part struct<turn_range: bigint, piece: bigint>, is_whole boolean, "
    "n_turns bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
)


def format_conversations(
    turns: DataFrame,
    learned_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
    bytes_per_part: int = 1 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text with loss spans.

    Returns `conv_id`, `part`, `n_turns`, the formatted `text`, and `loss_spans`: the code point
    range `[start, end)` of the text of each turn whose role is in `learned_roles`. A conversation
    is one row, flagged `is_whole`, unless it exceeds `turns_per_part` turn numbers or
    `bytes_per_part`. It is then split at turn boundaries, and `part` gives the order of its rows.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns, and are distributed across tasks no
    matter how many share a turn number. Rows with a null id form one conversation. Other columns
    are ignored. Texts are never truncated, and empty input produces empty output.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(np.iinfo(np.int64).max))
    turn_bytes = (
        octet_length("role")
        + octet_length("text")
        + len(_OPENING + _ROLE_END + _CLOSING)
    )
    preceding_window = (
        Window.partitionBy("conv_id", "turn_range", "slice")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed_turns = turns.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        floor(turn / turns_per_part).alias("turn_range"),
        turn.alias("turn"),
        sanitize_text("role"),
        sanitize_text(),
    )
    is_long = (F.min("turn_range") < F.max("turn_range")) | (
        F.sum(turn_bytes) > bytes_per_part
    )
    length_flags = bucketed_turns.groupBy(col("conv_id").alias("long_id")).agg(
        is_long.alias("is_long")
    )
    flagged_turns = bucketed_turns.withColumn("size", turn_bytes).join(
        stage(length_flags.filter("is_long")),
        col("conv_id").eqNullSafe(col("long_id")),
        "left",
    )
    piece_in_slice = floor(
        zeroifnull(F.sum(turn_bytes).over(preceding_window)) / bytes_per_part
    )
    parts = (
        _assign_slices(flagged_turns, _PARTS_PER_SLICE * bytes_per_part)
        .withColumn("piece", shiftleft("slice", _PIECE_BITS) + piece_in_slice)
        .groupBy("conv_id", "turn_range", "slice", "piece")
        .agg(
            sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
            F.sum(turn_bytes).alias("size"),
            F.max("is_long").isNull().alias("is_whole"),
        )
        .withColumn("part", struct("turn_range", "piece"))
    )
    return map_batches(
        parts,
        partial(_format_parts, list(learned_roles)),
        _FORMATTED_SCHEMA,
        sizes=lambda batch: batch["size"],
    )


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a text produced by `format_conversations`."""
    for match in _TURN_PATTERN.finditer(formatted_text):
        yield unescape(match[1]), unescape(match[2])


def unescape(escaped: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", escaped)


def _assign_slices(turns: DataFrame, bytes_per_slice: int) -> DataFrame:
    """Add a `slice` column that splits turn ranges too large for one task, preserving turn order.

    Any number of turns may share a turn number, so oversized ranges are range-partitioned on the
    full sort key. Rows are first given unique ids and staged, so a retried task assigns duplicate
    turns to the same slices as before.
    """
    keyed_turns = turns.withColumn("range", struct("conv_id", "turn_range"))
    range_sizes = (
        keyed_turns.filter("is_long").groupBy("range").agg(F.sum("size").alias("bytes"))
    )
    oversized_ranges = stage(range_sizes.filter(col("bytes") > bytes_per_slice))
    num_slices = math.ceil(
        (oversized_ranges.agg(F.sum("bytes")).first()[0] or 0) / bytes_per_slice
    )
    unsliced_turns = keyed_turns.withColumn("slice", lit(0).cast("bigint"))
    if not num_slices:
        return unsliced_turns
    turns_to_slice = unsliced_turns.join(oversized_ranges, "range", "left_semi")
    sliced_turns = (
        stage(turns_to_slice.withColumn("slice", monotonically_increasing_id()))
        .repartitionByRange(num_slices, "conv_id", "turn", "role", "text", "slice")
        .withColumn("slice", spark_partition_id())
    )
    return unsliced_turns.join(oversized_ranges, "range", "left_anti").union(
        stage(sliced_turns)
    )


def _format_parts(learned_roles: list[str], parts: pa.RecordBatch) -> Columns:
    turns = parts["turns"].flatten()
    turn_offsets = lengths_to_offsets(parts["turns"].value_lengths().to_numpy())
    columns = [
        _repeat_segment(_OPENING, len(turns)),
        _escape_texts(
            ByteStringArray.of(turns.field("role")), (_TURN_MARK, _TURN_END, _ROLE_END)
        ),
        _repeat_segment(_ROLE_END, len(turns)),
        _escape_texts(ByteStringArray.of(turns.field("text")), (_TURN_MARK, _TURN_END)),
        _repeat_segment(_CLOSING, len(turns)),
    ]
    offsets = lengths_to_offsets(
        np.column_stack([column.lengths for column in columns]).ravel()
    )
    starts = offsets[:-1].reshape(-1, len(columns)).T
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for column, column_starts in zip(columns, starts):
        output[concat_ranges(column_starts, column.lengths)] = column.data

    part_offsets = offsets[turn_offsets * len(columns)]
    char_offsets = lengths_to_offsets(output & 0xC0 != 0x80)
    is_loss_turn = pc.is_in(turns.field("role"), pa.array(learned_roles, pa.string()))
    loss_turn_indices = np.flatnonzero(is_loss_turn.to_numpy(zero_copy_only=False))
    part_indices = positions_to_indices(turn_offsets, loss_turn_indices)
    text_starts, text_ends = char_offsets[starts[-2:, loss_turn_indices]]
    part_starts = char_offsets[part_offsets[part_indices]]
    return {
        "conv_id": parts["conv_id"],
        "part": parts["part"],
        "is_whole": parts["is_whole"],
        "n_turns": np.diff(turn_offsets),
        "text": ByteStringArray(output, part_offsets).to_arrow(),
        "loss_spans": build_struct_lists(
            part_indices,
            len(parts),
            start=text_starts - part_starts,
            end=text_ends - part_starts,
        ),
    }


def _repeat_segment(segment: str, count: int) -> ByteStringArray:
    return ByteStringArray.of(pa.repeat(segment, count))


def _escape_texts(texts: ByteStringArray, delimiters: Sequence[str]) -> ByteStringArray:
    data, offsets = texts
    insert_positions = [np.flatnonzero(data == _ESCAPE_BYTE)]
    for delimiter in map(str.encode, delimiters):
        matches = np.flatnonzero(data == delimiter[0])
        matches = matches[
            matches + len(delimiter)
            <= offsets[positions_to_indices(offsets, matches) + 1]
        ]
        for i in range(1, len(delimiter)):
            matches = matches[data[matches + i] == delimiter[i]]
        insert_positions.append(matches + 1)
    insert_positions = np.sort(np.concatenate(insert_positions))
    return ByteStringArray(
        np.insert(data, insert_positions, _ESCAPE_BYTE),
        offsets + np.searchsorted(insert_positions, offsets),
    )
