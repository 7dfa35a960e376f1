"""Parse and hash formatted conversations to verify that no text was lost or incorrectly masked."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetsight.llm.chat import parse_turns, unescape
from fleetsight.llm.tasks import get_arrow_schema, ship_library
from fleetsight.operators.frames import union_by_name

_ROWS_PER_BATCH = 1000
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest each conversation from `format_conversations`, using only its text and loss spans.

    `turns_sha256` covers the role, a newline, the text and a newline of each parsed turn.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. Hashing is
    sequential, so all parts of a split conversation stream through one task, a batch at a time.
    """
    ship_library(formatted.sparkSession)
    arrow_schema = get_arrow_schema(formatted.sparkSession, _DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    split_conversations = formatted.filter("NOT is_whole").repartition("conv_id")
    ordered_dfs = formatted.filter(
        "is_whole"
    ), split_conversations.sortWithinPartitions("conv_id", "part")
    return union_by_name(
        df.mapInArrow(digest_partition, _DIGEST_SCHEMA) for df in ordered_dfs
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
