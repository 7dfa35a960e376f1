"""Assemble the token ids of packed training sequences."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    flatten,
    raise_error,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from fleetsight.llm.arrays import lengths_to_offsets, concat_ranges
from fleetsight.llm.columns import doc_id, sanitize_text
from fleetsight.llm.packing import text_cluster_id
from fleetsight.llm.tasks import Columns, map_batches
from fleetsight.llm.token_counts import get_default_tokenizer_file

_PIECE_SCHEMA = (
    "doc_id bigint, cluster_id bigint, first_token bigint, token_ids array<int>"
)


def assemble_sequences(
    documents: DataFrame,
    placements: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build one row of token ids per sequence in `placements`.

    `placements` must come from `pack_documents` with the same documents, capacity and tokenizer.
    Placements that do not match them raise an error.

    Returns `sequence_id`, the unpadded `token_ids`, and the `doc_ids` and `lengths` of the pieces
    in the sequence, which a trainer can use to mask cross-document attention.

    Null text produces a piece of length 0. Rows that share an id, including null, each contribute
    their own tokens, once per placement. Other columns are ignored. Texts are never truncated, and
    empty input returns an empty result.
    """
    join_key = struct("doc_id", "cluster_id", "first_token").alias("piece")
    tokens_df = _tokenize_into_pieces(documents, capacity, tokenizer_file).select(
        join_key, "token_ids"
    )
    matching_tokens = when(array_size("token_ids") == col("n_tokens"), col("token_ids"))
    validated_tokens = matching_tokens.otherwise(
        raise_error("The placements do not fit these documents")
    )
    piece = struct(
        "position", "n_tokens", "doc_id", validated_tokens.alias("token_ids")
    )
    return (
        placements.select(join_key, "sequence_id", "position", "n_tokens", "doc_id")
        .join(tokens_df.dropDuplicates(["piece"]), "piece", "left")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.token_ids").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("lengths"),
        )
    )


def _tokenize_into_pieces(
    documents: DataFrame, capacity: int, tokenizer_file: str | None
) -> DataFrame:
    definition = Path(tokenizer_file or get_default_tokenizer_file()).read_text("utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encode = _load_tokenizer(broadcast_definition.value).encode
        encoded = [
            encode(text, add_special_tokens=False).ids
            for text in batch["text"].to_pylist()
        ]
        doc_offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        piece_counts = np.maximum(np.diff(doc_offsets) - 1, 0) // capacity + 1
        doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
        first_tokens = (
            concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        )
        piece_offsets = np.append(
            doc_offsets[doc_indices] + first_tokens, doc_offsets[-1]
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "cluster_id": batch["cluster_id"].take(doc_indices),
            "first_token": first_tokens,
            "token_ids": pa.ListArray.from_arrays(
                piece_offsets, np.fromiter(chain(*encoded), np.int32)
            ),
        }

    return map_batches(
        documents.select(doc_id(), text_cluster_id(), sanitize_text()),
        tokenize_batch,
        _PIECE_SCHEMA,
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
