"""Round-trip tests comparing packed sequences with their source documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from fleetsight.llm.packing import pack_documents
from fleetsight.llm.sequences import assemble_sequences
from fleetsight.llm.token_counts import get_default_tokenizer_file
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)


def test_token_positions_match_placements_for_edge_case_rows(spark):
    capacity = 64
    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    rows = [
        *((n, generate_random_text(n, n), f"source {n % 3}") for n in range(1, 30)),
        *[(30, "é<|endoftext|>語", None)] * 3,
        (30, generate_random_text("same id", 5000), None),
        (31, " a" * 2 * capacity, None),
        (32, "", None),
        (None, None, None),
        (None, "no id", None),
    ]
    corpus_df = add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    placements_df = pack_documents(corpus_df, capacity)
    sequences = {
        row[0]: row
        for row in assemble_sequences(corpus_df, placements_df, capacity).collect()
    }

    actual, expected = Counter(), Counter()
    for chunk in placements_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (chunk.doc_id, chunk.n_tokens) in zip(sequence.doc_ids, sequence.lengths)
        assert len(sequence.token_ids) == sum(sequence.lengths) <= capacity
        tokens = sequence.token_ids[chunk.position :][: chunk.n_tokens]
        actual[chunk.doc_id, chunk.first_token, tuple(tokens)] += 1
    for doc_id, text, _ in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids
        for start in range(0, max(len(tokens), 1), capacity):
            expected[doc_id, start, tuple(tokens[start : start + capacity])] += 1
    assert actual == expected


@pytest.mark.parametrize(
    "text, capacity", [("another text", 8), (generate_random_text(1, 20), 16)]
)
def test_rejects_placements_with_mismatched_text_or_capacity(spark, text, capacity):
    placements_df = pack_documents(documents(spark, [generate_random_text(1, 20)]), 8)
    with pytest.raises(PySparkException, match="do not fit"):
        assemble_sequences(documents(spark, [text]), placements_df, capacity).collect()


def test_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert assemble_sequences(empty_df, pack_documents(empty_df)).collect() == []
