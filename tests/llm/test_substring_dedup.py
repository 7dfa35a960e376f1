"""Tests for suffix arrays and substring deduplication against brute-force results."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetsight.llm import queries
from fleetsight.llm.substring_dedup import remove_repeated_passages
from fleetsight.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)


def reference_removals(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"x" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", mask)
        ], kept_bytes
    return results


@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(-1, 3)), max_size=90),
    st.integers(1, 20),
)
def test_longest_previous_factors(byte_rank_pairs, limit):
    data = bytes(byte for byte, _ in byte_rank_pairs) + bytes(limit)
    doc_ranks = [rank for _, rank in byte_rank_pairs] + [-1] * limit
    expected = [
        max(
            (
                len(os.path.commonprefix([data[i : i + limit], data[j:]]))
                for j in range(len(data))
                if 0 <= doc_ranks[j] < rank
            ),
            default=0,
        )
        for i, rank in enumerate(doc_ranks)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.array(doc_ranks), limit
    )
    assert actual.tolist() == expected


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in sample(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_removals(texts).items()
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    "length, block_bytes, fan_in", [(50, 1 << 22, 8), (50, 9000, 3), (17, 20_000, 2)]
)
def test_results_are_independent_of_block_size_and_fan_in(
    spark, length, block_bytes, fan_in
):
    rng = random.Random(length)
    passages = [
        generate_random_text("common", 9),
        generate_random_text("rare", 60),
        "é漢😀" * 20,
        "a" * 130,
        "\0" * 60,
    ]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [passages[0], passage[rng.randrange(40) :][: rng.randrange(200)]]
        )

    texts = [
        "".join(
            sample_fragment() + generate_random_text(rng.random(), rng.randrange(4))
            for _ in range(rng.randrange(5))
        )
        for _ in range(400)
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), length, block_bytes, fan_in)
    )
    assert {
        doc_id: ([tuple(span.values()) for span in row["removed"]], row["kept_bytes"])
        for doc_id, row in actual.items()
    } == reference_removals(dict(enumerate(texts)), length)


def test_removal_inside_multibyte_character_leaves_valid_utf8(spark):
    shared_text = generate_random_text(1, 20)
    corpus_df = documents(spark, [f"é{shared_text}😀", f"<ĩ{shared_text}😁>"])
    deduped_row = collect_by_id(remove_repeated_passages(corpus_df))[1]
    assert (deduped_row["text"], len(deduped_row["kept_bytes"])) == ("<>", 4)


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 200_000)
    short_text = generate_random_text(2)
    rows = [
        (None, short_text),
        (1, short_text * 2),
        (1, short_text * 2),
        (2, None),
        (3, long_text),
        (4, f"#{long_text}"),
    ]
    corpus_df = add_conflicting_columns(
        table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    actual = (
        remove_repeated_passages(corpus_df)
        .select("doc_id", "text", "block", "`a.b`")
        .collect()
    )
    expected = [
        (None, ""),
        (1, short_text * 2),
        (1, short_text * 2),
        (2, ""),
        (3, long_text),
        (4, "#"),
    ]
    actual.sort(key=lambda row: row.doc_id or 0)
    assert actual == [(*row, "mine", "mine") for row in expected]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert (
        remove_repeated_passages(documents(spark, [None, ""]))
        .filter("text = ''")
        .count()
        == 2
    )
