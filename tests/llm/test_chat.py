"""Round-trip tests for chat formatting. The turns defined here are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from fleetsight.llm.chat import format_conversations
from fleetsight.llm.chat_audit import compute_conversation_digests
from fleetsight.llm.queries import read_table
from tests.llm.corpus import sample, table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_round_trip(formatted_df, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        sort_key = float("inf") if turn is None else turn
        conversations[conv_id].append((sort_key, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(assistant_text), digests[1])
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted_df).collect()
    } == expected


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", r"é \ </turn>"), (1, 0, "user", "#### ü")]
    *_, text, loss_spans = format_conversations(
        table(spark, rows, TURNS_SCHEMA)
    ).first()
    assert (
        text
        == "### user:\n#\\#\\## ü</turn>\n### assistant:\né \\\\ <\\/turn></turn>\n"
    )
    assert [text[start:end] for start, end in loss_spans] == [r"é \\ <\/turn>"]


def test_round_trips_sample_data(spark, sample_dir):
    formatted_df = format_conversations(read_table(spark, sample_dir, "conversations"))
    assert_round_trip(
        formatted_df, [row.values() for row in sample(sample_dir, "conversations")]
    )


def test_round_trips_control_strings_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    fragments = ["#", "###", "### assistant:\n", "</turn>", "</turn", *"\\\n: 😀a"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    key_values = [None, *range(-3, 30)]
    rows = [
        (
            *rng.choices(key_values, k=2),
            rng.choice(["assistant", None, random_text()]),
            random_text() or None,
        )
        for _ in range(1500)
    ]
    rows += [*rows[:100], (99, 0, "assistant", "#\\é" * 700_000)]
    formatted_df = format_conversations(
        add_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    )
    assert_round_trip(formatted_df, rows)
    assert sum(row.text.count("</turn>") for row in formatted_df.collect()) == len(rows)


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [(1, min(turn, 900), "assistant", f"say {turn}") for turn in range(2000)]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    formatted_df = format_conversations(
        turns_df, turns_per_part=100, bytes_per_part=2000
    )
    assert max(len(row.text) for row in formatted_df.collect()) < 2100
    assert_round_trip(formatted_df, rows)


def test_sorts_tied_turns_across_multiple_buckets(spark):
    rows = [(1, None, "assistant", f"say {i}") for i in range(1500)]
    rows += [
        (1, 0, "user", "first"),
        (2, 0, "user", "short"),
        *[(None, 7, "user", "again")] * 1500,
    ]
    formatted_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), bytes_per_part=200
    )
    turns_per_bucket = Counter()
    for row in formatted_df.collect():
        turns_per_bucket[row.conv_id, row.part.piece >> 32] += row.n_turns
        assert row.is_whole == (row.conv_id == 2)
    assert max(turns_per_bucket.values()) < 400
    assert_round_trip(formatted_df, rows)


def test_handles_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
