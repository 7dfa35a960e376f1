"""Tests for the positional index and benchmark decontamination against brute-force results."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark import Broadcast, SparkContext

from fleetsight.llm import queries
from fleetsight.llm.decontamination import drop_contaminated, find_contamination
from fleetsight.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def get_word_ngrams(text: str | None, n: int) -> list[tuple[bytes, ...]]:
    words = words_of(text)
    return [words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))]


def test_sample_matches_brute_force(spark, sample_dir):
    item_ids_by_ngram = defaultdict(set)
    for item in sample(sample_dir, "benchmark"):
        for ngram in get_word_ngrams(item["text"], 10):
            item_ids_by_ngram[ngram].add(str(item["item_id"]))
    expected = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for document in sample(sample_dir, "documents"):
        words = words_of(document["text"])
        hits = set()
        item_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    hits.update(range(i, i + size))
                    item_ids |= item_ids_by_ngram[words[i : i + size]]
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                document["doc_id"],
                len(words),
                len(hits),
                len(item_ids),
                digest,
                bool(hits),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_phrase_and_proximity_search_on_persisted_index(spark, tmp_path, slop):
    rng = random.Random(slop)

    def generate_texts(count: int, fragment_limit: int) -> list[str]:
        fragments = ["a ", "a ", "A-", "b, ", "é ", "7\n"]
        return [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(count)
        ]

    corpus = generate_texts(80, 25)
    items = generate_texts(15, 9)
    PositionalIndex.build(
        documents(spark, corpus), str(tmp_path / "index"), segment_bytes=300
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        table(spark, list(enumerate(items)), ITEMS_SCHEMA), 4, slop, block_bytes=50
    )
    assert {
        (row.doc_id, int(match.item_id), position)
        for row in matches_df.collect()
        for match in row.matches
        for position in range(match.start, match.end)
    } == {
        (doc_id, item_id, position)
        for doc_id, words in enumerate(map(words_of, corpus))
        for item_id, item in enumerate(items)
        for ngram in get_word_ngrams(item, 4)
        for i in range(len(words))
        if words[i] == ngram[0]
        and all(
            w in words[max(i + k - slop, 0) : i + k + slop + 1]
            for k, w in enumerate(ngram)
        )
        for position in range(i, min(i + len(ngram), len(words)))
    }


def test_search_broadcasts_one_item_block_at_a_time(spark, monkeypatch):
    calls = []

    def spy_on(cls: type, name: str) -> None:
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    index = PositionalIndex.build(documents(spark, ["clean", "second", "first"]))
    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    matches_df = index.search(
        table(spark, [(1, "first"), (2, "second")], ITEMS_SCHEMA), block_bytes=1
    )
    assert calls == ["broadcast", "destroy"] * 2
    assert {
        doc_id: len(row["matches"]) for doc_id, row in collect_by_id(matches_df).items()
    } == {0: 0, 1: 1, 2: 1}


def test_edge_case_rows(spark):
    quote = generate_random_text("quote", 12)
    items_df = table(
        spark,
        [(10, quote), (9, quote), (9, quote), (None, "Q7"), (2, None)],
        ITEMS_SCHEMA,
    )
    rows = [
        (None, "q7!"),
        (1, None),
        (2, f"{generate_random_text(1, 800_000)} {quote}"),
        *[(3, "fine")] * 2,
    ]
    corpus_df = add_conflicting_columns(
        table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    actual = collect_by_id(find_contamination(corpus_df, items_df))
    assert {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in actual.items()
    } == {
        None: (1, 1, []),
        1: (0, 0, []),
        2: (800_012, 12, ["10", "9"]),
        3: (1, 0, []),
    }
    clean_df = drop_contaminated(corpus_df, items_df)
    assert (clean_df.columns, sorted(row[0] for row in clean_df.collect())) == (
        corpus_df.columns,
        [1, 3, 3],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, ["a", None]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 2
    )
    assert (
        drop_contaminated(
            documents(spark, [None]), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 1
    )
