"""Tests comparing the compiled token counter with the `tokenizers` library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetsight.llm import queries, token_counts
from fleetsight.llm.arrays import ByteStringArray
from fleetsight.llm.token_counts import (
    compile_counter,
    count_tokens,
    get_default_tokenizer_file,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [*"'''srevlmdt  \n\t\xa0\x1c\x85\0aé漢😀1²!=-", "'ll", "'re"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def compiled_counts():
    counter = compile_counter(Path(get_default_tokenizer_file()).read_text("utf-8"))
    return lambda texts: counter.count(
        ByteStringArray.of(pa.array(texts, pa.string()))
    ).tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_counts_match_library_for_arbitrary_text(
    compiled_counts, library_counts, texts
):
    assert compiled_counts(texts) == library_counts(texts)


def test_counts_match_library_for_words_spanning_many_chunks(
    compiled_counts, library_counts
):
    repetitive_texts = [
        prefix + unit * 3001
        for prefix in ("", "b", " ?")
        for unit in (*"a=- ", "ab", "01")
    ]
    texts = [
        *repetitive_texts,
        generate_random_text(1, 5000).replace(" ", ""),
        "<|endof",
        "text|>",
    ]
    assert compiled_counts(texts) == library_counts(texts)


def test_state_cache_eviction_does_not_change_counts(
    compiled_counts, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_STATES", 10)
    for seed in range(3):
        assert compiled_counts([generate_random_text(seed)]) == library_counts(
            [generate_random_text(seed)]
        )


def test_sample_counts_match_library(spark, sample_dir, library_counts):
    texts = {
        row["doc_id"]: row["text"] or "" for row in sample(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), library_counts(texts.values()))
    ]
    assert sorted(queries.document_tokens(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_edge_case_rows(spark):
    rows = [(None, "one two", None), (1, None, "s"), (2, " the" * 400_000, "s")]
    rows += [(3, "", "s")] * 2
    counts_df = count_tokens(
        add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    )
    actual = counts_df.select("n_tokens", "`a.b`").collect()
    assert sorted(actual) == [(count, "mine") for count in (0, 0, 0, 2, 400_000)]
    assert count_tokens(documents(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            Path(get_default_tokenizer_file()).with_name("word_bpe_49k.json"),
        )
