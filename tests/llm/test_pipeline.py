"""Tests for the corpus pipeline and its individual stages."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fleetsight.sources.workspace import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)

QUOTE = generate_random_text("quote", 15)
PASSAGE = generate_random_text("passage", 60)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items_df = table(spark, [(1, QUOTE)], "item_id bigint, text string")
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {
        1: generate_random_text(1, 3000),
        2: "too short",
        3: None,
        4: generate_random_text(1, 3000),
        5: f"{generate_random_text(1, 3000)} more",
        6: f"{PASSAGE}\n{generate_random_text(6)}",
        7: f"{generate_random_text(7)}!{PASSAGE}",
        8: f"{generate_random_text(8)} {QUOTE.upper()}",
        9: PASSAGE,
        None: generate_random_text("unnumbered"),
    }
    rows = [(*row, None) for row in texts.items()]
    docs_df = add_conflicting_columns(table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA))
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("bigint"))
    schema, ids_by_stage = docs_df.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, folder))
        assert docs_df.dtypes == schema
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 4, 5, 6, 7, 8, 9],
        [0, 1, 6, 7, 8, 9],
        [0, 1, 6, 7, 8],
        [0, 1, 6, 7],
    ]
    for doc_id, row in collect_by_id(docs_df).items():
        expected_text = f"{generate_random_text(7)}!" if doc_id == 7 else texts[doc_id]
        assert (row["text"], row["n_chars"]) == (expected_text, len(expected_text))
        assert row["kept"] == row["removed"] == row["own"] == "mine"
    assert collect_by_id(corpus_pipeline.pack(spark, docs_df, folder)).keys() == {
        None,
        1,
        6,
        7,
    }


@pytest.mark.parametrize(
    "name, rows", [*zip(dict(corpus_pipeline.STAGES), [0, 1, 0, 2, 2])]
)
def test_each_stage_handles_null_and_empty_text(spark, folder, name, rows):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    assert stage_fn(spark, documents(spark, [None, ""]), folder).count() == rows


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_most_sample_documents_are_packed(spark, sample_dir):
    packed_count = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < packed_count / spark.read.parquet(f"{sample_dir}/documents.parquet").count()
        < 0.95
    )
