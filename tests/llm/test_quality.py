"""Tests for quality filtering by text statistics and cross-document line frequency."""

from __future__ import annotations

import random

from fleetsight.llm import queries, sql
from fleetsight.llm.quality import evaluate_quality
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)


def test_sample_matches_sql_without_python_udfs(spark, sample_dir):
    quality_df = queries.document_quality(spark, sample_dir)
    assert (
        assert_matches_sql(
            quality_df, sql.get_query_sql("document_quality"), sample_dir
        )
        > 0
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_edge_case_texts_match_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "#", "<|>", *"   \n", "\r\n", *"\t\x0b\xa0", "7"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    quality_df = queries.document_quality(spark, str(tmp_path))
    assert_matches_sql(quality_df, sql.get_query_sql("document_quality"), str(tmp_path))


def test_removes_per_host_boilerplate_and_rejects_boilerplate_heavy_documents(spark):
    notice = generate_random_text("notice", 60)
    rows = [
        (n, f"{notice.upper()} ({n})\n{generate_random_text(n)}\n\n{notice}", "busy")
        for n in range(3)
    ]
    rows += [
        (n, f"{generate_random_text(n)}\n{notice}, 2025-03-0{n}\n--", "busy")
        for n in range(3, 7)
    ]
    rows += [(7, f"{generate_random_text(7)}\n{notice}", "quiet")]
    actual = collect_by_id(evaluate_quality(table(spark, rows, DOCUMENTS_SCHEMA)))
    assert [actual[n]["kept"] for n in range(8)] == [False] * 3 + [True] * 5
    assert [actual[n]["n_removed_lines"] for n in (0, 3, 7)] == [2, 1, 0]
    assert [actual[n]["clean_text"] for n in (0, 3, 7)] == [
        f"{generate_random_text(0)}\n",
        f"{generate_random_text(3)}\n--",
        rows[7][1],
    ]


def test_exact_duplicates_are_not_boilerplate(spark):
    assert (
        evaluate_quality(documents(spark, [generate_random_text(1)] * 30))
        .where("kept")
        .count()
        == 30
    )


def test_edge_case_rows(spark):
    long_text = f"{generate_random_text(1, 100_000)} x y z x y z"
    rows = [
        (None, generate_random_text(2), None),
        (1, None, "s"),
        (2, long_text, "s"),
        *[(3, generate_random_text(3), "s")] * 2,
    ]
    quality_df = evaluate_quality(
        add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    )
    result_df = quality_df.orderBy("doc_id").select(
        "n_words", "n_repeat_words", "kept", "_key", "`a.b`"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (*metrics, "mine", "mine")
        for metrics in [
            (80, 0, True),
            (0, 0, False),
            (100_006, 6, True),
            *[(80, 0, True)] * 2,
        ]
    ]
    assert evaluate_quality(documents(spark, [])).count() == 0
