"""Tests for the conditional random field (CRF) and toxicity scoring. The insults are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from fleetsight.llm import queries
from fleetsight.llm.crf import forward_backward
from fleetsight.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOKEN_LISTS = st.lists(
    st.tuples(st.floats(-9, 9), st.booleans()), min_size=1, max_size=9
)


@given(TOKEN_LISTS, st.floats(-5, 5))
def test_marginals_match_brute_force_enumeration(tokens, transition_weight):
    emissions, has_previous = map(np.array, zip(*tokens))
    has_previous[0] = False
    tag_sequences = np.array(list(product([0, 1], repeat=len(tokens))))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(
        tag_sequences @ emissions + transition_weight * tagged_pairs.sum(1)
    )
    posterior = forward_backward(emissions, transition_weight, has_previous)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.both_inside == pytest.approx(
        weights @ tagged_pairs / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_held_out_precision_and_recall_meet_threshold(spark, large_sample_dir):
    scores = collect_by_id(queries.toxicity_scores(spark, large_sample_dir))
    y_true, y_pred = np.array(
        [
            (label["toxic"], scores[label["doc_id"]]["predicted"])
            for label in sample(large_sample_dir, "labels")
            if scores[label["doc_id"]]["held_out"]
        ]
    ).T
    assert y_true @ y_pred >= 0.92 * max(y_true.sum(), y_pred.sum())


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    texts_df.write.parquet(str(tmp_path / "documents.parquet"))
    original_scores, flipped_scores = (
        [
            row.score
            for row in sorted(queries.toxicity_scores(spark, str(data_dir)).collect())
        ]
        for data_dir in (sample_dir, tmp_path)
    )
    assert original_scores == pytest.approx(flipped_scores)


@pytest.fixture(scope="module")
def model(spark):
    insults = ["grümpface", "Grümpbag grümphead", "grümpling"]
    texts = [
        f"{generate_random_text(n, 20)} {insults[n % 3] * (n < 30)} {generate_random_text(-n, 20)}"
        for n in range(120)
    ]
    labels = [
        *((n, int(n < 30)) for n in range(120)),
        (0, 0),
        (50, None),
        (None, 1),
        (120, 1),
    ]
    corpus_df = add_conflicting_columns(documents(spark, [*texts, None]))
    return fit_toxicity(corpus_df, table(spark, labels, LABELS_SCHEMA))


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "é😀 you GRÜMPFACE grümpnose, said the grümpbag to the groom"
    toxic_row, clean_row = sorted(
        score_toxicity(
            documents(spark, [text, generate_random_text("x")]), model
        ).collect()
    )
    span_texts = [text[span.start : span.end] for span in toxic_row.spans]
    assert span_texts == ["GRÜMPFACE grümpnose", "grümpbag"]
    assert clean_row.score < 0.5 < toxic_row.score and not clean_row.spans


def test_edge_case_rows(spark, model):
    rows = [
        (None, "grümpface"),
        (1, None),
        (2, generate_random_text(1, 300_000)),
        *[(3, " ... ")] * 2,
    ]
    corpus_df = add_conflicting_columns(
        table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    scores = sorted(row.score for row in score_toxicity(corpus_df, model).collect())
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.5 < scores[4] <= 1
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_empty_or_single_class_labels_produce_no_spans(spark, labels):
    corpus_df = documents(spark, [generate_random_text(1), None])
    scored_rows = score_toxicity(
        corpus_df, fit_toxicity(corpus_df, table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert all(0 <= row.score <= 1 and not row.spans for row in scored_rows)
