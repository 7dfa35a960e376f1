"""Tests for salting skewed keys that have too many rows for a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetsight.llm import html_extraction, substring_dedup
from fleetsight.llm.dealing import SALT, salt_skewed_keys
from fleetsight.llm.tasks import map_groups
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_random_text, table


@pytest.fixture
def largest_group(monkeypatch):
    """Return a callable giving the largest group size in the first `map_groups` call.

    Call it after running the operator under test.
    """
    groupings = []

    def map_groups_spy(df, keys, *args):
        groupings.append(df.groupBy(keys))
        return map_groups(df, keys, *args)

    for module in (html_extraction, substring_dedup):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return lambda: groupings[0].count().agg(F.max("count")).first()[0]


def test_only_skewed_keys_are_salted(spark):
    keys = [(1,), (2,), (2,), *[(3,), (None,)] * 20]
    salted_rows = salt_skewed_keys(
        table(spark, keys, "doc_id bigint"), "doc_id"
    ).collect()
    assert sorted(row.doc_id for row in salted_rows if row[SALT] is None) == [1, 2, 2]
    assert (len(salted_rows), len({row[SALT] for row in salted_rows} - {None})) == (
        43,
        40,
    )


@pytest.mark.parametrize("doc_id", [5, None])
def test_skewed_doc_id_is_distributed_across_blocks(spark, largest_group, doc_id):
    passage = generate_random_text("passage", 30)
    rows = [(1, passage, "first"), *[(doc_id, f"{passage}!", "copy")] * 600]
    corpus_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(SALT, lit("mine"))
    deduped_df = substring_dedup.remove_repeated_passages(
        corpus_df, block_bytes=20 * len(passage)
    )
    counts_df = deduped_df.groupBy("doc_id", "text", "source", SALT).count()
    assert set(counts_df.collect()) == {
        (1, passage, "first", "mine", 1),
        (doc_id, "!", "copy", "mine", 600),
    }
    assert largest_group() < 50


@pytest.mark.parametrize("page_id, url", [(5, "https://example.org/a"), (None, None)])
def test_skewed_page_is_distributed_across_cohorts(spark, largest_group, page_id, url):
    rows = [(page_id, url, "<nav>Home</nav><p>An article.</p>")] * 600
    pages_df = table(spark, rows, "page_id bigint, url string, html string")
    texts_df = html_extraction.extract_main_text(pages_df, cohort_pages=20)
    assert texts_df.collect() == [(page_id, url, "An article.")] * 600
    assert largest_group() < 50
