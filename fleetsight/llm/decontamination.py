"""Find and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from fleetsight.llm.columns import doc_id, unique_column_name
from fleetsight.llm.positional_index import PositionalIndex
from fleetsight.sources.workspace import stage


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Returns the columns of `PositionalIndex.search`, plus `n_hit` (number of words covered by any
    match), `item_ids` (distinct, sorted as strings) and `contaminated`.

    In both inputs, a null text is treated as empty, and rows that share an id (including null)
    form one document or item. An item with a null id still counts as contamination, but is omitted
    from `item_ids`. Other columns are ignored. Texts are never truncated. Empty `documents` produce
    empty output, and an empty `benchmark` flags no documents.
    """
    search_results = PositionalIndex.build(documents).search(
        benchmark, window_words, slop
    )
    return search_results.withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
            "contaminated": size("matches") > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows whose id is flagged by `find_contamination`, preserving all input columns."""
    contamination = find_contamination(documents, benchmark, window_words, slop)
    id_column = unique_column_name(documents, "leaked_id")
    contaminated_ids = stage(
        contamination.filter("contaminated").select(col("doc_id").alias(id_column))
    )
    return documents.join(
        contaminated_ids, doc_id().eqNullSafe(col(id_column)), "left_anti"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start position."""

    def make_accumulator(word_count: Column, max_end: Column) -> Column:
        return struct(word_count.alias("words"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (
            greatest(span[field], acc["reached"]) for field in ("start", "end")
        )
        return make_accumulator(acc["words"] + end - start, end)

    zero = lit(0).cast("bigint")
    return aggregate(spans, make_accumulator(zero, zero), merge_span)["words"]
