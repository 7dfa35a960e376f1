"""Quality filters based on per-document text statistics and per-host boilerplate detection.

Uses only built-in Spark expressions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fleetsight.llm.columns import unique_column_name
from fleetsight.sources.workspace import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_OR_NEWLINE_PATTERN = r"[^\p{L}\p{M}\n]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for filtering out documents and lines.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's
    documents and also in more than `max_line_share` of them. A document is flagged as `depleted`
    if boilerplate accounts for more than `max_removed_share` of its letters.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_share: float = 0.5


def evaluate_quality(
    documents: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, boilerplate-free text and quality flags to each row.

    Adds the fields of `text_statistics`, `base_failed` (too short or too repetitive),
    `n_removed_lines`, `depleted`, `kept` (neither failed nor depleted) and `clean_text`.

    Lines are normalized to lowercase letters before comparison, so boilerplate still matches when
    dates, counters or spacing differ. Lines without letters are never removed. Document counts per
    host use distinct texts, so exact duplicates are not mistaken for boilerplate and are left for
    deduplication.

    Null text is treated as empty and therefore fails. A null host is treated as a regular host.
    Duplicate rows and rows with a null id are all evaluated and returned. Input columns pass
    through unless overwritten by an output column of the same name. Texts are never truncated, and
    empty input returns an empty result.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    # Include the id in the key so that large groups of duplicates do not skew the shuffle.
    document_key = struct(col("doc_id"), xxhash64(host_col, text).alias("digest"))
    lines_df = stage(
        documents.select(
            document_key.alias("document"),
            xxhash64(host_col).alias("host"),
            inline(_lines(text)),
        )
    )
    key_col, stats_col, removal_col = (
        unique_column_name(documents, name) for name in ("key", "statistics", "removal")
    )
    removals_df = _find_boilerplate_lines(lines_df, thresholds).toDF(
        key_col, removal_col
    )
    # Wrapping the statistics in a generator makes Spark compute them once, before any shuffle.
    stats_df = documents.withColumn(stats_col, explode(array(text_statistics(text))))
    joined_df = stats_df.withColumn(key_col, document_key).join(
        removals_df, key_col, "left"
    )

    counts = {
        name: col(stats_col)[name]
        for name in joined_df.schema[stats_col].dataType.names
    }
    base_failed = (counts["n_words"] < thresholds.min_words) | (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeated_percent * counts["n_words"]
    )
    removed_lines = col(removal_col)["numbers"]
    depleted = coalesce(
        col(removal_col)["share"] > thresholds.max_removed_share, lit(False)
    )
    quality_columns = {
        "base_failed": base_failed,
        "n_removed_lines": zeroifnull(array_size(removed_lines)).cast("bigint"),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "clean_text": when(removed_lines.isNull(), text).otherwise(
            _remove_lines(text, removed_lines)
        ),
    }
    return joined_df.withColumns(counts | quality_columns).drop(
        key_col, stats_col, removal_col
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on whitespace.

    The fields are `n_words`; `word_chars` (code points in those words); `n_symbols` (characters
    typical of leftover markup); `n_dup_lines` (non-blank lines that duplicate an earlier line); and
    `n_repeat_words` (words covered by a trigram that occurs more than once in the text).
    """

    def compute_counts(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _bind_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return _bind_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_counts)


def _lines(text: Column) -> Column:
    """Return the index, hash, letter count and document letter count of each line with letters."""

    def build_line_structs(normalized_lines: Column) -> Column:
        line_structs = _bind_once(
            length(concat_ws("", normalized_lines)),
            lambda total_letters: transform(
                normalized_lines,
                lambda line, index: struct(
                    index.alias("number"),
                    xxhash64(line).alias("line"),
                    length(line).alias("letters"),
                    total_letters.alias("text_letters"),
                ),
            ),
        )
        return F.filter(line_structs, lambda line: line["letters"] > 0)

    normalized_text = regexp_replace(F.lower(text), _NON_LETTER_OR_NEWLINE_PATTERN, "")
    return _bind_once(split(normalized_text, "\n"), build_line_structs)


def _find_boilerplate_lines(
    lines_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each affected document's boilerplate line numbers and their share of its letters."""
    distinct_text_count = count_distinct("document.digest")
    host_counts_df = lines_df.groupBy("host").agg(
        distinct_text_count.alias("host_documents")
    )
    frequent_lines_df = (
        lines_df.groupBy("host", "line")
        .agg(distinct_text_count.alias("documents"))
        .filter(col("documents") > thresholds.max_line_documents)
    )
    boilerplate_df = stage(
        frequent_lines_df.join(stage(host_counts_df), "host")
        .filter(col("documents") > thresholds.max_line_share * col("host_documents"))
        .select("host", "line")
    )
    matched_df = (
        lines_df.join(boilerplate_df, ["host", "line"], "left_semi")
        .groupBy("document", "text_letters")
        .agg(sort_array(collect_set(struct("number", "letters"))).alias("lines"))
    )
    share = aggregate("lines.letters", lit(0), lambda acc, x: acc + x) / col(
        "text_letters"
    )
    return matched_df.select(
        "document", struct(col("lines.number").alias("numbers"), share.alias("share"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text` in linear time. `line_numbers` must be ascending."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_slices = zip_with(
            array_prepend(line_numbers, -1),
            array_append(line_numbers, size(lines)),
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )
        return array_join(flatten(remaining_slices), "\n")

    return _bind_once(split(text, "\n"), join_remaining_lines)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorts n-gram hashes to find candidates cheaply, then sorts the candidates by their text to rule
    out hash collisions.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def pack_hash_and_position(first_word: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            first_word, *(words[start + offset] for offset in range(1, _WINDOW_WORDS))
        )
        return ngram_hash.bitwiseAND(~position_mask).bitwiseOR(start)

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(position_mask).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
        return struct(ngram.alias("window"), start.alias("start"))

    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    candidates = _filter_duplicate_keys(
        transform(first_words, pack_hash_and_position),
        lambda key: shiftright(key, _POSITION_BITS),
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["window"]
    )
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. Sorting `items` must make equal keys adjacent."""
    return _bind_once(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                key_fn(get(sorted_items, i - 1)), key_fn(get(sorted_items, i + 1))
            ),
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element when it is referenced inside a lambda.
    """
    return transform(array(value), func)[0]
