"""Ready-to-run corpus jobs. Each reads Parquet tables from a directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from fleetsight.llm.decontamination import find_contamination
from fleetsight.llm.html_extraction import extract_main_text
from fleetsight.llm.packing import pack_documents
from fleetsight.llm.quality import evaluate_quality
from fleetsight.llm.simhash import find_near_duplicate_groups
from fleetsight.llm.substring_dedup import remove_repeated_passages
from fleetsight.llm.token_counts import count_tokens
from fleetsight.llm.toxicity import fit_toxicity, score_toxicity
from fleetsight.llm.url_filters import (
    ALLOW,
    BLOCK,
    filter_urls,
    mine_url_rules,
    generate_seed_labels,
)
from fleetsight.operators.frames import create_literal_df

# Allowlist and blocklist rules for the crawl, as (host, path, verdict).
LISTED_URLS = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length `limit`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_counts_df = count_tokens(documents, tokenizer_file)
    return token_counts_df.withColumn("over_limit", col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents, and hash the remainder."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `LISTED_URLS`, falling back to rules mined from page URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = create_literal_df(spark, LISTED_URLS, "host", "path", "verdict")
    return filter_urls(
        pages, rules_df, mine_url_rules(generate_seed_labels(pages, rules_df))
    ).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Score each document for toxicity, holding one fold of labels out of training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % folds == 0
    return score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("spans").cast("bigint").alias("n_spans"),
    )
