"""Preprocess raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage results are materialized as Parquet in the
shared directory and read back, so losing an executor never recomputes an earlier stage.

In every stage, null text is treated as empty, other columns are nullable, extra columns pass
through unchanged regardless of their names, and empty input produces empty output. Rows with the
same ID are deduplicated during near-duplicate removal.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from fleetsight.llm.decontamination import drop_contaminated
from fleetsight.llm.packing import pack_documents
from fleetsight.llm.quality import evaluate_quality
from fleetsight.llm.queries import read_table
from fleetsight.llm.sequences import assemble_sequences
from fleetsight.llm.simhash import drop_near_duplicates
from fleetsight.llm.substring_dedup import remove_repeated_passages
from fleetsight.session import build_session
from fleetsight.sources.workspace import releasing_staged_tables, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""

    def filter_and_clean(df: DataFrame) -> DataFrame:
        return evaluate_quality(df).filter("kept").withColumn("text", col("clean_text"))

    return _apply_text_transform(docs, filter_and_clean)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, then drop blank documents."""
    return _apply_text_transform(
        docs, lambda df: remove_repeated_passages(df).filter(col("text").rlike(r"\S"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`, which also contains `benchmark`."""
    return _apply_stages(STAGES, spark, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the documents, placements and sequences"
    )
    options = parser.parse_args()
    spark = build_session()
    with releasing_staged_tables():
        docs = _apply_stages(STAGES[:-1], spark, options.input)
        docs.write.parquet(f"{options.output}/documents.parquet")
        pack(spark, docs, options.input).write.parquet(
            f"{options.output}/placements.parquet"
        )
        placements = read_table(spark, options.output, "placements")
        assemble_sequences(docs, placements).write.parquet(
            f"{options.output}/sequences.parquet"
        )


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The rows that `rewrite` keeps, with its `text` and their own other columns.

    Those travel in a struct, so that no column that an operator adds can replace one of them.
    """
    passthrough = struct("*").dropFields("text").alias("own")
    transformed_df = transform(docs.select("doc_id", "source", "text", passthrough))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return transformed_df.select(
        *(
            updated_cols.get(name.lower(), col("own")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
