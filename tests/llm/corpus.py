"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetsight.llm.tasks import get_arrow_schema

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that operators use for temporary and output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key _statistics _removal _leaked_id _url _findings own carried block bucket fingerprint "
    "component_id kept clean_text n_words n_bytes n_tokens removed cluster_id host verdict count "
    "piece size draw toxic a.b"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = get_arrow_schema(spark, schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=arrow_schema), schema
    )


def documents(
    spark: SparkSession, texts: list[str | None], source: str = "site"
) -> DataFrame:
    return table(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_text(seed: object, num_words: int = 80) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def sample(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
