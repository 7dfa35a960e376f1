"""Helpers for running Python functions on executors over size-bounded batches of text."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetsight
from fleetsight.llm.arrays import iter_bounded_slices
from fleetsight.sources.workspace import Workspace

# Maps each output column name to any value that Arrow can convert to an array.
Columns = dict[str, object]

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package_dir = Path(fleetsight.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_path = Workspace(spark).root / "fleetsight-library.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slab_bytes: int = 1 << 20,
    sizes: Callable[[pa.RecordBatch], pa.Array] = lambda batch: pc.binary_length(
        batch["text"]
    ),
) -> DataFrame:
    """Apply `func` to size-bounded slices of each Arrow batch to limit its memory use.

    A slice holds consecutive rows totalling at most `slab_bytes`, or a single oversized row.
    """
    ship_library(df.sparkSession)
    arrow_schema = get_arrow_schema(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(sizes(batch).to_numpy(), slab_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)
            _release_unused_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must keep group sizes bounded."""
    ship_library(df.sparkSession)
    arrow_schema = get_arrow_schema(df.sparkSession, schema)
    return df.groupBy(keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames on `key`."""
    ship_library(left.sparkSession)
    arrow_schema = get_arrow_schema(left.sparkSession, schema)
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(
            lambda lhs, rhs: _to_arrow_table(func(lhs, rhs), arrow_schema), schema
        )
    )


def get_arrow_schema(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema that this session expects."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(spark_schema, prefers_large_types=use_large_types)


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    _release_unused_memory()
    return pa.table(columns, schema=arrow_schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
