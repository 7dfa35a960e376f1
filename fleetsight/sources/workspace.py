"""Scratch space in the shared directory configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetsight.sources.files import SharedPath

_staged_paths: ContextVar[list[SharedPath]] = ContextVar("staged")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetsight-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, which gives Spark accurate size statistics.

    Stage an aggregate before joining it to data with a skewed key. If the aggregate is small, Spark
    broadcasts it without first shuffling the other side. Otherwise, Spark can split the skewed
    partition, which it cannot do while the join reuses the aggregate's partitioning. In a loop,
    staging also stops size estimates from compounding.
    """
    folder = _new_folder(rows.sparkSession)
    _staged_paths.get([]).append(folder)
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def releasing_staged_tables() -> Iterator[None]:
    """On exit, delete the directories that `stage` created within the block."""
    folders: list[SharedPath] = []
    token = _staged_paths.set(folders)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for folder in folders:
            folder.file_system.delete(folder.hadoop_path, True)


def _new_folder(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, get_shared_dir(spark)) / f"fleetsight-{uuid.uuid4().hex}"


class Workspace:
    """A uniquely named scratch directory, private to the current run."""

    def __init__(self, spark: SparkSession) -> None:
        self.root = _new_folder(spark)
        self.root.make_folder()

    def discard(self, folder: SharedPath) -> None:
        """Delete a directory inside this workspace. Raise `ValueError` for any other path."""
        if not folder.qualified().startswith(f"{self.root.qualified()}/"):
            raise ValueError(f"{folder} was not made in this workspace")
        folder.file_system.delete(folder.hadoop_path, True)
