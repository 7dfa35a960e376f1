"""Path utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = location.rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified, normalized path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries in this directory that match the glob `pattern`."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or ()
        return sorted(match.getPath().getName() for match in matches)

    def rename(self, target: SharedPath) -> bool:
        """Rename the file to `target`. Return False if `target` exists or the rename fails."""
        return not target.exists() and self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, creating any missing parent directories. Fails if the file exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
