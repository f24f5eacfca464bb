"""Small-file I/O through the Hadoop FileSystem API, for any storage Spark supports: HDFS, object stores, local disk."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._child(name)) if self.has(name) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another job has already written {self._child(name).toString()}."
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)


def input_size_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame's input files total at most `max_bytes`, or False if it has no input files."""
    total_bytes = 0
    # Iterate over the Java array to avoid copying a large table's entire file list into Python.
    for path in df._jdf.inputFiles():
        parent, _, name = unquote(path).rpartition("/")
        total_bytes += Folder(df.sparkSession, parent).size(name)
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0
