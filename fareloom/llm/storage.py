"""Binary file I/O on shared storage. The driver resolves paths through Hadoop, and tasks open files through Arrow."""

from __future__ import annotations

import posixpath
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A path on any file system that Spark can access. `uri` is its fully qualified URI, for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toUri().toASCIIString()

    def write(self, content: bytes) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
