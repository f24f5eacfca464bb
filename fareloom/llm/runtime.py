"""Session utilities for operators: ship code to executors and materialize tables that survive executor loss."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm.storage import Location
from fareloom.session import new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "8m"
TASK_BYTES = 1 << 20
MIN_SPLIT_BYTES = 4 << 20
INPUT_BYTES_PER_WRITER = 8 << 20

# Shuffle files are no longer needed once a table is written. Split skewed join keys regardless of downstream operators.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_prepared_applications: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_applications:
        archive = Location(spark, new_scratch_path(spark, "code") + ".zip")
        archive.write(_zip_package())
        sc.addPyFile(archive.uri)
        _prepared_applications.add(sc.applicationId)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split automatically into reasonably sized partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    if size_bytes >= parallelism * MIN_SPLIT_BYTES:
        return df
    return df.repartition(min(parallelism, max(1, math.ceil(size_bytes / TASK_BYTES))))


def estimate_write_partitions(source_df: DataFrame) -> int:
    """Estimate the partition count for a table derived from `source_df`: one per core, or more for large inputs.

    With the shuffle partition count, even a tiny table incurs a writer, a file and a commit for every partition.
    """
    partitions_by_size = min(
        _estimate_size_bytes(source_df) // INPUT_BYTES_PER_WRITER, 2**31 - 1
    )
    return max(
        source_df.sparkSession.sparkContext.defaultParallelism, partitions_by_size
    )


class Workspace:
    """Context manager that stores an operator's intermediate tables in a new shared scratch folder, deleted on exit.

    If `max_partitions` is set, each table is coalesced to at most that many files.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, max_partitions: int | None = None
    ):
        self._spark = spark
        self._purpose = purpose
        self._writers = max_partitions
        self._folder = new_scratch_path(spark, f"{purpose}-work")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        Location(self._spark, self._folder).remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame that is deleted when the context exits."""
        return self._written(df, f"{self._folder}/{uuid.uuid4().hex}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains readable after the context exits."""
        return self._written(df, new_scratch_path(self._spark, self._purpose))

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df = df.coalesce(self._writers) if self._writers else df
        with _override_conf(self._spark, WRITE_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        entries = [("fareloom", resources.files("fareloom"))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
