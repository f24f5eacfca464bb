"""A data-skipping index for raw tables, so that loads read only files that may contain matching rows.

Spark doesn't use Parquet statistics for TIMESTAMP_NTZ columns. Instead, each new file is scanned once and its maximum
timestamps are stored in the index. This works regardless of file naming or directory layout, and also handles
backfilled files and rows with timestamps later than their sync time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.functions.times import instant
from fareloom.session import get_shuffle_parallelism
from fareloom.sources.files import Folder
from fareloom.sources.raw import raw_path, read_raw
from fareloom.sources.tables import StoredTable

# Include size and modification time so that an overwritten file is treated as a new file.
FILE_KEY = ("file_path", "file_size", "file_modification_time")


def find_files_since(
    index: StoredTable,
    raw_dir: str,
    timestamp_cols: Sequence[str],
    filter_col: str,
    since: datetime | None,
) -> list[str] | None:
    """Index `timestamp_cols` for new files, then return the paths of all files where max(`filter_col`) >= `since`.

    The index has the same name as its raw table. Returns None, meaning read all files, if `since` is None or the
    table is a single file.
    """
    spark = index.spark
    path = raw_path(raw_dir, index.name)
    if Folder(spark, path).is_file():
        return None
    metadata_cols = [f"_metadata.{name}" for name in FILE_KEY]
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path", *metadata_cols)
    )
    files = files.coalesce(get_shuffle_parallelism(spark))

    version = index.version()
    new_files = (
        files.join(index.read(version), list(FILE_KEY), "left_anti")
        if version
        else files
    )
    new_paths = _collect_paths(new_files) if version else None
    if new_paths or not version:
        new_rows = read_raw(spark, raw_dir, index.name, files=new_paths).select(
            *metadata_cols, *timestamp_cols
        )
        max_timestamps = new_rows.groupBy(*FILE_KEY).agg(
            *(F.max(name).alias(name) for name in timestamp_cols)
        )
        version = index.append(
            new_files.drop("path").join(max_timestamps, list(FILE_KEY), "left")
        )
    if since is None:
        return None
    return _collect_paths(
        files.join(
            index.read(version).filter(col(filter_col) >= instant(since)),
            list(FILE_KEY),
            "left_semi",
        )
    )


def _collect_paths(files: DataFrame) -> list[str]:
    return [file.path for file in files.select("path").collect()]
