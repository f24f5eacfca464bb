"""Versioned warehouse tables on plain Parquet, with atomic overwrites and upserts.

Overwriting Parquet in place exposes partial results to readers and loses data if the job fails. Instead, each write
goes to a new *part*, which becomes visible only once a small version manifest lists that part's folders:

    <table>/versions/00000002.json                                  manifest listing the folders in version 2
    <table>/parts/_part=00000001-*/_sign=1/_period=2025-03-01/      one monthly partition of the initial write
    <table>/parts/_part=00000002-*/_sign=1/_period=2025-04-01/      rows inserted by an upsert
    <table>/parts/_part=00000002-*/_sign=-1/_period=2025-03-01/     delete records: copies of the replaced rows

A table consists of its inserted rows minus its deleted rows (merge-on-read). An upsert therefore writes only changed
rows, and downstream tables can read those changes incrementally. Only partitions with delete records need an
anti-join on read, and only those are rewritten by `compact`. Each table supports a single writer at a time. This
module never deletes files: `unused_folders` lists what a retention job can safely remove.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareloom.functions.times import floor_month, instant
from fareloom.operators.joins import join_on
from fareloom.operators.keysets import KeySet
from fareloom.session import in_parallel
from fareloom.sources.files import Folder
from fareloom.sources.versions import (
    TableVersion,
    latest_version_number,
    read_version,
    write_version,
)

logger = logging.getLogger(__name__)

# Maximum number of parts per partition before automatic compaction.
MAX_PARTS = 32

# Tables are mostly IDs and timestamps, which compress poorly with the default Snappy codec.
COMPRESSION_CODEC = "zstd"

# Parquet v2 delta-encodes IDs and timestamps, which is compact in sorted files.
ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

# The table version that wrote each row. Distinguishes rows written with the same key in different versions.
WRITE_VERSION_COLUMN = "_written_in"

# The `dated_by` column cast to a date, and the start date of its partition. Spark uses Parquet statistics for dates but
# not for timestamp_ntz, so filters for recent rows must also use these columns to get data skipping: see `on_or_after`.
DAY_COLUMN = "_day"
PERIOD_COLUMN = "_period"

# Change type in a table's change feed: 1 for an insert, -1 for a delete.
SIGN_COLUMN = "_sign"

# Filters a DataFrame. Whether a row passes must depend only on that row's own values.
RowFilter = Callable[[DataFrame], DataFrame]


class StoredTable:
    """A versioned table with at most one row per key. Key comparisons are null-safe.

    If `dated_by` is a date column, the table is partitioned by day and any filter on that column prunes partitions.
    If it is a timestamp, the table is partitioned by month. Files are sorted by `sorted_by`, if set, and then by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.key = list(key)
        self.sorted_by = sorted_by
        self.dated_by = dated_by
        self._folder = Folder(spark, path)

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (default: latest), or None if nothing has been published."""
        number = number or latest_version_number(self._folder)
        return read_version(self._folder, number) if number else None

    def read(
        self, version: TableVersion | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of a version (default: latest), optionally filtered. Later writes don't affect the result."""
        version = version or self._newest()
        return self._live_rows(version, version.folders, only).drop(
            WRITE_VERSION_COLUMN, DAY_COLUMN, PERIOD_COLUMN, SIGN_COLUMN
        )

    def changes(self, version: TableVersion, since: int = 0) -> DataFrame | None:
        """Return the inserts and deletes after version `since`, marked by SIGN_COLUMN, or None if there are none.

        Version 0 is the empty table. Any other `since` must not predate the table's last full overwrite.
        """
        if 0 < since < version.replaced_in:
            raise ValueError(
                f"{self.name} was replaced after version {since}, so its changes aren't known."
            )
        folders = version.folders
        if since:
            later_versions = map(self.version, range(since + 1, version.number + 1))
            folders = [
                folder
                for later_version in later_versions
                for folder in later_version.upserted
            ]
            if not folders:
                return None
        return self._scan(version, folders).drop(
            WRITE_VERSION_COLUMN, DAY_COLUMN, PERIOD_COLUMN
        )

    def replace(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> TableVersion:
        """Atomically overwrite the table with `df`."""
        return self.publish(self.draft(df, notes))

    def by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort `df` for a daily-partitioned table. Columns added later avoid the shuffle and sort."""
        sort_cols = filter(None, [self.dated_by, self.sorted_by, *self.key])
        return df.hint("rebalance", self.dated_by).sortWithinPartitions(*sort_cols)

    def draft(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> TableVersion:
        """Stage a full overwrite as an unpublished version that can be read and validated before readers see it.

        Set `arranged` to skip the shuffle and sort if `df` already has the layout that `by_day` produces.
        """
        number = latest_version_number(self._folder) + 1
        folders = self._write(
            df.withColumn(WRITE_VERSION_COLUMN, lit(number)),
            _new_part_name(number),
            sign=1,
            arranged=arranged,
        )
        layout = {
            "key": self.key,
            "sorted_by": self.sorted_by,
            "dated_by": self.dated_by,
        }
        return TableVersion(
            number,
            dict(df.dtypes),
            folders,
            layout,
            dict(notes or {}),
            replaced_in=number,
        )

    def publish(self, version: TableVersion) -> TableVersion:
        """Commit a version as the latest. Fails if another job has published since this version was started."""
        write_version(self._folder, version)
        logger.info("Published version %d of %s", version.number, self.path)
        return version

    def upsert(
        self,
        df: DataFrame,
        delete_filter: RowFilter | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Upsert `df` by key, replacing matching rows and inserting the rest.

        `delete_filter` selects the existing rows to delete, for when that is more than the rows with matching keys.
        The schema evolves to match `df`: new columns are null in existing rows, and missing columns are dropped.
        """
        current = self.version()
        if current is None:
            return self.replace(df, notes)
        version = self._with_columns(current, dict(df.dtypes)).successor(notes or {})
        part = _new_part_name(version.number)
        write_inserts = partial(
            self._write,
            df.withColumn(WRITE_VERSION_COLUMN, lit(version.number)),
            part,
            sign=1,
        )

        def write_deletes(row_filter: RowFilter) -> list[str]:
            return self._write(
                self._live_rows(version, version.folders, row_filter), part, sign=-1
            )

        if delete_filter:
            insert_folders, delete_folders = in_parallel(
                self.spark, [write_inserts, partial(write_deletes, delete_filter)]
            )
        elif (insert_folders := write_inserts()) and (
            written_keys := KeySet(
                self._scan(version, insert_folders).select(*self.key)
            )
        ).count:
            delete_folders = write_deletes(written_keys.pick)
        elif (version.columns, version.notes) == (current.columns, current.notes):
            return current
        else:
            return self.publish(version)
        upserted = [*insert_folders, *delete_folders]
        return self.publish(
            self._tidied(
                replace(
                    version, folders=[*version.folders, *upserted], upserted=upserted
                )
            )
        )

    def append(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> TableVersion:
        """Append rows whose keys are known to be new, skipping the lookup of existing rows."""
        return self.upsert(
            df, lambda existing_df: existing_df.filter(lit(False)), notes
        )

    def compact(self, whole: bool = False) -> TableVersion:
        """Rewrite only the partitions that have delete records, so that reads no longer need an anti-join.

        With `whole`, all partitions are compacted into one part, which any Parquet reader can load as the table.
        Only then are rows also sorted across files.
        """
        current = self._newest()
        to_compact = _split_by_deletes(current.folders)[1]
        if whole and len(_group_folders(current.folders, _parse_part)) > 1:
            to_compact = current.folders
        return (
            self.publish(
                self._merged(current.successor(current.notes), to_compact, whole)
            )
            if to_compact
            else current
        )

    def part_folders(self, version: TableVersion) -> list[str]:
        """Return the paths of a version's Parquet datasets, one per part."""
        return [
            f"{self.path}/parts/{part}"
            for part in _group_folders(version.folders, _parse_part)
        ]

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the parts and partitions that no retained version references, including orphans from failed jobs."""
        latest_number = self._newest().number
        retained_versions = map(
            self.version,
            range(max(1, latest_number - keep_versions + 1), latest_number + 1),
        )
        referenced = _group_folders(
            {
                folder
                for version in retained_versions
                for folder in (*version.folders, *version.upserted)
            },
            _parse_part,
        )
        unused = []
        for part in self._folder.subfolders("parts"):
            if part in referenced:
                unused += sorted(
                    {
                        *self._folders_of(part, 1),
                        *self._folders_of(part, -1),
                    }.difference(referenced[part])
                )
            elif _parse_part_version(part) <= latest_number:
                unused.append(part)
        return [f"{self.path}/parts/{folder}" for folder in unused]

    def _newest(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return version

    def _scan(
        self,
        version: TableVersion,
        folders: Sequence[str],
        only: RowFilter | None = None,
    ) -> DataFrame:
        date_columns = (
            {DAY_COLUMN: "date", PERIOD_COLUMN: "date"} if self.dated_by else {}
        )
        columns = {
            **version.columns,
            WRITE_VERSION_COLUMN: "int",
            SIGN_COLUMN: "int",
            **date_columns,
        }
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
        )
        paths = (f"{self.path}/parts/{folder}" for folder in folders)
        source_columns = (
            {self.dated_by: PERIOD_COLUMN}
            if columns.get(self.dated_by) == "date"
            else {}
        )
        df = reader.option("basePath", f"{self.path}/parts").parquet(*paths)
        df = df.selectExpr(
            *(f"`{source_columns.get(name, name)}` as `{name}`" for name in columns)
        )
        return only(df).to(df.schema) if only else df

    def _live_rows(
        self,
        version: TableVersion,
        folders: Sequence[str],
        only: RowFilter | None = None,
    ) -> DataFrame:
        without_deletes, with_deletes = _split_by_deletes(folders)
        if not with_deletes:
            return self._scan(version, without_deletes, only)
        live_df = self._unmatched(version, with_deletes, 1, only)
        return (
            self._scan(version, without_deletes, only).unionByName(live_df)
            if without_deletes
            else live_df
        )

    def _unmatched(
        self,
        version: TableVersion,
        folders: Sequence[str],
        sign: int,
        only: RowFilter | None,
    ) -> DataFrame:
        """Anti-join rows of the given sign against rows of the opposite sign, on key and write version."""
        folders_by_sign = _group_folders(folders, _parse_sign)
        join_keys = [*self.key, WRITE_VERSION_COLUMN]
        opposite_df = self._scan(version, folders_by_sign[-sign], only).select(
            *join_keys
        )
        return join_on(
            self._scan(version, folders_by_sign[sign], only),
            opposite_df,
            join_keys,
            "left_anti",
            null_matches=True,
        )

    def _with_columns(
        self, version: TableVersion, columns: dict[str, str]
    ) -> TableVersion:
        """Evolve a version's schema. Files are rewritten only if a type changes or a dropped column is re-added."""
        retyped = [
            name
            for name in columns
            if version.columns.get(name, columns[name]) != columns[name]
        ]
        if retyped or columns.keys() & version.dropped_columns:
            casts = {name: col(name).cast(columns[name]) for name in retyped}
            version = self.replace(self.read(version).withColumns(casts), version.notes)
        dropped = [name for name in version.columns if name not in columns]
        return replace(
            version,
            columns=columns,
            dropped_columns=[*version.dropped_columns, *dropped],
        )

    def _tidied(self, version: TableVersion) -> TableVersion:
        """Apply size-tiered compaction to partitions with more than MAX_PARTS parts.

        Compaction starts at the first part no larger than all later ones combined, or else covers the last two parts.
        """
        to_compact = []
        for folders in _group_folders(version.folders, _parse_period).values():
            parts = list(_group_folders(folders, _parse_part).values())
            if len(parts) > MAX_PARTS:
                sizes = [
                    sum(self._folder.size(f"parts/{folder}") for folder in part)
                    for part in parts
                ]
                start_candidates = (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                )
                to_compact += [
                    folder
                    for part in parts[next(start_candidates, len(sizes) - 2) :]
                    for folder in part
                ]
        return self._merged(version, to_compact) if to_compact else version

    def _merged(
        self, version: TableVersion, to_compact: Sequence[str], by_range: bool = True
    ) -> TableVersion:
        """Compact the latest folders of some partitions into one part, keeping deletes that apply to earlier parts."""
        part = _new_part_name(version.number)
        compacted = set(to_compact)
        retained = [folder for folder in version.folders if folder not in compacted]
        new_folders = self._write(
            self._live_rows(version, to_compact), part, sign=1, by_range=by_range
        )
        if (
            _group_folders(retained, _parse_period).keys()
            & _group_folders(to_compact, _parse_period).keys()
        ):
            new_folders += self._write(
                self._unmatched(version, to_compact, -1, None), part, sign=-1
            )
        return replace(
            version,
            folders=[*retained, *new_folders],
            dropped_columns=version.dropped_columns if retained else [],
        )

    def _write(
        self,
        df: DataFrame,
        part: str,
        sign: int,
        by_range: bool = False,
        arranged: bool = False,
    ) -> list[str]:
        """Write `df` to a part and return the output folders.

        Monthly partitions are few, so each task writes one file per month without a shuffle. Daily partitions and
        sparse delete records would produce small files, so they are first rebalanced into as many tasks as each
        partition needs.
        """
        partition_cols = [PERIOD_COLUMN] if self.dated_by else []
        is_daily = dict(df.dtypes).get(self.dated_by) == "date"
        if self.dated_by:
            day = col(self.dated_by).cast("date")
            df = df.withColumns(
                {DAY_COLUMN: day, PERIOD_COLUMN: day if is_daily else floor_month(day)}
            )
        sort_cols = (
            []
            if arranged
            else [*partition_cols, *filter(None, [self.sorted_by]), *self.key]
        )
        if by_range and sort_cols:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif sort_cols and (partition_cols or sign < 0):
            df = (
                df.hint("rebalance", *partition_cols) if is_daily or sign < 0 else df
            ).sortWithinPartitions(*sort_cols)
        writer = df.drop(SIGN_COLUMN).write.options(**ENCODING_OPTIONS)
        writer.parquet(
            f"{self.path}/parts/{part}/{SIGN_COLUMN}={sign}",
            partitionBy=partition_cols,
            compression=COMPRESSION_CODEC,
        )
        return self._folders_of(part, sign)

    def _folders_of(self, part: str, sign: int) -> list[str]:
        sign_folder = f"{part}/{SIGN_COLUMN}={sign}"
        if self.dated_by:
            return [
                f"{sign_folder}/{partition}"
                for partition in self._folder.subfolders(f"parts/{sign_folder}")
            ]
        return [sign_folder] if self._folder.has(f"parts/{sign_folder}") else []


def on_or_after(first: date | None) -> Column:
    """Build a `RowFilter` predicate matching rows of a date-partitioned table dated on or after `first`."""
    start_date = instant(first).cast("date")
    return (col(PERIOD_COLUMN) >= floor_month(start_date)) & (
        col(DAY_COLUMN) >= start_date
    )


def find_tables(spark: SparkSession, location: str) -> list[StoredTable]:
    """Recursively find all published tables at or below `location`."""
    folder = Folder(spark, location)
    if folder.has("parts"):
        version = StoredTable(spark, location).version()
        return [StoredTable(spark, location, **version.layout)] if version else []
    subfolders = (name for name in folder.subfolders(".") if not name.startswith("_"))
    return [
        table
        for name in subfolders
        for table in find_tables(spark, f"{location.rstrip('/')}/{name}")
    ]


def _split_by_deletes(folders: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split folders into those in partitions without delete records and those in partitions with them."""
    partitions_with_deletes = {
        _parse_period(folder) for folder in folders if _parse_sign(folder) < 0
    }
    groups = _group_folders(
        folders, lambda folder: _parse_period(folder) in partitions_with_deletes
    )
    return groups[False], groups[True]


def _group_folders(
    folders: Iterable[str], key_func: Callable[[str], Any]
) -> dict[Any, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key_func(folder)].append(folder)
    return groups


def _new_part_name(number: int) -> str:
    return f"_part={number:08}-{uuid.uuid4().hex[:8]}"


def _parse_part_version(part: str) -> int:
    return int(part.removeprefix("_part=").partition("-")[0])


def _parse_part(folder: str) -> str:
    return folder.split("/")[0]


def _parse_sign(folder: str) -> int:
    return int(folder.split("/")[1].removeprefix(f"{SIGN_COLUMN}="))


def _parse_period(folder: str) -> str:
    return folder.partition(f"{PERIOD_COLUMN}=")[2]
