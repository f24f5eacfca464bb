"""Incrementally maintain derived tables from source changes, at a cost proportional to the change volume.

Each derived table is published together with the source versions it was built from. The next refresh resumes from
those versions rather than from job state, so a failure between writing a source and writing the derived table loses
no data, and refreshes are idempotent. If a source was overwritten, the derived table is fully rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lit,
    when,
)

from fareloom.functions.times import instant
from fareloom.operators.joins import join_on, lookup_join
from fareloom.operators.keysets import KeySet
from fareloom.operators.latest import filter_new_or_updated
from fareloom.operators.unions import union_by_name
from fareloom.session import materialize
from fareloom.sources.tables import (
    DAY_COLUMN,
    PERIOD_COLUMN,
    SIGN_COLUMN,
    RowFilter,
    StoredTable,
    on_or_after,
)

# A cached batch keeps all its shuffle partitions regardless of size, and each partition would write its own files.
ROWS_PER_WRITER = 200_000


class _PendingChanges:
    """Source changes not yet applied to a derived table, with each source pinned to its latest version."""

    def __init__(self, target: StoredTable, sources: Sequence[StoredTable]):
        target_version = target.version()
        self._reflected = target_version.notes if target_version else {}
        self._versions = {source: source.version() for source in sources}
        self.notes = {
            source.name: version.number for source, version in self._versions.items()
        }
        self.needs_rebuild = any(
            self._reflected.get(source.name, 0) < version.replaced_in
            for source, version in self._versions.items()
        )

    def rows(self, source: StoredTable, only: RowFilter | None = None) -> DataFrame:
        return source.read(self._versions[source], only)

    def changes(self) -> dict[StoredTable, DataFrame]:
        """Return the signed change rows for each changed source, or all source rows if a rebuild is needed."""
        changes_by_source = {
            source: source.changes(
                version, since=0 if self.needs_rebuild else self._reflected[source.name]
            )
            for source, version in self._versions.items()
        }
        return {
            source: df for source, df in changes_by_source.items() if df is not None
        }


def upsert_latest(
    table: StoredTable,
    latest_df: DataFrame,
    order_by: str | None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Upsert rows that are new or more recent than the stored row for their key. Expects one row per key."""
    if not table.version():
        table.replace(latest_df, notes)
        return
    latest_df.persist()
    try:
        keys = KeySet(latest_df.select(*table.key))
        updates_df = filter_new_or_updated(
            latest_df, table.read(only=keys.pick), table.key, order_by
        )
        table.upsert(
            updates_df.coalesce(keys.count // ROWS_PER_WRITER + 1), notes=notes
        )
    finally:
        latest_df.unpersist()


def refresh_groups(
    target: StoredTable,
    sources: Sequence[StoredTable],
    build: Callable[..., DataFrame],
    shared: Mapping[StoredTable, Callable[[DataFrame], DataFrame | None]] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Refresh `target` to match `build(*sources, *shared)`, where each row depends on source rows with the same key.

    Keys with an inserted, deleted or updated source row are recomputed, and deleted if they no longer produce a row.
    `shared` maps small lookup tables, which any row may depend on, to functions that take the table's changes and
    return the affected keys.
    """
    shared = shared or {}
    pending = _PendingChanges(target, [*sources, *shared])
    notes = {**(notes or {}), **pending.notes}
    if pending.needs_rebuild:
        target.replace(build(*map(pending.rows, [*sources, *shared])), notes)
        return
    affected_dfs = (
        shared[source](df) if source in shared else df
        for source, df in pending.changes().items()
    )
    if key_dfs := [df.select(*target.key) for df in affected_dfs if df is not None]:
        affected_keys = KeySet(union_by_name(key_dfs))
        source_dfs = (
            pending.rows(
                source,
                partial(
                    affected_keys.pick, spread_by=_secondary_key(source, target.key)
                ),
            )
            for source in sources
        )
        target.upsert(
            build(*source_dfs, *map(pending.rows, shared)), affected_keys.pick, notes
        )


def refresh_full(
    target: StoredTable, source: StoredTable, build: Callable[[DataFrame], DataFrame]
) -> None:
    """Recompute a small `target` as `build(source)`. It is upserted so that downstream tables can read its changes."""
    pending = _PendingChanges(target, [source])
    if pending.changes():
        target.upsert(build(pending.rows(source)), lambda df: df, pending.notes)


def refresh_aggregates(
    target: StoredTable,
    source: StoredTable,
    group_by: Sequence[Column | str],
    count_col: str,
    metrics: Mapping[str, Column],
) -> None:
    """Incrementally maintain each group's source row count (`count_col`) and sums of `metrics` in `target`.

    Deleted rows are subtracted from the stored totals, so a group's historical rows are never read. Each sum keeps
    the data type of its metric and treats null as 0. Groups with no remaining rows are deleted.
    """
    pending = _PendingChanges(target, [source])
    if not (changes := pending.changes()):
        return
    deltas_df = changes[source].select(
        *group_by,
        lit(1).cast("bigint").alias(count_col),
        *(value.alias(name) for name, value in metrics.items()),
        SIGN_COLUMN,
    )
    sum_exprs = [
        coalesce(F.sum(col(name) * col(SIGN_COLUMN)), lit(0))
        .cast(deltas_df.schema[name].dataType)
        .alias(name)
        for name in (count_col, *metrics)
    ]

    def compute_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*target.key).agg(*sum_exprs).filter(col(count_col) > 0)

    if pending.needs_rebuild:
        target.replace(compute_totals(deltas_df), pending.notes)
    else:
        affected_keys = KeySet(deltas_df.select(*target.key))
        existing_df = target.read(only=affected_keys.pick).withColumn(
            SIGN_COLUMN, lit(1)
        )
        target.upsert(
            compute_totals(deltas_df.unionByName(existing_df)),
            affected_keys.pick,
            pending.notes,
        )


def refresh_intervals(
    target: StoredTable,
    source: StoredTable,
    build: Callable[[DataFrame], DataFrame],
    owner: str,
    start: str,
) -> None:
    """Refresh `target` to match `build(source)`, whose rows are intervals between consecutive events per `owner`.

    Both tables have the same key. The source's `dated_by` column is the event time, and the target's is the interval
    end, which is null until a next event exists. Only the days on which an owner's events changed are recomputed,
    regardless of age. Other intervals can get a new end time only if they extend into one of those days.
    """
    pending = _PendingChanges(target, [source])
    if pending.needs_rebuild:
        target.replace(build(pending.rows(source)), pending.notes)
        return
    if not (changes := pending.changes()):
        return
    time_col = source.dated_by
    end_col = target.dated_by
    salt_col = _secondary_key(source, [owner])
    changes_df = changes[source].dropna(subset=time_col)
    first_day = changes_df.agg(F.min(col(time_col).cast("date"))).collect()[0][0]
    is_recent = on_or_after(first_day)
    affected_owners = KeySet(changes_df.select(owner))
    recent_df = pending.rows(
        source, lambda df: affected_owners.pick(df.filter(is_recent), salt_col)
    )
    days_df = materialize(
        _days_to_recompute(changes_df, recent_df, owner, time_col), "days"
    )
    changed_days = KeySet(days_df.filter("_changed").select(owner, "_on"))

    def with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.withColumn(
            "_on",
            when(
                col(timestamp_col) >= instant(first_day),
                col(timestamp_col).cast("date"),
            ),
        )

    def filter_changed_days(df: DataFrame) -> DataFrame:
        return changed_days.pick(with_day(df.filter(is_recent), time_col), salt_col)

    ends_same_day = col(end_col).cast("date") == col("_on")
    new_end = when(ends_same_day, col(end_col)).otherwise(col("_next"))

    def find_stale_intervals(intervals_df: DataFrame) -> DataFrame:
        candidates_df = intervals_df.filter(
            is_recent | (col(PERIOD_COLUMN).isNull() & col(DAY_COLUMN).isNull())
        )
        joined_df = lookup_join(
            with_day(candidates_df, start),
            days_df,
            [owner, "_on"],
            salt_col,
            null_matches=True,
        )
        return joined_df.filter("_changed is not null").filter(
            col("_changed") | ~new_end.eqNullSafe(col(end_col))
        )

    rebuilt_df = build(pending.rows(source, filter_changed_days))
    overlapping_df = target.read(
        only=lambda df: find_stale_intervals(df).filter("not _changed")
    )
    # Only the last interval of each day needs a join match. Salt the others so a high-volume day doesn't cause skew.
    salt = when(ends_same_day, F.hash(salt_col)).otherwise(0)
    updates_df = with_day(rebuilt_df.unionByName(overlapping_df), start).withColumn(
        "_salt", salt
    )
    updates_df = join_on(
        updates_df,
        days_df.withColumn("_salt", lit(0)),
        [owner, "_on", "_salt"],
        "left",
        null_matches=True,
    )
    target.upsert(
        updates_df.withColumn(end_col, new_end).select(*rebuilt_df.columns),
        find_stale_intervals,
        pending.notes,
    )


def _days_to_recompute(
    changes_df: DataFrame, recent_df: DataFrame, owner: str, time_col: str
) -> DataFrame:
    """Return each owner's changed days (flagged by `_changed`) and the last active day before each.

    `_on` is the date, with null representing all days before `recent_df`. `_next` is the timestamp of the owner's
    first event after that date. The window runs over one row per day, regardless of the owner's event volume.
    """
    event_date = col(time_col).cast("date")
    combined_df = union_by_name(
        [
            recent_df.select(
                owner, event_date.alias("_on"), time_col, lit(False).alias("_changed")
            ),
            changes_df.select(
                owner,
                event_date.alias("_on"),
                lit(None).alias(time_col),
                lit(True).alias("_changed"),
            ),
            changes_df.select(
                owner,
                lit(None).alias("_on"),
                lit(None).alias(time_col),
                lit(False).alias("_changed"),
            ),
        ]
    )
    desc_window = Window.partitionBy(owner).orderBy(desc_nulls_last("_on"))
    return (
        combined_df.groupBy(owner, "_on")
        .agg(F.min(time_col).alias(time_col), bool_or("_changed").alias("_changed"))
        .withColumn(
            "_next",
            F.min(time_col).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_before_change", lag("_changed").over(desc_window))
        .filter("_changed or _before_change")
        .select(owner, "_on", "_changed", "_next")
    )


def _secondary_key(table: StoredTable, group_by: Sequence[str]) -> str | None:
    """Return the first key column not in `group_by`, or None if `group_by` already identifies a single row."""
    return next((name for name in table.key if name not in group_by), None)
