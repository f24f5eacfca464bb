"""Incremental loads for the staging tables that grow with traffic.

Each load reads the raw rows whose cursor is strictly after the *high-water mark* (watermark), the maximum cursor in
the stored table, and upserts the latest record per key. The watermark is derived from the table itself, so an
interrupted load is safe to retry. The trade-off is that late-arriving rows behind the watermark are missed:
`late_arrival_profile` counts them, a lookback window catches most, and a full refresh repairs the rest.

The jobs execute a sequence of `runs`. A scheduler passes one run at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when

from fareloom.defaults import MONTHLY_RUNS, Run
from fareloom.functions.times import hours_interval, instant, seconds_between
from fareloom.models import staging
from fareloom.models.staging import StagingSpec
from fareloom.operators.joins import lookup_join
from fareloom.operators.unions import with_labels, union_by_name, align_to_schema
from fareloom.plans.run_log import RunLog
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel, materialize
from fareloom.sources.tables import SIGN_COLUMN, StoredTable, on_or_after
from fareloom.sources.versions import TableVersion

LOOKBACK_HOURS = 72

# Audit columns that a full refresh can write. They stay in the data files but are not part of the table schema.
_REPAIR_COLUMNS = {"_change_type": "string", "_cursor_before": "timestamp_ntz"}


def load(
    warehouse: Warehouse,
    staged: StagingSpec,
    lookback_hours: int = 0,
    full_refresh: bool = False,
    omit: Sequence[str] = (),
    run_number: int | None = None,
    record_repairs: bool = False,
) -> StoredTable:
    """Load one staging table, excluding the `omit` columns. A full refresh ignores the watermark and overwrites it.

    Raw files entirely before the watermark are skipped. With a `run_number`, the new version's notes hold all the
    metadata the load log needs. With `record_repairs`, a full refresh records which rows it added or corrected.
    """
    table = warehouse.stored(staged.name)
    mark = None if full_refresh else get_high_water_mark(table)
    scan_start = mark and mark - min(
        timedelta(hours=lookback_hours), mark - datetime.min
    )
    batch_df = filter_after_watermark(
        warehouse.recent(staged, staged.cursor, scan_start),
        staged.cursor,
        mark,
        lookback_hours,
    )
    notes = {"mark": mark and mark.isoformat()}
    if run_number:
        previous_version = table.version()
        batch_count = batch_df.dropna(subset=staged.key).count()
        notes |= {
            "run_number": run_number,
            "rows_taken": batch_count,
            "before": previous_version.number if previous_version else 0,
        }
    overwrite = (
        partial(_replace_recording_repairs, table, staged)
        if record_repairs
        else table.replace
    )
    write = overwrite if full_refresh else table.upsert
    write(staged.stage(batch_df).drop(*omit), notes=notes)
    return table


def get_high_water_mark(table: StoredTable) -> datetime | None:
    """Return the maximum of the table's cursor column (`dated_by`), or None if there is no table or no value.

    A row is never replaced by an older one, so days before the last load's recorded watermark are pruned.
    """
    version = table.version()
    if version is None:
        return None
    last_watermark = _get_recorded_watermark(version)
    recent_df = table.read(
        version,
        only=lambda df: (
            df.filter(on_or_after(last_watermark)) if last_watermark else df
        ),
    )
    return recent_df.agg(F.max(table.dated_by)).collect()[0][0]


def filter_after_watermark(
    rows: DataFrame, cursor: str, mark: datetime | None, lookback_hours: int = 0
) -> DataFrame:
    """Return rows strictly after the watermark minus the lookback, or all rows if `mark` is None (initial load)."""
    if lookback_hours < 0:
        raise ValueError("A negative lookback would skip new rows.")
    return (
        rows
        if mark is None
        else rows.filter(col(cursor) > instant(mark) - hours_interval(lookback_hours))
    )


def incremental_stg_trips(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the trip versions updated after the watermark, and return the staged trips."""
    return _load_and_read(
        Warehouse(spark, raw_dir, warehouse_dir),
        staging.TRIPS,
        runs,
        full_refresh=full_refresh,
    )


def incremental_stg_payments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the payments booked after the watermark, and return the staged payments."""
    return _load_and_read(
        Warehouse(spark, raw_dir, warehouse_dir),
        staging.PAYMENTS,
        runs,
        full_refresh=full_refresh,
    )


def incremental_stg_riders(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the rider records created after the watermark, and return the staged riders."""
    return _load_and_read(
        Warehouse(spark, raw_dir, warehouse_dir),
        staging.RIDERS,
        runs,
        full_refresh=full_refresh,
    )


def incremental_stg_driver_status_events(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the status events with an event time after the watermark, and return the staged events."""
    return _load_and_read(
        Warehouse(spark, raw_dir, warehouse_dir),
        staging.STATUS_EVENTS,
        runs,
        full_refresh=full_refresh,
    )


def incremental_trips_lookback(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Load trips with a lookback window to catch most late-arriving rows, and return the staged trips.

    No stored row can be replaced by an older one: the raw table is append-only, so any window that contains the
    older version also contains the stored one.
    """
    return _load_and_read(
        Warehouse(spark, raw_dir, warehouse_dir),
        staging.TRIPS,
        runs,
        lookback_hours=lookback_hours,
    )


def incremental_schema_sync(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    added: Sequence[str] = ("payment_method",),
    removed: Sequence[str] = ("vehicle_id",),
) -> DataFrame:
    """Load trips, applying a schema change on the last run, and return the staged trips.

    The schema evolves without a rebuild: `removed` columns are dropped from all rows, and `added` columns are null
    in rows that the last run didn't write. If the table is already migrated, the earlier runs are skipped because
    they would revert it to the old schema.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    version = warehouse.stored(staging.TRIPS.name).version()
    if not version or (
        version.columns.keys().isdisjoint(added)
        and version.columns.keys() >= set(removed)
    ):
        _run_loads(warehouse, staging.TRIPS, runs[:-1], omit=added)
    return _load_and_read(warehouse, staging.TRIPS, runs[-1:], omit=removed)


def incremental_load_log(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
) -> DataFrame:
    """Load all four tables, and log each load's watermark and counts of rows read, inserted and replaced.

    Run numbers continue from the stored log, and runs it already covers are skipped. Returns the full log. If a run
    is interrupted after loading, its retry logs the loads that were already committed.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    log = RunLog(warehouse, "load_log")

    def ensure_loaded(run: Run, run_number: int, staged: StagingSpec) -> TableVersion:
        table = warehouse.stored(staged.name)
        latest = table.version()
        unlogged = map(
            table.version,
            range(latest.number if latest else 0, log.version_of(staged.name), -1),
        )
        committed = next(
            (
                version
                for version in unlogged
                if version.notes.get("run_number") == run_number
            ),
            None,
        )
        return (
            committed
            or load(warehouse.during(run), staged, run_number=run_number).version()
        )

    for run_number, run in log.pending(runs):
        versions = in_parallel(
            spark,
            (
                partial(ensure_loaded, run, run_number, staged)
                for staged in staging.INCREMENTAL
            ),
        )
        versions = {
            staged.name: version
            for staged, version in zip(staging.INCREMENTAL, versions)
        }
        log.add(
            run,
            union_by_name(
                _build_log_entry(warehouse.stored(name), version)
                for name, version in versions.items()
            ),
            versions,
        )
    return log.table.read()


def full_refresh_repair(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
) -> DataFrame:
    """Run the incremental loads, fully refresh all four tables, and return the records that were missing or stale."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)

    def repair_table(staged: StagingSpec) -> DataFrame:
        _run_loads(warehouse, staged, runs)
        refreshed_table = load(
            warehouse, staged, full_refresh=True, record_repairs=True
        )
        return with_labels(_read_repairs(refreshed_table, staged), model=staged.name)

    return union_by_name(
        in_parallel(
            spark, (partial(repair_table, staged) for staged in staging.INCREMENTAL)
        )
    )


def late_arrival_profile(
    spark: SparkSession, raw_dir: str, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Count late-arriving rows per source and day, and how many of them the lookback window would still miss.

    Each row is compared with the maximum cursor of all earlier syncs: the watermark if a load ran after every sync.
    """
    warehouse = Warehouse(spark, raw_dir)
    sync_keys = ["source_table", "synced_at"]
    raw_df = union_by_name(
        warehouse.table(staged.source)
        .filter(col(staged.key).isNotNull())
        .withColumn("source_table", lit(staged.source))
        .select(*sync_keys, col(staged.cursor).alias("cursor"), "_metadata.row_index")
        for staged in staging.INCREMENTAL
    )
    syncs_df = materialize(
        raw_df.groupBy(*sync_keys).agg(F.max("cursor").alias("newest")), "syncs"
    )
    watermarks_df = _compute_sync_watermarks(syncs_df)

    cursor, watermark = col("cursor"), col("mark")
    return (
        lookup_join(raw_df, watermarks_df, sync_keys, spread_by="row_index")
        .groupBy("source_table", col("synced_at").cast("date").alias("sync_date"))
        .agg(
            count("*").alias("rows_landed"),
            count_if(cursor.isNull()).alias("rows_without_cursor"),
            count_if(cursor <= watermark).alias("rows_behind"),
            count_if(cursor <= watermark - hours_interval(lookback_hours)).alias(
                "rows_beyond_lookback"
            ),
            F.max(when(cursor <= watermark, seconds_between(cursor, watermark))).alias(
                "max_lag_seconds"
            ),
        )
    )


def _run_loads(
    warehouse: Warehouse, staged: StagingSpec, runs: Sequence[Run], **options
) -> None:
    for run in runs:
        load(warehouse.during(run), staged, **options)


def _load_and_read(
    warehouse: Warehouse, staged: StagingSpec, runs: Sequence[Run], **options
) -> DataFrame:
    _run_loads(warehouse, staged, runs, **options)
    return warehouse.stored(staged.name).read()


def _compute_sync_watermarks(syncs_df: DataFrame) -> DataFrame:
    """Return each sync's watermark: the maximum cursor across earlier syncs that day and all previous days."""
    day_keys = ["source_table", "sync_date"]
    syncs_df = syncs_df.withColumn("sync_date", col("synced_at").cast("date"))

    def max_preceding_cursor(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(window)

    daily_df = syncs_df.groupBy(*day_keys).agg(F.max("newest").alias("newest"))
    daily_df = daily_df.select(
        *day_keys, max_preceding_cursor(["source_table"], "sync_date").alias("opening")
    )
    watermark = greatest("opening", max_preceding_cursor(day_keys, "synced_at"))
    return syncs_df.join(daily_df, day_keys).select(
        "source_table", "synced_at", watermark.alias("mark")
    )


def _get_recorded_watermark(version: TableVersion) -> datetime | None:
    watermark_iso = version.notes.get("mark")
    return watermark_iso and datetime.fromisoformat(watermark_iso)


def _build_log_entry(table: StoredTable, version: TableVersion) -> DataFrame:
    """Build the log row for the load that wrote `version`. Only row counts are needed, so no column data is read."""
    changes_by_kind = {
        "changed": table.changes(version, since=version.notes["before"]),
        "held": table.changes(version),
    }
    signs_df = union_by_name(
        with_labels(df.select(SIGN_COLUMN), kind=kind)
        for kind, df in changes_by_kind.items()
        if df is not None
    )

    def count_rows(kind: str, sign: int) -> Column:
        return count_if((col("kind") == kind) & (col(SIGN_COLUMN) == sign))

    counts_df = signs_df.agg(
        lit(version.notes["rows_taken"]).cast("bigint").alias("rows_taken"),
        (count_rows("changed", 1) - count_rows("changed", -1)).alias("keys_inserted"),
        count_rows("changed", -1).alias("keys_replaced"),
        (count_rows("held", 1) - count_rows("held", -1)).alias("rows_after"),
    )
    run_number = version.notes["run_number"]
    return with_labels(
        counts_df,
        model=table.name,
        run_number=run_number,
        mark=instant(_get_recorded_watermark(version)),
    )


def _replace_recording_repairs(
    table: StoredTable, staged: StagingSpec, rows: DataFrame, notes: dict
) -> TableVersion:
    """Overwrite a table, comparing each row with the existing one during the write to record repairs.

    Staging has already partitioned the new rows by key, so only the existing rows are shuffled. Comparing the two
    tables after the write would shuffle both.
    """
    existing_df = (
        align_to_schema(rows, table.read()) if table.version() else rows.filter("false")
    )
    old_names = {name: f"_old_{name}" for name in rows.columns}
    is_unchanged = expr(
        " and ".join(f"`{name}` <=> `{old_names[name]}`" for name in rows.columns)
    )
    change_type = when(col(old_names[staged.key]).isNull(), "added").when(
        ~is_unchanged, "corrected"
    )
    compared_df = rows.join(
        existing_df.withColumnsRenamed(old_names),
        col(staged.key) == col(old_names[staged.key]),
        "left",
    ).select(
        *rows.columns,
        change_type.alias("_change_type"),
        when(~is_unchanged, col(old_names[staged.cursor])).alias("_cursor_before"),
    )
    draft = table.draft(compared_df, notes)
    return table.publish(
        replace(draft, columns=dict(rows.dtypes), dropped_columns=list(_REPAIR_COLUMNS))
    )


def _read_repairs(table: StoredTable, staged: StagingSpec) -> DataFrame:
    """Return the repairs recorded by the full refresh that wrote the latest version."""
    version = table.version()
    return (
        table.read(replace(version, columns=version.columns | _REPAIR_COLUMNS))
        .filter(col("_change_type").isNotNull())
        .select(
            col(staged.key).alias("record_id"),
            col("_change_type").alias("change_type"),
            col("_cursor_before").alias("cursor_before"),
            col(staged.cursor).alias("cursor_after"),
        )
    )
