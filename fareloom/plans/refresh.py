"""Incrementally refresh every model to match a full build, using the rows ingested since the last run.

Rows are selected by ingestion time, so late-arriving data is never missed. Each table then applies the changes from
its upstream tables. Lifetime totals come from daily aggregates per account, which are adjusted for inserted and
deleted rows without reading historical trips. Those are scanned only when a city is renamed or the surge threshold
changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    least,
    lit,
    struct,
    when,
)

from fareloom.defaults import REFRESH_RUNS, Run
from fareloom.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from fareloom.functions.times import instant
from fareloom.models import fraud, lifetime, marts, sessions, staging
from fareloom.operators.joins import lookup_join
from fareloom.operators.keysets import KeySet
from fareloom.operators.unions import with_labels, union_by_name
from fareloom.plans import upkeep
from fareloom.plans.catalog import MODELS
from fareloom.plans.incremental import refreshed_surge_counts
from fareloom.plans.run_log import RunLog
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel, materialize
from fareloom.sources.tables import SIGN_COLUMN, StoredTable
from fareloom.sources.versions import TableVersion


def warehouse_incremental_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = REFRESH_RUNS,
) -> DataFrame:
    """Load new raw rows, including late arrivals, and refresh all models to match a full build.

    Returns the stored log of all runs so far: each model's row count and control total after the run, and the number
    of keys inserted, deleted or updated (ignoring `days_since_last_trip`). Runs the log already covers are skipped.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    log = RunLog(warehouse, "refresh_log")
    for run_number, run in log.pending(runs):
        run_warehouse = warehouse.during(run)
        in_parallel(
            spark,
            (
                partial(_merge_new_syncs, run_warehouse, staged)
                for staged in staging.ALL
            ),
        )
        in_parallel(
            spark,
            (
                partial(step, run_warehouse)
                for step in (_refresh_trips, _refresh_drivers, _refresh_riders)
            ),
        )
        versions = {name: warehouse.stored(name).version() for name in MODELS}
        deltas = in_parallel(
            spark,
            (
                partial(
                    _metric_deltas,
                    warehouse.stored(name),
                    versions[name],
                    log.version_of(name),
                )
                for name in MODELS
            ),
        )
        if run_number > 1:
            previous_df = log.table.read().filter(col("run_number") == run_number - 1)
            deltas.append(
                previous_df.drop("run_number").withColumn(
                    "rows_changed", col("rows_changed") * 0
                )
            )
        log.add(
            run,
            with_labels(
                _sum_deltas(union_by_name(df for df in deltas if df is not None)),
                run_number=run_number,
            ),
            versions,
        )
    return log.table.read().drop("control_values")


def _merge_new_syncs(warehouse: Warehouse, staged: staging.StagingSpec) -> None:
    """Upsert rows from the last loaded sync onwards. That sync is reprocessed because it may have been incomplete."""
    table = warehouse.stored(staged.name)
    version = table.version()
    watermark_iso = version and version.notes.get("loaded_through")
    watermark = watermark_iso and datetime.fromisoformat(watermark_iso)
    batch_df = warehouse.recent(staged, "synced_at", watermark)
    if watermark:
        batch_df = batch_df.filter(col("synced_at") >= instant(watermark))
    max_synced_at = batch_df.agg(F.max("synced_at")).collect()[0][0]
    if max_synced_at or not version:
        notes = {"loaded_through": max_synced_at and max_synced_at.isoformat()}
        upkeep.upsert_latest(table, staged.stage(batch_df), staged.cursor, notes)


def _refresh_trips(warehouse: Warehouse) -> None:
    trips, cities, thresholds = map(
        warehouse.stored, ("stg_trips", "stg_cities", "int_surge_thresholds")
    )

    def find_trips_in_renamed_cities(changes_df: DataFrame) -> DataFrame | None:
        name_changes_df = (
            changes_df.groupBy("city_id", "city_name", "country")
            .agg(F.sum(SIGN_COLUMN).alias("net"))
            .filter("net != 0")
        )
        renamed_df = name_changes_df.select(
            "city_id", lit(True).alias("is_renamed")
        ).distinct()
        if renamed_df.isEmpty():
            return None
        joined_df = lookup_join(
            trips.read(), renamed_df, ["city_id"], spread_by="trip_id"
        )
        return materialize(joined_df.filter("is_renamed").select("trip_id"), "renamed")

    def find_trips_between_thresholds(changes_df: DataFrame) -> DataFrame | None:
        threshold = least("p99_surge", lit(fraud.SURGE_CEILING))
        low, high = changes_df.agg(F.min(threshold), F.max(threshold)).collect()[0]
        if low == high:
            return None
        surge = col("surge_multiplier")
        return materialize(
            trips.read().filter((surge > low) & (surge <= high)).select("trip_id"),
            "reflagged",
        )

    def refresh_thresholds() -> None:
        surge_counts = refreshed_surge_counts(warehouse)
        upkeep.refresh_full(
            thresholds,
            surge_counts,
            partial(fraud.surge_thresholds, weight=col("trips")),
        )

    def refresh_model(name: str) -> None:
        lookups = {
            "stg_cities": (cities, find_trips_in_renamed_cities),
            "int_surge_thresholds": (thresholds, find_trips_between_thresholds),
        }
        inputs = MODELS[name].inputs
        sources = [
            warehouse.stored(source) for source in inputs if source not in lookups
        ]
        model_lookups = dict(lookups[source] for source in inputs if source in lookups)
        upkeep.refresh_groups(
            warehouse.stored(name), sources, MODELS[name].build, model_lookups
        )

    refresh_cities = partial(
        upkeep.refresh_groups,
        warehouse.stored("dim_cities"),
        [cities],
        marts.city_dimension,
    )
    in_parallel(
        warehouse.spark,
        [
            partial(refresh_model, "int_trips_enriched"),
            refresh_thresholds,
            refresh_cities,
        ],
    )
    downstream_models = ("int_trips_revenue", "int_trips_flagged", "fct_trips")
    in_parallel(
        warehouse.spark, (partial(refresh_model, name) for name in downstream_models)
    )


def _refresh_drivers(warehouse: Warehouse) -> None:
    def refresh_summary() -> None:
        daily_totals = _refresh_trip_days(warehouse, "driver")
        _refresh_accounts(
            warehouse,
            "int_driver_trip_summary",
            [daily_totals],
            lifetime.driver_summary_of,
        )

    def refresh_activity() -> None:
        events = warehouse.stored("stg_driver_status_events")
        end_col = "offline_at"
        online_sessions = warehouse.stored_in(
            "totals", "online_spells", events.key, sorted_by=end_col, dated_by=end_col
        )
        daily_totals = warehouse.stored_in(
            "totals", "driver_online_days", ["driver_id", "online_date"]
        )
        upkeep.refresh_intervals(
            online_sessions,
            events,
            sessions.online_spells,
            "driver_id",
            start="online_at",
        )
        upkeep.refresh_aggregates(
            daily_totals,
            online_sessions,
            ["driver_id", sessions.online_date()],
            "spells",
            sessions.session_metrics(),
        )
        upkeep.refresh_groups(
            warehouse.stored("int_driver_activity"),
            [daily_totals],
            sessions.activity_of,
        )

    in_parallel(warehouse.spark, [refresh_summary, refresh_activity])
    _refresh_dimension(warehouse, "dim_drivers", "int_driver_trip_summary")


def _refresh_riders(warehouse: Warehouse) -> None:
    sources = [warehouse.stored("stg_riders"), _refresh_trip_days(warehouse, "rider")]
    _refresh_accounts(
        warehouse, "int_rider_lifetime_value", sources, lifetime.rider_value_of
    )
    _refresh_dimension(warehouse, "dim_riders", "int_rider_lifetime_value")


def _refresh_trip_days(warehouse: Warehouse, account_type: str) -> StoredTable:
    daily_totals = warehouse.stored_in(
        "totals", f"{account_type}_trip_days", [f"{account_type}_id", "trip_date"]
    )
    group_by = [f"{account_type}_id", lifetime.trip_date()]
    upkeep.refresh_aggregates(
        daily_totals,
        warehouse.stored("stg_trips"),
        group_by,
        "total_trips",
        lifetime.trip_metrics(),
    )
    return daily_totals


def _refresh_accounts(
    warehouse: Warehouse,
    name: str,
    sources: Sequence[StoredTable],
    build: Callable[..., DataFrame],
) -> None:
    """Recompute the affected accounts using the same as-of date as the rest of the table."""
    table = warehouse.stored(name)
    version = table.version()
    as_of = date.fromisoformat(version.notes["as_of"]) if version else warehouse.as_of
    upkeep.refresh_groups(
        table, sources, partial(build, as_of=as_of), notes={"as_of": as_of.isoformat()}
    )


def _refresh_dimension(warehouse: Warehouse, name: str, summary_name: str) -> None:
    """Refresh a dimension. If the as-of date changed, rewrite it and its summary for the new date, without joins."""
    model = MODELS[name]

    def build(*inputs: DataFrame, as_of: date) -> DataFrame:
        return model.redated(model.build(*inputs), as_of)

    _refresh_accounts(
        warehouse, name, [warehouse.stored(source) for source in model.inputs], build
    )
    notes = {"as_of": warehouse.as_of.isoformat()}
    for table in map(warehouse.stored, (summary_name, name)):
        version = table.version()
        if version.notes["as_of"] != notes["as_of"]:
            updated_notes = {**version.notes, **notes, "redated_from": version.number}
            notes[table.name] = table.replace(
                warehouse.table(table.name), updated_notes
            ).number


def _metric_deltas(
    table: StoredTable, version: TableVersion, since: int
) -> DataFrame | None:
    """Return rows that sum to the change in a model's metrics after version `since`, or None if it is unchanged.

    New keys are counted without comparing their values. Only rows for keys that may have been updated are compared.
    """
    model = MODELS[table.name]
    if 0 < since < version.replaced_in:
        retractions_df = table.changes(table.version(since)).withColumn(
            SIGN_COLUMN, -col(SIGN_COLUMN)
        )
        changes_df = table.changes(version).unionByName(
            retractions_df, allowMissingColumns=True
        )
    elif (changes_df := table.changes(version, since)) is None:
        return None
    control_value = (
        col(model.control_column) if model.control_column else lit(None)
    ).cast(MONEY_TYPE)
    row_count_delta = coalesce(F.sum(SIGN_COLUMN), lit(0))
    deltas_df = changes_df.agg(
        row_count_delta.alias("row_count"),
        F.sum(control_value * col(SIGN_COLUMN).cast("int")).alias("control_total"),
        F.sum(when(control_value.isNotNull(), col(SIGN_COLUMN))).alias(
            "control_values"
        ),
        (row_count_delta if model.key else lit(None).cast("bigint")).alias(
            "rows_changed"
        ),
    )
    if since and model.key:
        stale_df = _stale_rows(table, version, since)
        candidates_df = (
            changes_df
            if stale_df is None
            else KeySet(stale_df.select(*model.key)).pick(changes_df)
        )
        diff_df = (
            candidates_df.groupBy(*_comparison_columns(version))
            .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
            .filter(col(SIGN_COLUMN) != 0)
        )
        adjustment_df = diff_df.agg(
            (count_distinct(struct(*model.key)) - row_count_delta).alias("rows_changed")
        )
        deltas_df = deltas_df.unionByName(adjustment_df, allowMissingColumns=True)
    return with_labels(deltas_df, model=model.name, layer=model.layer)


def _stale_rows(
    table: StoredTable, version: TableVersion, since: int
) -> DataFrame | None:
    """Return rows removed after version `since` or changed by a new as-of date, or None if they are unknown."""
    as_of_changed = version.notes.get("redated_from") == version.number - 1
    upsert_version = table.version(version.number - 1) if as_of_changed else version
    if since < upsert_version.replaced_in:
        return None
    changes_df = table.changes(upsert_version, since)
    stale_dfs = (
        []
        if changes_df is None
        else [changes_df.filter(col(SIGN_COLUMN) < 0).drop(SIGN_COLUMN)]
    )
    if as_of_changed:
        values = struct(*_comparison_columns(version))
        as_of = date.fromisoformat(version.notes["as_of"])
        recomputed_df = MODELS[table.name].redated(
            table.read(upsert_version).withColumn("_before", values), as_of
        )
        stale_dfs.append(
            recomputed_df.filter(~col("_before").eqNullSafe(values)).drop("_before")
        )
    return union_by_name(stale_dfs)


def _comparison_columns(version: TableVersion) -> list[str]:
    return [name for name in version.columns if name != "days_since_last_trip"]


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per model. `control_values` counts non-null values, to distinguish a zero total from null."""
    return deltas_df.groupBy("model", "layer").agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        when(F.sum("control_values") > 0, F.sum("control_total"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("control_total"),
        F.sum("rows_changed").alias("rows_changed"),
        F.sum("control_values").alias("control_values"),
    )
