"""SCD Type 2 history of driver profiles, for point-in-time queries such as "was this driver suspended on that trip?".

The *snapshot* records the current profile at each run, so it misses versions created and superseded between runs. The
*backfill* rebuilds every version from the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareloom.defaults import MONTHLY_RUNS, SNAPSHOT_LOOKUP_TIMES, Run
from fareloom.models import profiles
from fareloom.operators import history
from fareloom.plans.warehouse import Warehouse
from fareloom.sources.tables import StoredTable

SNAPSHOT_TABLE_NAME = "drivers_snapshot"


def snapshot_table(warehouse: Warehouse) -> StoredTable:
    """Return the snapshot table. It can't be rebuilt from current data, so it has a separate storage area."""
    return warehouse.stored_in(
        "snapshots", SNAPSHOT_TABLE_NAME, ["driver_id", "valid_from"]
    )


def take_snapshot(warehouse: Warehouse) -> None:
    """Merge the current profiles into the snapshot, writing only newly opened or closed versions."""
    table = snapshot_table(warehouse)
    current_df = warehouse.table("stg_drivers")
    if version := table.version():
        table.upsert(
            history.compute_snapshot_upserts(
                table.read(version), current_df, "driver_id", "updated_at"
            )
        )
    else:
        table.replace(history.to_open_versions(current_df, "updated_at"))


def stored_snapshot(
    warehouse: Warehouse, runs: Sequence[Run] = MONTHLY_RUNS
) -> DataFrame:
    """Return the stored snapshot, building it from `runs` first if it doesn't exist."""
    table = snapshot_table(warehouse)
    if version := table.version():
        return table.read(version)
    return drivers_snapshot(
        warehouse.spark, warehouse.raw_dir, warehouse.location, runs
    )


def drivers_snapshot(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
) -> DataFrame:
    """Take a snapshot of the driver profiles in each run, and return all stored versions, open and closed."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    for run in runs:
        take_snapshot(warehouse.during(run))
    return snapshot_table(warehouse).read()


def driver_status_as_of(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    moments: Sequence[datetime] = SNAPSHOT_LOOKUP_TIMES,
) -> DataFrame:
    """Return each driver's status, city, vehicle and rating from the snapshot as of the given timestamps."""
    versions_df = history.get_versions_as_of(
        stored_snapshot(Warehouse(spark, raw_dir, warehouse_dir)), moments
    )
    return versions_df.select(
        "as_of",
        "driver_id",
        "driver_status",
        "city_id",
        "vehicle_id",
        "rating",
        "valid_from",
    )


def driver_history_backfill(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the complete history of every driver from all raw versions."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    table = warehouse.stored_in(
        "snapshots", "driver_history", ["driver_id", "valid_from"]
    )
    return table.read(table.replace(profiles.profile_history(_versions(warehouse))))


def driver_tracked_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge each driver's consecutive versions into periods with the same status, vehicle and rating."""
    versions_df = _versions(Warehouse(spark, raw_dir))
    return history.merge_unchanged_versions(
        versions_df, "driver_id", "updated_at", profiles.TRACKED_COLUMNS
    )


def trips_with_driver_version(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each trip to the driver profile valid at request time. Profile columns are null if there is no match."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    trips_df = warehouse.table("stg_trips").select(
        "trip_id", "driver_id", "vehicle_id", "requested_at"
    )
    return profiles.with_driver_profile(
        trips_df, profiles.profile_history(_versions(warehouse))
    )


def _versions(warehouse: Warehouse) -> DataFrame:
    return profiles.profile_versions(warehouse.table("drivers_raw"))
