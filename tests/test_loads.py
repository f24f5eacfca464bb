"""Tests for incremental loads: watermark filtering, idempotency and restart safety."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from fareloom.defaults import AS_OF, MONTHLY_RUNS, Run
from fareloom.jobs import JOBS
from fareloom.models import staging
from fareloom.plans import loads
from fareloom.plans.warehouse import Warehouse
from tests.support import (
    assert_same,
    expected_result,
    write_raw_files,
    physical_plan,
    rows_of,
    scan_metric,
    stopped_before,
    latest_versions,
)

ONE_RUN = [Run(AS_OF)]


def version(trip_id, offset_hours, **overrides):
    updated_at = (
        None
        if offset_hours is None
        else datetime(2025, 3, 9, 2, 30) + timedelta(hours=offset_hours)
    )
    return {"trip_id": trip_id, "updated_at": updated_at, **overrides}


def test_watermark_skips_late_rows_until_lookback_or_full_refresh(
    spark, tmp_path, warehouse_dir
):
    def load_and_get_ids(job, *raw_trips, **options):
        staged_df = job(
            spark,
            write_raw_files(tmp_path, trips_raw=raw_trips),
            warehouse_dir,
            ONE_RUN,
            **options,
        )
        return sorted(trip_id for (trip_id,) in rows_of(staged_df.select("trip_id")))

    late_rows = [version(2, 0), version(3, -70), version(4, -71), version(5, None)]
    assert load_and_get_ids(loads.incremental_stg_trips) == []
    assert load_and_get_ids(loads.incremental_stg_trips, version(1, 0)) == [1]
    assert load_and_get_ids(loads.incremental_stg_trips, *late_rows, version(6, 1)) == [
        1,
        6,
    ]
    assert load_and_get_ids(loads.incremental_trips_lookback) == [1, 2, 3, 6]
    assert load_and_get_ids(loads.incremental_stg_trips, full_refresh=True) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    with pytest.raises(ValueError, match="negative"):
        load_and_get_ids(loads.incremental_trips_lookback, lookback_hours=-1)


def test_raw_rows_scanned_stay_constant_as_history_grows(
    spark, tmp_path, warehouse_dir
):
    warehouse = Warehouse(spark, write_raw_files(tmp_path / "räw 100%"), warehouse_dir)
    for day in range(4):
        write_raw_files(
            warehouse.raw_dir,
            trips_raw=[version(1000 * day + i, 24 * day) for i in range(1000)],
        )
        recent_df = warehouse.recent(
            staging.TRIPS, "updated_at", version(0, 24 * day - 1)["updated_at"]
        )
        assert scan_metric(recent_df, "numOutputRows") == 1000
        assert loads.load(warehouse, staging.TRIPS).read().count() == 1000 * (day + 1)
    assert latest_versions(spark, warehouse_dir)["landings/trips_raw"] == 4


def test_old_files_are_skipped_without_losing_rows_that_pass_watermark(
    spark, tmp_path, warehouse_dir
):
    def load_and_get_statuses(*raw_trips, lookback_hours=0, synced_through=None):
        runs = [Run(AS_OF, synced_through)]
        write_raw_files(tmp_path, trips_raw=raw_trips)
        for path in tmp_path.glob("trips_raw.parquet/*"):
            os.utime(path, (0, 0))
        staged_df = loads.incremental_trips_lookback(
            spark, tmp_path, warehouse_dir, runs, lookback_hours
        )
        return dict(rows_of(staged_df["trip_id", "status"]))

    assert load_and_get_statuses(version(9, -500)) == {9: None}
    (oldest_file,) = tmp_path.glob("trips_raw.parquet/*")
    assert load_and_get_statuses(version(1, 0, status="completed")) == {
        9: None,
        1: "completed",
    }
    # Deliberately corrupt the file so that any load that reopens it fails.
    oldest_file.write_bytes(bytes(oldest_file.stat().st_size))

    future_dated_row = version(3, 2, synced_at=datetime(2025, 1, 2))
    assert 3 not in load_and_get_statuses(
        future_dated_row, synced_through=datetime(2025, 1, 1)
    )
    assert load_and_get_statuses(version(1, -1, status="no_show"), version(4, -1)) == {
        9: None,
        1: "completed",
        3: None,
    }
    assert load_and_get_statuses(lookback_hours=72) == {
        9: None,
        1: "completed",
        3: None,
        4: None,
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("drivers_snapshot", "drivers_snapshot"),
    ],
)
def test_run_is_restartable_and_idempotent(
    spark, messy_dir, warehouse_dir, name, table
):
    first_run, second_run, third_run = MONTHLY_RUNS
    with stopped_before(table, version=2):
        JOBS[name](spark, messy_dir, warehouse_dir, [first_run, second_run])
    assert_same(
        JOBS[name](spark, messy_dir, warehouse_dir, [second_run, third_run, third_run]),
        expected_result(messy_dir, name),
    )


def test_load_log_continues_run_numbers_and_repair_is_idempotent(
    spark, messy_dir, warehouse_dir
):
    for run in MONTHLY_RUNS:
        log_df = loads.incremental_load_log(spark, messy_dir, warehouse_dir, [run])
    assert_same(log_df, expected_result(messy_dir, "incremental_load_log"))

    repairs_df = loads.full_refresh_repair(spark, messy_dir, warehouse_dir, runs=[])
    assert_same(repairs_df, expected_result(messy_dir, "full_refresh_repair"))
    assert loads.full_refresh_repair(spark, messy_dir, warehouse_dir, runs=[]).isEmpty()


def test_interruption_between_load_and_log_write_loses_no_entries(
    spark, messy_dir, warehouse_dir
):
    with stopped_before("load_log", version=2):
        loads.incremental_load_log(spark, messy_dir, warehouse_dir)
    assert_same(
        loads.incremental_load_log(spark, messy_dir, warehouse_dir),
        expected_result(messy_dir, "incremental_load_log"),
    )


def test_repeated_schema_sync_preserves_new_column(spark, messy_dir, warehouse_dir):
    for _ in range(2):
        staged_df = loads.incremental_schema_sync(spark, messy_dir, warehouse_dir)
        assert_same(staged_df, expected_result(messy_dir, "incremental_schema_sync"))


def test_repair_detects_all_differences_without_shuffling_refreshed_tables(
    spark, tmp_path, warehouse_dir
):
    early_ts = datetime(2025, 4, 1)
    base_ts = datetime(2025, 4, 9)
    late_ts = datetime(2025, 5, 9)
    raw_rows = [
        (1, base_ts, None, base_ts),
        (2, base_ts, None, base_ts),
        (3, None, 7, base_ts),
        (4, None, None, base_ts),
        (2, base_ts, 7, late_ts),
        (3, early_ts, 7, late_ts),
        (5, None, None, late_ts),
        (None, base_ts, 7, late_ts),
    ]
    trips = [
        dict(zip(("trip_id", "updated_at", "rider_id", "synced_at"), row))
        for row in raw_rows * 2
    ]
    raw_dir = write_raw_files(tmp_path / "raw", trips_raw=trips)
    repairs_df = loads.full_refresh_repair(
        spark, raw_dir, warehouse_dir, MONTHLY_RUNS[:2]
    )
    assert sorted(rows_of(repairs_df)) == [
        ("stg_trips", 2, "corrected", base_ts, base_ts),
        ("stg_trips", 3, "corrected", None, early_ts),
        ("stg_trips", 5, "added", None, None),
    ]
    assert "Exchange" not in physical_plan(repairs_df)

    write_raw_files(
        raw_dir, trips_raw=[{"trip_id": 2, "updated_at": late_ts, "synced_at": late_ts}]
    )
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fresh_df = Warehouse(spark, raw_dir).table("stg_trips")
    assert warehouse.table("stg_trips").columns == fresh_df.columns
    assert_same(loads.load(warehouse, staging.TRIPS).read(), fresh_df)
