"""Tests that an incremental refresh matches a full build of the same raw data for every model."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa

from fareloom.defaults import AS_OF, REFRESH_RUNS, Run
from fareloom.definitions import render_definition
from fareloom.plans.catalog import MODELS
from fareloom.plans.refresh import warehouse_incremental_refresh
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel
from fareloom.sources import raw
from tests.support import (
    assert_same,
    connect_duckdb,
    write_raw_files,
    rows_of,
    stopped_before,
    latest_versions,
)


def expected_full_refresh(raw_dir: str, run: Run, name: str) -> pa.Table:
    connection = connect_duckdb(raw_dir)
    for source in raw.SCHEMAS:
        synced_rows = pa.table(
            connection.table(source).filter(
                f"synced_at <= '{run.synced_through or 'infinity'}'"
            )
        )
        connection.from_arrow(synced_rows).create_view(source)
    return pa.table(
        connection.sql(
            render_definition(name).replace(
                f"'{AS_OF}' as as_of", f"'{run.as_of}' as as_of"
            )
        )
    )


def count_changed_keys(
    name: str, before: pa.Table | None, after: pa.Table
) -> int | None:
    def to_row_set(table: pa.Table | None) -> set[tuple]:
        compared_columns = [
            column for column in after.column_names if column != "days_since_last_trip"
        ]
        return (
            set()
            if table is None
            else set(rows_of(table.select([*MODELS[name].key, *compared_columns])))
        )

    return (
        len({row[0] for row in to_row_set(before) ^ to_row_set(after)})
        if MODELS[name].key
        else None
    )


def test_each_refresh_matches_full_build_even_after_interruption(
    spark, messy_dir, warehouse_dir
):
    warehouse, before = Warehouse(spark, messy_dir, warehouse_dir), {}
    for run_number, run in enumerate(REFRESH_RUNS, start=1):
        if run_number == 2:
            with stopped_before("dim_riders", version=3):
                warehouse_incremental_refresh(spark, messy_dir, warehouse_dir, [run])
        log_df = warehouse_incremental_refresh(
            spark, messy_dir, warehouse_dir, REFRESH_RUNS[:run_number]
        )
        after = {name: expected_full_refresh(messy_dir, run, name) for name in MODELS}
        in_parallel(
            spark,
            (
                partial(assert_same, warehouse.stored(name).read(), after[name])
                for name in MODELS
            ),
        )
        assert set(rows_of(log_df.filter(f"run_number = {run_number}"))) == {
            (
                run_number,
                name,
                *summary,
                count_changed_keys(name, before.get(name), after[name]),
            )
            for name, *summary in rows_of(
                expected_full_refresh(messy_dir, run, "warehouse_full_build")
            )
        }
        before = after
    assert log_df.dtypes == [
        ("run_number", "int"),
        ("model", "string"),
        ("layer", "string"),
        ("row_count", "bigint"),
        ("control_total", "decimal(28,2)"),
        ("rows_changed", "bigint"),
    ]
    assert all(
        warehouse.stored(name).version().replaced_in == 1
        for name in MODELS
        if not MODELS[name].redated
    )

    versions_before_rerun = latest_versions(spark, warehouse_dir)
    log_df = warehouse_incremental_refresh(spark, messy_dir, warehouse_dir)
    assert latest_versions(spark, warehouse_dir) == {
        **versions_before_rerun,
        "audit/refresh_log": 4,
    }
    assert set(rows_of(log_df.filter("run_number = 4").select("rows_changed"))) == {
        (0,),
        (None,),
    }


def test_city_rename_and_surge_threshold_change_update_existing_trips(
    spark, tmp_path, warehouse_dir
):
    def refresh_and_count_changes(
        day: int, city_name: str, surge_by_trip: dict[int, int]
    ) -> dict[str, int]:
        sync_metadata = {"synced_at": datetime(2025, 6, day)}
        trips = [
            {
                "trip_id": n,
                "city_id": n % 50,
                "surge_multiplier": Decimal(surge_by_trip[n]),
                **sync_metadata,
            }
            for n in surge_by_trip
        ]
        cities = [
            {
                "city_id": 49,
                "city_name": city_name,
                "launch_date": date(2025, 1, day),
                **sync_metadata,
            }
        ]
        raw_dir = write_raw_files(tmp_path, trips_raw=trips, cities_raw=cities)
        log_df = warehouse_incremental_refresh(
            spark, raw_dir, warehouse_dir, [Run(AS_OF)]
        )
        return dict(
            rows_of(
                log_df.filter(f"run_number = {day}").select("model", "rows_changed")
            )
        )

    # Two trips exceed the surge threshold until 20 higher-surge trips raise it. Four existing trips are in the renamed city.
    refresh_and_count_changes(
        1, "old town", {trip_id: 2 if trip_id < 2 else 1 for trip_id in range(200)}
    )
    change_counts = refresh_and_count_changes(
        2, "new town", dict.fromkeys(range(200, 220), 3)
    )
    expected = {
        "stg_trips": 20,
        "fct_trips": 22,
        "int_trips_revenue": 24,
        "int_trips_flagged": 26,
        "dim_riders": 0,
    }
    assert expected.items() <= change_counts.items()
    fact_table = Warehouse(spark, tmp_path, warehouse_dir).stored("fct_trips")
    assert fact_table.changes(fact_table.version(), since=1).count() == 22 + 2
