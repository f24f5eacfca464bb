"""Test that jobs write month-partitioned tables without an extra shuffle."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fareloom.defaults import MONTHLY_RUNS
from fareloom.jobs import JOBS
from tests.support import write_raw_files, physical_plan, setting

RUNS = MONTHLY_RUNS[:2]


@pytest.fixture
def raw_dir(tmp_path) -> str:
    """Write raw data for two April trips, one of which is updated in May."""
    trip_updates = [
        (1, datetime(2025, 4, 9)),
        (2, datetime(2025, 4, 9)),
        (2, datetime(2025, 5, 9)),
    ]
    trips = [
        {"trip_id": trip_id, "updated_at": ts, "synced_at": ts}
        for trip_id, ts in trip_updates
    ]
    return write_raw_files(tmp_path / "raw", trips_raw=trips)


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[set[str]]]:
    """Capture the leading shuffle keys of each write that adds rows, grouped by table."""
    original_parquet = DataFrameWriter.parquet
    shuffle_keys = defaultdict(list)

    def explain_and_write(writer, path, **options):
        if match := re.search(r"(\w+)/parts/[^/]+/_sign=1$", path):
            shuffle_keys[match[1]].append(
                set(re.findall(r"partitioning\((\w+)", physical_plan(writer._df)))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return shuffle_keys


def test_scheduled_run_compacts_months_to_zstd_without_shuffle(
    spark, raw_dir, warehouse_dir, shuffles
):
    JOBS["warehouse_scheduled_run"](spark, raw_dir, warehouse_dir, RUNS)
    assert shuffles["stg_trips"] == [{"trip_id"}, {"trip_id"}, set()]
    files = Path(warehouse_dir, "staging", "stg_trips").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_warehouse_test_run_shuffles_staging_rows_only_by_key(spark, raw_dir, shuffles):
    JOBS["warehouse_test_run"](spark, raw_dir)
    assert (shuffles["stg_payments"], shuffles["stg_driver_status_events"]) == (
        [{"payment_id"}],
        [{"event_id"}],
    )


def test_gated_build_shuffles_staging_rows_only_by_key(spark, raw_dir, shuffles):
    JOBS["warehouse_gated_build"](spark, raw_dir)
    assert (shuffles["stg_trips"], shuffles["stg_riders"]) == (
        [{"trip_id"}],
        [{"rider_id"}],
    )


def test_repair_shuffles_incremental_loads_and_full_refresh_only_by_key(
    spark, raw_dir, shuffles
):
    JOBS["full_refresh_repair"](spark, raw_dir, runs=RUNS)
    assert shuffles["stg_trips"] == [{"trip_id"}] * 3


def test_full_build_shuffles_revenue_only_by_join_key(spark, raw_dir, shuffles):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        JOBS["warehouse_full_build"](spark, raw_dir)
    assert shuffles["int_trips_revenue"] == [{"trip_id"}]


def test_warehouse_test_run_delta_encodes_ids_and_timestamps(
    spark, tmp_path, warehouse_dir
):
    timestamps = [
        datetime(2025, 4, 9, 0, *divmod(second, 60)) for second in range(2000)
    ]
    trips = [
        {"trip_id": trip_id, "updated_at": ts, "synced_at": ts}
        for trip_id, ts in enumerate(timestamps)
    ]
    JOBS["warehouse_test_run"](
        spark, write_raw_files(tmp_path / "raw", trips_raw=trips), warehouse_dir
    )
    files = [
        pq.ParquetFile(file)
        for file in Path(warehouse_dir, "staging", "stg_trips").rglob("*.parquet")
    ]
    for column in ("trip_id", "updated_at"):
        chunks = [
            file.metadata.row_group(0).column(file.schema.names.index(column))
            for file in files
        ]
        assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in chunks)
        written_values = [
            value for file in files for value in file.read()[column].to_pylist()
        ]
        assert sorted(written_values) == [trip[column] for trip in trips]


@pytest.fixture
def fact_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each write to the fact table."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer, path, **options):
        if "/fct_trips/" in path:
            plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def operator_input_columns(plan: str, operator: str) -> set[str]:
    inputs = re.findall(rf"^\(\d+\) {operator}\b.*\nInput (.*)", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_gated_build_does_not_shuffle_derived_fact_columns(spark, raw_dir, fact_plans):
    JOBS["warehouse_gated_build"](spark, raw_dir, tolerances={"*": 100})
    (plan,) = fact_plans
    shuffle_inputs = operator_input_columns(plan, "Exchange")
    assert "trip_date" in shuffle_inputs and shuffle_inputs.isdisjoint(
        {"base_fare", "net_revenue", "risk_tier"}
    )


def test_full_build_sorts_facts_before_deriving_columns(
    spark, tmp_path, warehouse_dir, fact_plans
):
    days = [datetime(2025, 4, 9), datetime(2025, 4, 10), None]
    trips = [
        {
            "trip_id": n,
            "requested_at": days[n % 3],
            "updated_at": datetime(2025, 6 - n % 2, 1),
            "synced_at": days[0],
        }
        for n in reversed(range(60))
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        JOBS["warehouse_full_build"](
            spark, write_raw_files(tmp_path / "raw", trips_raw=trips), warehouse_dir
        )
    files = sorted(Path(warehouse_dir, "marts", "fct_trips").rglob("*.parquet"))
    trip_ids_per_file = [
        pq.ParquetFile(file).read()["trip_id"].to_pylist() for file in files
    ]
    assert trip_ids_per_file == [list(range(first_id, 60, 3)) for first_id in range(3)]
    (plan,) = fact_plans
    sort_inputs = operator_input_columns(plan, "Sort")
    assert "trip_date" in sort_inputs and sort_inputs.isdisjoint(
        {"base_fare", "net_revenue", "risk_tier"}
    )
