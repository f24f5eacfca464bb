"""Tests that streaming tables converge to their batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from fareloom.jobs import JOBS
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel
from fareloom.sources.tables import find_tables
from fareloom.streaming import drivers, ingest, trips
from fareloom.streaming.ingest import TriggerConfig
from tests.messy import generate_messy_tables
from tests.support import (
    STREAM_DEFINITIONS,
    assert_same,
    expected_result,
    write_raw_files,
    rows_of,
    stopped_before,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def at_minute(minute: int) -> datetime:
    return datetime(2025, 6, 1) + timedelta(minutes=minute)


@pytest.fixture
def scattered_dir(tmp_path):
    """Return a raw data directory of messy, out-of-order rows in three overlapping files per table."""
    tables = generate_messy_tables(seed=2)
    for start, end in [(0, 0.5), (0.4, 0.97), (0.9, 1)]:
        write_raw_files(
            tmp_path,
            **{
                name: rows[int(start * len(rows)) : int(end * len(rows))]
                for name, rows in tables.items()
            },
        )
    return str(tmp_path)


@pytest.mark.parametrize("large", [False, True])
def test_streams_match_sql_definitions_after_multiple_batches(
    request, spark, scattered_dir, large
):
    if large:
        request.getfixturevalue("as_if_large")

    def run_and_verify(name: str) -> None:
        assert_same(
            JOBS[name](spark, scattered_dir, pace=ONE_FILE_PER_BATCH),
            expected_result(scattered_dir, name),
        )

    in_parallel(spark, (partial(run_and_verify, name) for name in STREAM_DEFINITIONS))


def test_single_stream_maintains_all_three_dashboards(
    spark, scattered_dir, warehouse_dir
):
    trips.stream_trip_dashboards(
        spark, scattered_dir, warehouse_dir, ONE_FILE_PER_BATCH
    )
    warehouse = Warehouse(spark, scattered_dir, warehouse_dir)
    for name in ("hourly_city_demand", "daily_city_revenue", "fraud_alerts"):
        assert_same(
            trips.read_dashboard(warehouse, name), expected_result(scattered_dir, name)
        )


def test_streams_resume_after_mid_batch_failure(spark, scattered_dir, tmp_path):
    failure_points = [
        ("stream_daily_city_revenue", "stg_payments"),
        ("stream_daily_city_revenue", "daily_city_revenue"),
        ("stream_driver_sessions", "driver_sessions"),
        ("stream_driver_presence", "driver_presence"),
    ]
    for job_name, table_name in failure_points:
        with stopped_before(table_name, version=2):
            JOBS[job_name](
                spark, scattered_dir, str(tmp_path / table_name), ONE_FILE_PER_BATCH
            )

    def resume_and_verify(job_name: str, table_name: str) -> None:
        assert_same(
            JOBS[job_name](spark, scattered_dir, str(tmp_path / table_name)),
            expected_result(scattered_dir, job_name),
        )

    in_parallel(
        spark,
        (
            partial(resume_and_verify, *failure_point)
            for failure_point in failure_points
        ),
    )


def test_late_and_corrected_events_update_stored_sessions(
    spark, tmp_path, warehouse_dir
):
    def process_events(*events):
        columns = ("event_id", "driver_id", "status", "event_timestamp")
        raw_dir = write_raw_files(
            tmp_path,
            driver_status_events_raw=[dict(zip(columns, event)) for event in events],
        )
        sessions_df = drivers.stream_driver_sessions(spark, raw_dir, warehouse_dir)
        return sorted(
            rows_of(sessions_df.select("event_id", "session_duration_minutes"))
        )

    assert process_events((1, 7, "online", at_minute(0))) == []
    assert process_events((2, 7, "offline", at_minute(60))) == [(1, 60)]
    assert process_events((3, 7, "online", at_minute(20))) == [(1, 20), (3, 40)]
    assert process_events((2, 8, "offline", at_minute(61))) == [(1, 20)]
    assert process_events((2, 7, "offline", at_minute(60)), (4, 7, "online", None)) == [
        (1, 20)
    ]


def test_late_events_rewrite_only_adjacent_sessions(spark, tmp_path, warehouse_dir):
    def process_events(*events):
        columns = ("event_id", "driver_id", "status", "event_timestamp")
        raw_dir = write_raw_files(
            tmp_path,
            driver_status_events_raw=[dict(zip(columns, event)) for event in events],
        )
        sessions_df = drivers.stream_driver_sessions(spark, raw_dir, warehouse_dir)
        assert_same(sessions_df, expected_result(raw_dir, "stream_driver_sessions"))
        table = next(
            table
            for table in find_tables(spark, warehouse_dir)
            if table.name == "driver_sessions"
        )
        changes_df = table.changes(table.version(), since=table.version().number - 1)
        return {event_id for (event_id,) in rows_of(changes_df.select("event_id"))}

    day_minutes = 24 * 60
    assert process_events(
        *(
            (event_id, 7, "online", at_minute(2 * event_id * day_minutes))
            for event_id in range(40)
        )
    ) == set(range(40))
    assert process_events(
        (100, 7, "offline", at_minute(3 * day_minutes)),
        (101, 7, "offline", at_minute(78 * day_minutes + 5)),
    ) == {1, 39}
    assert process_events(
        (10, 8, "online", at_minute(90 * day_minutes)),
        (11, 7, "online", at_minute(61 * day_minutes)),
    ) == {9, 10, 11, 30}


def test_revenue_updates_when_trip_changes_city_or_payment_is_reassigned(
    spark, tmp_path, warehouse_dir
):
    trip = {
        "trip_id": 1,
        "city_id": 1,
        "status": "completed",
        "requested_at": at_minute(0),
        "actual_fare": Decimal(10),
    }
    payment = {
        "payment_id": 1,
        "trip_id": 1,
        "payment_status": "success",
        "fee": Decimal(1),
        "created_at": at_minute(0),
    }

    def process_batch(**rows_by_table):
        return rows_of(
            trips.stream_daily_city_revenue(
                spark, write_raw_files(tmp_path, **rows_by_table), warehouse_dir
            )
        )

    day = date(2025, 6, 1)
    assert process_batch(payments_raw=[payment]) == []
    assert process_batch(trips_raw=[trip]) == [(day, 1, 1, 1, 9, 10)]
    assert process_batch(
        trips_raw=[{**trip, "city_id": 2, "updated_at": at_minute(5)}]
    ) == [(day, 2, 1, 1, 9, 10)]
    assert process_batch(
        payments_raw=[{**payment, "trip_id": 2, "created_at": at_minute(9)}]
    ) == [(day, 2, 1, 0, None, None)]


def test_fraud_alert_is_retracted_when_trip_is_corrected(
    spark, tmp_path, warehouse_dir
):
    trip = {
        "trip_id": 1,
        "status": "completed",
        "pickup_at": at_minute(0),
        "dropoff_at": at_minute(1),
        "updated_at": at_minute(1),
    }

    def process_trip(record):
        alerts_df = trips.stream_fraud_alerts(
            spark, write_raw_files(tmp_path, trips_raw=[record]), warehouse_dir
        )
        return rows_of(alerts_df.select("trip_id", "risk_tier"))

    assert process_trip(trip) == [(1, "medium")]
    assert (
        process_trip({**trip, "actual_fare": Decimal(5), "updated_at": at_minute(2)})
        == []
    )


@pytest.mark.parametrize(
    "name", ["stg_driver_status_events", "stream_status_events_upsert"]
)
def test_reads_raw_files_partitioned_by_month(spark, messy_dir, tmp_path, name):
    events_df = (
        Warehouse(spark, messy_dir)
        .table("driver_status_events_raw")
        .selectExpr("*", "month(synced_at) as month")
    )
    events_df.write.partitionBy("month").parquet(
        f"{tmp_path}/driver_status_events_raw.parquet"
    )
    assert_same(JOBS[name](spark, str(tmp_path)), expected_result(messy_dir, name))


def test_long_running_stream_ingests_files_as_they_arrive(
    spark, tmp_path, warehouse_dir
):
    raw_dir = write_raw_files(tmp_path)
    table = Warehouse(spark, raw_dir, warehouse_dir).stored("stg_driver_status_events")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            ingest.stream_status_events_upsert,
            spark,
            raw_dir,
            warehouse_dir,
            TriggerConfig(every="1 second"),
        )
        try:
            deadline = time.monotonic() + 120
            for event_id in (1, 2):
                write_raw_files(
                    tmp_path, driver_status_events_raw=[{"event_id": event_id}]
                )
                while not (table.version() and table.read().count() == event_id):
                    assert time.monotonic() < deadline and not stream_future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(rows_of(stream_future.result().select("event_id"))) == [(1,), (2,)]
