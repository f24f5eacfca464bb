"""Tests that sketch-based reports stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from fareloom.reports import estimates
from tests.support import expected_result, write_raw_files


@pytest.fixture(params=["sample", "messy", "crowded", "empty"])
def raw_dir(request, samples, messy_dir, empty_dir, tmp_path):
    if request.param != "crowded":
        return {
            "sample": str(samples / "sf0.01"),
            "messy": messy_dir,
            "empty": empty_dir,
        }[request.param]
    # Generate enough distinct riders and fares in one city to force the sketches to approximate.
    trips = [
        {
            "trip_id": i,
            "rider_id": i % 30_000,
            "city_id": 1,
            "status": "completed",
            "requested_at": datetime(2025, 6, 1 + i // 10_000),
            "actual_fare": Decimal(i * 7919 % 50_000) / 100,
            "surge_multiplier": Decimal(i % 997) / 100,
        }
        for i in range(50_000)
    ]
    return write_raw_files(tmp_path, trips_raw=trips)


def staged_trips(raw_dir, *required_columns):
    return (
        expected_result(raw_dir, "stg_trips")
        .select(required_columns)
        .drop_null()
        .to_pylist()
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, raw_dir):
    trips_by_city_month = defaultdict(list)
    for trip in staged_trips(
        raw_dir, "status", "city_id", "requested_at", "surge_multiplier", "actual_fare"
    ):
        if trip["status"] == "completed":
            trips_by_city_month[
                trip["city_id"], trip["requested_at"].date().replace(day=1)
            ].append(trip)

    actual = estimates.approx_city_surge_and_fare_percentiles(spark, raw_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(trips)) for key, trips in trips_by_city_month.items()
    )
    for row in actual:
        for metric in ("p95_surge", "p99_surge", "p50_fare", "p95_fare", "p99_fare"):
            column = "actual_fare" if metric.endswith("fare") else "surge_multiplier"
            values, quantile = [
                trip[column] for trip in trips_by_city_month[row[:2]]
            ], int(metric[1:3]) / 100
            assert row[metric] in values
            assert sum(value < row[metric] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[metric] for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_active_riders_are_within_five_percent(spark, raw_dir):
    trips = staged_trips(raw_dir, "city_id", "rider_id", "requested_at")
    last_trip_date = max((trip["requested_at"].date() for trip in trips), default=None)
    riders_by_window = defaultdict(list)
    for trip in trips:
        trip_date = trip["requested_at"].date()
        for offset_days in range(min(30, (last_trip_date - trip_date).days) + 1):
            riders_by_window[
                trip["city_id"], trip_date + timedelta(offset_days)
            ].append(trip["rider_id"])

    actual = estimates.approx_daily_active_riders(spark, raw_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(riders)) for key, riders in riders_by_window.items()
    )
    for row in actual:
        exact_count = len(set(riders_by_window[row[:2]]))
        assert row.active_riders >= 1 and abs(row.active_riders - exact_count) <= max(
            2, 0.05 * exact_count
        )
