"""Tests for business rules, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from fareloom.plans.warehouse import Warehouse
from fareloom.reports.supply import city_hourly_supply_demand
from tests.support import write_raw_files, rows_of

NOON = datetime(2025, 6, 1, 12)


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_trip(trip_id, fare="10.00", surge="1.00", seconds=600, **overrides):
    return {
        "trip_id": trip_id,
        "rider_id": 1,
        "driver_id": 1,
        "city_id": 1,
        "status": "completed",
        "requested_at": NOON,
        "pickup_at": NOON,
        "dropoff_at": after_noon(seconds=seconds),
        "updated_at": NOON,
        "actual_fare": fare and Decimal(fare),
        "surge_multiplier": surge and Decimal(surge),
        **overrides,
    }


def make_payment(payment_id, trip_id, status, fee=None):
    return {
        "payment_id": payment_id,
        "trip_id": trip_id,
        "payment_status": status,
        "fee": fee and Decimal(fee),
    }


def make_status_event(event_id, driver_id, status, timestamp):
    return {
        "event_id": event_id,
        "driver_id": driver_id,
        "status": status,
        "event_timestamp": timestamp,
    }


@pytest.fixture
def model(spark, tmp_path):
    def build_model(name, columns, **raw_tables):
        df = Warehouse(spark, write_raw_files(tmp_path, **raw_tables)).table(name)
        return rows_of(df.orderBy(df.columns[0]).select(*columns.split()))

    return build_model


def test_staging_deduplicates_to_latest_version_and_does_not_trim_trip_status(model):
    versions = [
        make_trip(1, status="Cancelled", updated_at=after_noon(hours=1)),
        make_trip(1),
        make_trip(1, fare="99", updated_at=None),
        make_trip(2, status=" COMPLETED"),
        make_trip(2, status=" COMPLETED"),
        make_trip(None),
    ]
    assert model("stg_trips", "trip_id status", trips_raw=versions) == [
        (1, "cancelled"),
        (2, " completed"),
    ]


def test_fare_splits_into_base_and_surge(model):
    trips = [
        make_trip(1, "2.01", "2"),
        make_trip(2, "-2.01", "2"),
        make_trip(3, "10", "0.8"),
        make_trip(4, surge="0"),
        make_trip(5, surge=None),
    ]
    assert model(
        "int_trips_enriched", "is_surge base_fare surge_revenue_impact", trips_raw=trips
    ) == [
        (True, Decimal("1.01"), Decimal("1.01")),
        (True, Decimal("-1.01"), Decimal("-1.01")),
        (False, Decimal("12.50"), Decimal("-2.50")),
        (False, None, None),
        (None, None, None),
    ]


def test_duration_requires_completed_trip_with_dropoff_after_pickup(model):
    trips = [
        make_trip(1, seconds=59),
        make_trip(2, seconds=119),
        make_trip(3, seconds=0),
        make_trip(4, status="no_show"),
    ]
    assert model("int_trips_enriched", "trip_duration_minutes", trips_raw=trips) == [
        (0,),
        (1,),
        (None,),
        (None,),
    ]


def test_revenue_uses_any_successful_payment_and_max_fee(model):
    trips = [
        make_trip(1),
        make_trip(2),
        make_trip(3),
        make_trip(4, status="cancelled"),
        make_trip(5, fare=None),
        make_trip(6),
    ]
    payments = [
        make_payment(1, 1, "failed", "0.90"),
        make_payment(2, 1, " SUCCESS", "0.30"),
        make_payment(3, 2, "failed", "0.20"),
        make_payment(4, 4, "success"),
        make_payment(5, 5, "success"),
        make_payment(6, 6, "success"),
        make_payment(7, 6, "timeout"),
    ]
    columns = "payment_availability net_revenue is_revenue_realised"
    assert model(
        "int_trips_revenue", columns, trips_raw=trips, payments_raw=payments
    ) == [
        ("payment_success", Decimal("9.10"), True),
        ("payment_failed", 0, False),
        ("no_payment_record", 0, False),
        ("payment_success", 10, False),
        ("payment_success", None, True),
        (None, 0, False),
    ]


def test_fraud_signal_score_determines_risk_tier(model):
    trips = [
        make_trip(1, surge="10", seconds=120),
        make_trip(2, seconds=480 * 60 + 59),
        make_trip(3, seconds=481 * 60),
        make_trip(4, fare="0", seconds=119),
        make_trip(5, fare=None, surge="10.01"),
        make_trip(6, fare="0", status="cancelled"),
    ]
    payments = [
        make_payment(1, 1, "success"),
        make_payment(1, 1, "success"),
        make_payment(2, 5, "failed"),
        make_payment(3, 5, "failed"),
    ]
    assert model(
        "fct_trips",
        "fraud_signal_score risk_tier",
        trips_raw=trips,
        payments_raw=payments,
    ) == [
        (0, "clean"),
        (0, "clean"),
        (1, "low"),
        (2, "medium"),
        (4, "high"),
        (0, "clean"),
    ]


@pytest.mark.parametrize(
    "count, p95, p99",
    [(1, 0.01, 0.01), (100, 0.95, 0.99), (101, 0.96, 1.0), (700, 6.65, 6.93)],
)
def test_surge_percentiles_are_observed_values(model, count, p95, p99):
    trips = [
        make_trip(0, surge=None),
        *(make_trip(i, surge=str(i / 100)) for i in range(1, count + 1)),
    ]
    columns = "p95_surge p99_surge total_trips_analysed"
    assert model("int_surge_thresholds", columns, trips_raw=trips) == [
        (p95, p99, count)
    ]


def test_drivers_churn_after_thirty_days_without_any_trip(model):
    trips = [
        make_trip(1, status="no_show"),
        make_trip(2, driver_id=2, requested_at=after_noon(days=-1)),
        make_trip(3, driver_id=9),
    ]
    drivers = [{"driver_id": driver_id} for driver_id in (1, 2, 3)]
    columns = "total_revenue days_since_last_trip is_churned"
    assert model("dim_drivers", columns, trips_raw=trips, drivers_raw=drivers) == [
        (0, 30, False),
        (10, 31, True),
        (None, None, None),
    ]


def test_rider_without_trips_is_retained_as_inactive(model):
    riders = [
        {"rider_id": 1, "signup_date": "2025-05-30T01:00:00+02:00"},
        {"rider_id": 2},
    ]
    trips = [
        make_trip(1, "0.01"),
        make_trip(2, "0.02"),
        make_trip(3, None),
        make_trip(4, status="cancelled"),
    ]
    columns = "total_trips total_spent avg_fare_per_trip is_active days_to_first_trip"
    assert model("dim_riders", columns, riders_raw=riders, trips_raw=trips) == [
        (4, Decimal("0.03"), Decimal("0.02"), True, 3),
        (None, None, None, False, None),
    ]


def test_session_ends_at_next_event_regardless_of_status(model):
    events = [
        make_status_event(1, 1, "online", NOON),
        make_status_event(2, 1, "ONLINE ", after_noon(minutes=30)),
        make_status_event(3, 1, None, after_noon(minutes=91)),
        make_status_event(4, 1, "online", after_noon(hours=5)),
        make_status_event(5, 1, "online", after_noon(hours=5)),
        make_status_event(6, 2, "online", NOON),
    ]
    columns = "driver_id total_online_sessions total_online_hours avg_session_duration_minutes"
    assert model("int_driver_activity", columns, driver_status_events_raw=events) == [
        (1, 2, Decimal("1.52"), Decimal("45.50"))
    ]


def test_session_counts_in_every_overlapping_hour(spark, tmp_path):
    events = [
        make_status_event(1, 1, "online", after_noon(minutes=30)),
        make_status_event(2, 1, "offline", after_noon(hours=3)),
        make_status_event(3, 2, "online", NOON),
        make_status_event(4, 2, "online", after_noon(seconds=0.6)),
        make_status_event(5, 2, "offline", after_noon(seconds=1.2)),
    ]
    drivers = [{"driver_id": 1, "city_id": 1}, {"driver_id": 2, "city_id": 1}]
    trips = [make_trip(1, surge="2", requested_at=after_noon(hours=5))]
    raw_dir = write_raw_files(
        tmp_path, driver_status_events_raw=events, drivers_raw=drivers, trips_raw=trips
    )
    assert sorted(
        rows_of(city_hourly_supply_demand(spark, raw_dir).drop("city_id"))
    ) == [
        (NOON, 2, 1801, 0, 0),
        (after_noon(hours=1), 1, 3600, 0, 0),
        (after_noon(hours=2), 1, 3600, 0, 0),
        (after_noon(hours=5), 0, 0, 1, 1),
    ]
