"""Report tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from fareloom.reports.drivers import driver_churn_spells, trips_by_ineligible_drivers
from fareloom.reports.fraud import overlapping_trips
from fareloom.reports.revenue import revenue_by_currency
from tests.support import write_raw_files, rows_of


def at_day(day: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=day)


def make_records(columns: str, *rows: tuple, **common_fields: object) -> list[dict]:
    return [{**dict(zip(columns.split(), row)), **common_fields} for row in rows]


def test_driver_is_eligible_only_if_known_to_be_active(spark, tmp_path):
    drivers = make_records(
        "driver_id driver_status vehicle_id updated_at",
        (1, "active", 10, at_day(1)),
        (1, None, 10, at_day(3)),
        (1, "suspended", 10, at_day(5)),
    )
    trips = make_records(
        "trip_id driver_id vehicle_id requested_at",
        (1, 1, 10, at_day(0)),
        (2, 1, 10, at_day(1)),
        (3, 1, 11, at_day(2)),
        (4, 1, 10, at_day(4)),
        (5, 1, 11, at_day(6)),
        (6, 2, 10, at_day(2)),
        (7, None, 10, at_day(2)),
        status="completed",
    )
    result_df = trips_by_ineligible_drivers(
        spark, write_raw_files(tmp_path, trips_raw=trips, drivers_raw=drivers)
    )
    assert dict(rows_of(result_df.select("trip_id", "reason"))) == {
        1: "no_profile",
        3: "other_vehicle",
        4: "unknown_status",
        5: "not_active",
        6: "no_profile",
        7: "no_profile",
    }


def test_revenue_is_grouped_by_payment_currency_and_reconciles(spark, tmp_path):
    trips = make_records(
        "trip_id actual_fare",
        (1, Decimal(10)),
        (2, None),
        (3, Decimal(7)),
        status="completed",
        city_id=1,
        requested_at=at_day(0),
    )
    payments = make_records(
        "payment_id trip_id payment_status currency fee",
        (1, 1, "success", "EUR", Decimal(1)),
        (2, 1, "failed", "USD", None),
        (3, 2, "success", "EUR", Decimal(2)),
        (4, 3, "success", "GBP", None),
    )
    result_df = revenue_by_currency(
        spark, write_raw_files(tmp_path, trips_raw=trips, payments_raw=payments)
    )
    assert sorted(row[2:] for row in rows_of(result_df)) == [
        ("EUR", 2, 1, 10, 1, 9, 2),
        ("GBP", 1, 0, 7, 0, 7, 0),
    ]


def test_churn_period_starts_after_thirty_inactive_days(spark, tmp_path):
    trips = make_records(
        "trip_id requested_at",
        (1, at_day(0)),
        (2, at_day(30)),
        (3, at_day(30.5)),
        (4, at_day(61)),
        driver_id=1,
    )
    result_df = driver_churn_spells(
        spark, write_raw_files(tmp_path, trips_raw=trips), as_of=date(2025, 6, 10)
    )
    assert sorted(rows_of(result_df)) == [
        (1, date(2025, 3, 31), date(2025, 5, 1), date(2025, 5, 1), 31, 3, 1),
        (1, date(2025, 5, 1), date(2025, 6, 1), None, 40, 4, 0),
    ]


def test_identical_and_nested_trips_overlap_but_adjacent_trips_do_not(spark, tmp_path):
    trips = make_records(
        "trip_id pickup_at dropoff_at",
        (1, at_day(0), at_day(4)),
        (2, at_day(0), at_day(4)),
        (3, at_day(1), at_day(2)),
        (4, at_day(2), at_day(5)),
        (5, at_day(5), at_day(6)),
        (6, at_day(1), at_day(1)),
        status="completed",
        driver_id=1,
    )
    result_df = overlapping_trips(spark, write_raw_files(tmp_path, trips_raw=trips))
    assert sorted(rows_of(result_df.select("trip_id", "overlapping_rides"))) == [
        (1, 3),
        (2, 3),
        (3, 2),
        (4, 2),
    ]
