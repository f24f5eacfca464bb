"""Lifetime totals for drivers and riders. All are additive, so hot keys are partially aggregated before the shuffle.

Totals are computed from *entries*: rows with a driver or rider id, `trip_date`, `total_trips` and the `trip_metrics`
columns. An entry is either a single trip or a daily aggregate for one account.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fareloom.functions.numbers import (
    MONEY_TOTAL_TYPE,
    is_true,
    percentage,
    rounded_ratio,
)
from fareloom.functions.times import days_between, instant
from fareloom.models.trips import OUTCOMES, duration_minutes, is_completed

# After more than this many days without a trip, a driver counts as churned and a rider as inactive.
IDLE_DAYS = 30

_TRIP_DATE_COLUMNS = ("first_trip_date", "last_trip_date", "days_since_last_trip")


def trip_date() -> Column:
    return col("requested_at").cast("date").alias("trip_date")


def trip_metrics() -> dict[str, Column]:
    """Return a staged trip's additive metrics for driver and rider totals. Fares count regardless of payment status."""
    fare = when(is_completed(), col("actual_fare"))
    minutes = duration_minutes()
    flags = {
        **{
            f"{outcome}_trips": col("status").eqNullSafe(outcome)
            for outcome in OUTCOMES
        },
        "fares_known": fare.isNotNull(),
        "minutes_known": minutes.isNotNull(),
    }
    return {
        **{name: flag.cast("bigint") for name, flag in flags.items()},
        "fares": fare,
        "minutes": minutes,
    }


def driver_trip_summary(trips: DataFrame, as_of: date) -> DataFrame:
    """Aggregate trips to one row per driver_id, including null. Trips of any status count as activity for churn."""
    return driver_summary_of(_select_trip_metrics(trips, "driver_id"), as_of)


def driver_summary_of(entries: DataFrame, as_of: date) -> DataFrame:
    return with_churn(_aggregate_totals(entries, "driver_id"), as_of).select(
        "driver_id",
        "total_trips",
        "completed_trips",
        "cancelled_trips",
        "no_show_trips",
        col("fares").alias("total_revenue"),
        rounded_ratio(col("minutes"), col("minutes_known")).alias(
            "avg_trip_duration_minutes"
        ),
        *_TRIP_DATE_COLUMNS,
        "is_churned",
        percentage(col("completed_trips"), col("total_trips")).alias(
            "completion_rate_pct"
        ),
    )


def rider_lifetime_value(riders: DataFrame, trips: DataFrame, as_of: date) -> DataFrame:
    """Compute lifetime value with one row per known rider. Riders without trips are inactive and have null measures."""
    return rider_value_of(riders, _select_trip_metrics(trips, "rider_id"), as_of)


def rider_value_of(riders: DataFrame, entries: DataFrame, as_of: date) -> DataFrame:
    return with_activity(
        riders.join(_aggregate_totals(entries, "rider_id"), "rider_id", "left"), as_of
    ).select(
        "rider_id",
        "signup_date",
        "country",
        "referral_code",
        "total_trips",
        "completed_trips",
        "cancelled_trips",
        col("fares").alias("total_spent"),
        rounded_ratio(col("fares"), col("fares_known")).alias("avg_fare_per_trip"),
        *_TRIP_DATE_COLUMNS,
        "is_active",
        days_between(col("signup_date"), col("first_trip_date")).alias(
            "days_to_first_trip"
        ),
    )


def with_churn(drivers: DataFrame, as_of: date) -> DataFrame:
    """Set `days_since_last_trip` and `is_churned` as of the given date. Both are null for drivers without trips."""
    idle_days = days_between(col("last_trip_date"), instant(as_of))
    is_churned = when(col("total_trips").isNotNull(), is_true(idle_days > IDLE_DAYS))
    return drivers.withColumns(
        {"days_since_last_trip": idle_days, "is_churned": is_churned}
    )


def with_activity(riders: DataFrame, as_of: date) -> DataFrame:
    """Set each rider's `days_since_last_trip` and `is_active` as of the given date."""
    idle_days = days_between(col("last_trip_date"), instant(as_of))
    return riders.withColumns(
        {
            "days_since_last_trip": idle_days,
            "is_active": is_true(idle_days <= IDLE_DAYS),
        }
    )


def _select_trip_metrics(trips: DataFrame, key_column: str) -> DataFrame:
    metrics = (metric.alias(name) for name, metric in trip_metrics().items())
    return trips.select(key_column, trip_date(), lit(1).alias("total_trips"), *metrics)


def _aggregate_totals(entries: DataFrame, key_column: str) -> DataFrame:
    """Aggregate entries by key. Non-completed trips count as a fare of 0, so `fares` is null only if none is known."""
    sums = (
        expr(f"sum({name}) as {name}")
        for name in entries.columns
        if name not in (key_column, "trip_date")
    )
    dates = F.min("trip_date").alias("first_trip_date"), F.max("trip_date").alias(
        "last_trip_date"
    )
    fares = expr(
        "if(fares_known > 0 or completed_trips < total_trips, coalesce(fares, 0), null)"
    )
    return (
        entries.groupBy(key_column)
        .agg(*sums, *dates)
        .withColumn("fares", fares.cast(MONEY_TOTAL_TYPE))
    )
