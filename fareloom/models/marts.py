"""The star schema that analysts query: one fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from fareloom.models.fraud import RISK_COLUMNS, surge_limit, with_fraud_signals
from fareloom.models.revenue import with_payments, with_revenue
from fareloom.models.trips import with_measures

FACT_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "city_id",
    "trip_date",
    "trip_status",
    "payment_method",
    "is_corporate",
    "surge_multiplier",
    "is_surge",
    "requested_at",
    "pickup_at",
    "dropoff_at",
    "trip_duration_minutes",
    "estimated_fare",
    "actual_fare",
    "base_fare",
    "surge_revenue_impact",
    "gross_revenue",
    "net_revenue",
    "payment_fee",
    "revenue_type",
    "payment_status",
    "payment_provider",
    "payment_availability",
    "is_revenue_realised",
    "currency",
    *RISK_COLUMNS,
    "created_at",
    "updated_at",
)
DRIVER_COLUMNS = (
    "driver_id",
    "onboarding_date",
    "driver_status",
    "city_id",
    "vehicle_id",
    "rating",
    "total_trips",
    "completed_trips",
    "cancelled_trips",
    "no_show_trips",
    "total_revenue",
    "avg_trip_duration_minutes",
    "completion_rate_pct",
    "first_trip_date",
    "last_trip_date",
    "days_since_last_trip",
    "is_churned",
    "total_online_hours",
    "total_online_sessions",
    "avg_session_duration_minutes",
    "first_online_date",
    "last_online_date",
)


def trip_facts(
    trips: DataFrame,
    payments: DataFrame,
    thresholds: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the fact table: one row per staged trip with its measures, revenue and fraud signals.

    All three derive from a trip and its payments, so they share a single join. Joining the finished revenue and fraud
    tables instead would shuffle every trip three times. The derived columns roughly double the row width, so callers
    can pass `arrange` to repartition or sort the rows before those columns are added.
    """
    return facts_of(with_payments(trips, payments), thresholds, arrange)


def facts_of(
    paid_trips: DataFrame,
    thresholds: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the fact table from trips already joined to their payments."""
    arranged = arrange(
        paid_trips.withColumn("trip_date", col("requested_at").cast("date"))
    )
    return with_fraud_signals(
        with_revenue(with_measures(arranged)), surge_limit(thresholds)
    ).select(*FACT_COLUMNS)


def driver_dimension(
    drivers: DataFrame, trip_summary: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per known driver. Trip or session measures are null, not 0, if the driver has none."""
    return (
        drivers.join(trip_summary, "driver_id", "left")
        .join(activity, "driver_id", "left")
        .select(*DRIVER_COLUMNS)
    )


def rider_dimension(lifetime_value: DataFrame) -> DataFrame:
    """Return one row per known rider. `lifetime_value` already includes every rider's profile, so no join is needed."""
    return lifetime_value.drop("cancelled_trips")


def city_dimension(cities: DataFrame) -> DataFrame:
    """Return one row per known city, including cities without trips."""
    return cities.select("city_id", "city_name", "country", "launch_date")


def collect_trip_date_range(trips: DataFrame) -> DataFrame:
    """Return one row whose `days` lists every date from the first request to the last (null if no trip has a date)."""
    day = col("requested_at").cast("date")
    return trips.agg(sequence(F.min(day), F.max(day)).alias("days"))


def build_date_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per calendar day in the trips' date range, so that time series have no gaps."""
    day = col("date_day")
    return (
        collect_trip_date_range(trips)
        .select(explode("days").alias("date_day"))
        .select(
            day,
            year(day).alias("calendar_year"),
            quarter(day).alias("calendar_quarter"),
            month(day).alias("calendar_month"),
            dayofmonth(day).alias("day_of_month"),
            weekofyear(day).alias("iso_week"),
            (weekday(day) + 1).alias("iso_weekday"),
            (weekday(day) >= 5).alias("is_weekend"),
        )
    )
