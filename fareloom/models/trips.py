"""Trip-level enrichment: duration, city attributes and the surge portion of the fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from fareloom.functions.numbers import to_hundredths, rounded_ratio
from fareloom.functions.times import minutes_between
from fareloom.operators.joins import lookup_join

# Terminal trip statuses.
OUTCOMES = ("completed", "cancelled", "no_show")

ENRICHED_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "vehicle_id",
    "city_id",
    "city_name",
    "city_country",
    "requested_at",
    "pickup_at",
    "dropoff_at",
    "created_at",
    "updated_at",
    "status",
    "payment_method",
    "is_corporate",
    "trip_duration_minutes",
    "estimated_fare",
    "actual_fare",
    "surge_multiplier",
    "is_surge",
    "base_fare",
    "surge_revenue_impact",
)


def is_completed(status: str = "status") -> Column:
    """Return whether the trip was completed, or null if the status is null."""
    return col(status) == "completed"


def is_surge() -> Column:
    """Return whether surge pricing applied, or null if the multiplier is null."""
    return col("surge_multiplier") > 1


def duration_minutes() -> Column:
    """Return the duration in whole minutes. Null unless the trip is completed and dropoff is after pickup."""
    pickup = col("pickup_at")
    dropoff = col("dropoff_at")
    return when(is_completed() & (dropoff > pickup), minutes_between(pickup, dropoff))


def with_measures(trips: DataFrame) -> DataFrame:
    """Add the trip duration and surge flag, and split the fare into base fare and surge revenue impact."""
    fare_cents = to_hundredths(col("actual_fare"))
    surge_pct = to_hundredths(col("surge_multiplier"))
    return trips.withColumns(
        {
            "trip_duration_minutes": duration_minutes(),
            "is_surge": is_surge(),
            "base_fare": rounded_ratio(fare_cents, surge_pct),
            "surge_revenue_impact": rounded_ratio(
                fare_cents * (surge_pct - 100), surge_pct * 100
            ),
        }
    )


def enriched_trips(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Add measures to every staged trip and left-join its city name and country."""
    city_lookup = cities.select(
        "city_id", "city_name", col("country").alias("city_country")
    )
    return lookup_join(
        with_measures(trips), city_lookup, ["city_id"], spread_by="trip_id"
    ).select(*ENRICHED_COLUMNS)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the total trip count and the count per outcome."""
    return [
        count("*").alias("total_trips"),
        *(
            count_if(col("status") == outcome).alias(f"{outcome}_trips")
            for outcome in OUTCOMES
        ),
    ]
