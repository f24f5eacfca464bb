"""Driver revenue, performance and churn reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    lead,
    row_number,
    when,
)

from fareloom.defaults import AS_OF
from fareloom.functions.numbers import is_true, sum_money, percentage, rounded_mean
from fareloom.functions.times import days_between, floor_month, instant
from fareloom.models import profiles
from fareloom.models.lifetime import IDLE_DAYS, trip_date
from fareloom.models.revenue import realised_amount
from fareloom.models.trips import is_completed
from fareloom.plans.warehouse import Warehouse


def top_drivers_by_revenue(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    top: int = 10,
) -> DataFrame:
    """Return the top drivers by lifetime revenue, highest first, breaking ties by lowest driver ID."""
    drivers = Warehouse(spark, raw_dir, warehouse_dir, as_of).table("dim_drivers")
    top_drivers = drivers.orderBy(desc("total_revenue"), "driver_id").limit(top)
    return top_drivers.select(
        "driver_id",
        "total_trips",
        "completed_trips",
        "total_revenue",
        "completion_rate_pct",
        "total_online_hours",
        "is_churned",
    )


def driver_churn_tracking(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count churned and retained drivers by status. Drivers with no trips have a null `is_churned` and sort last."""
    drivers = Warehouse(spark, raw_dir, warehouse_dir, as_of).table("dim_drivers")
    return (
        drivers.groupBy("is_churned", "driver_status")
        .agg(
            count("*").alias("driver_count"),
            rounded_mean("days_since_last_trip", scale=0).alias("avg_days_inactive"),
            rounded_mean("total_trips", scale=1).alias("avg_lifetime_trips"),
        )
        .orderBy(desc("is_churned"), desc("driver_count"), "driver_status")
    )


def driver_city_performance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return trip counts and realised revenue per driver and trip city.

    `trip_share_pct` is the city's share of the driver's trips.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    total_trips = col("total_trips")
    performance = (
        warehouse.table("fct_trips")
        .dropna(subset=["driver_id", "city_id"])
        .groupBy("driver_id", "city_id")
        .agg(
            count("*").alias("total_trips"),
            count_if(is_completed("trip_status")).alias("completed_trips"),
            count_if("is_revenue_realised").alias("paid_trips"),
            sum_money(realised_amount("gross_revenue")).alias("total_gross_revenue"),
            sum_money(realised_amount("net_revenue")).alias("total_net_revenue"),
        )
        .withColumn(
            "all_trips", F.sum(total_trips).over(Window.partitionBy("driver_id"))
        )
        .withColumn(
            "completion_rate_pct", percentage(col("completed_trips"), total_trips)
        )
        .withColumn("trip_share_pct", percentage(total_trips, col("all_trips")))
        .drop("all_trips")
    )
    table = warehouse.stored_in(
        "marts", "driver_city_performance", ["driver_id", "city_id"]
    )
    return table.read(table.replace(performance))


def driver_leaderboard(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return the top drivers by completed-trip revenue per city and month, excluding unknown drivers.

    Spark also applies the rank limit before the shuffle, so a large city shuffles only `top` rows per task.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    monthly_revenue = (
        warehouse.table("stg_trips")
        .filter(is_completed())
        .dropna(subset=["city_id", "requested_at", "actual_fare"])
        .groupBy(
            "city_id", floor_month(col("requested_at")).alias("trip_month"), "driver_id"
        )
        .agg(
            count("*").alias("completed_trips"),
            sum_money("actual_fare").alias("total_revenue"),
        )
    )
    rank_window = Window.partitionBy("city_id", "trip_month").orderBy(
        desc("total_revenue"), "driver_id"
    )
    return (
        monthly_revenue.join(
            warehouse.table("stg_drivers").select(
                "driver_id", "driver_status", "rating"
            ),
            "driver_id",
        )
        .select(
            "city_id",
            "trip_month",
            row_number().over(rank_window).alias("driver_rank"),
            "driver_id",
            "completed_trips",
            "total_revenue",
            "driver_status",
            "rating",
        )
        .filter(col("driver_rank") <= top)
    )


def trips_by_ineligible_drivers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return completed trips whose driver had no active profile at request time or used a different vehicle.

    `reason` is the first match among 'no_profile' (the driver is null or unknown, or the trip predates their first
    profile), 'unknown_status', 'not_active' and 'other_vehicle'.
    """
    trips, drivers_raw = Warehouse(spark, raw_dir, warehouse_dir).tables(
        "stg_trips", "drivers_raw"
    )
    completed_trips = trips.filter(is_completed()).select(
        "trip_id", "driver_id", "vehicle_id", "requested_at"
    )
    was_not_active = ~col("driver_status").eqNullSafe("active")
    used_other_vehicle = is_true(col("vehicle_id") != col("driver_vehicle_id"))
    reason = (
        when(col("valid_from").isNull(), "no_profile")
        .when(col("driver_status").isNull(), "unknown_status")
        .when(was_not_active, "not_active")
        .when(used_other_vehicle, "other_vehicle")
    )
    return (
        profiles.with_driver_profile(
            completed_trips,
            profiles.profile_history(profiles.profile_versions(drivers_raw)),
        )
        .select(
            "trip_id",
            "driver_id",
            "requested_at",
            "driver_status",
            "vehicle_id",
            "driver_vehicle_id",
            was_not_active.alias("was_not_active"),
            used_other_vehicle.alias("used_other_vehicle"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def driver_churn_spells(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """List inactivity gaps of more than 30 days after a driver's trip, with the return date, if any.

    Open gaps are measured up to `as_of`. Trips are pre-aggregated by day, so even a hot key such as a fleet account
    has only one row per date in its window partition.
    """
    trips = (
        Warehouse(spark, raw_dir, warehouse_dir)
        .table("stg_trips")
        .dropna(subset=["driver_id", "requested_at"])
    )
    last_trip_date = col("last_trip_date")
    driver_window = Window.partitionBy("driver_id").orderBy(last_trip_date)
    returned_on = lead(last_trip_date).over(driver_window)
    trips_before = F.sum("count").over(driver_window)
    return (
        trips.groupBy("driver_id", trip_date().alias("last_trip_date"))
        .count()
        .select(
            "driver_id",
            last_trip_date,
            date_add(last_trip_date, IDLE_DAYS + 1).alias("churned_on"),
            returned_on.alias("returned_on"),
            days_between(
                last_trip_date, coalesce(returned_on, instant(as_of).cast("date"))
            ).alias("days_away"),
            trips_before.alias("trips_before"),
            (F.sum("count").over(Window.partitionBy("driver_id")) - trips_before).alias(
                "trips_after"
            ),
        )
        .filter(col("days_away") > IDLE_DAYS)
    )
