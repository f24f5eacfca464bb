"""One job per table: build it, overwrite the stored table, and return its rows.

Each job reads its inputs from `warehouse_dir`, and computes any that aren't stored there from `raw_dir`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.defaults import AS_OF
from fareloom.models.marts import build_date_dimension
from fareloom.plans.warehouse import Warehouse


def stg_trips(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each trip, with categorical values lowercased."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_trips")


def stg_payments(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each payment attempt, with status, provider and currency normalised."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_payments")


def stg_riders(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each rider, with the sign-up time parsed to UTC, or null if unparseable."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_riders")


def stg_drivers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the view of each driver's current profile."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_drivers")


def stg_cities(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the view of cities, keeping the record with the latest launch date for each."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_cities")


def stg_driver_status_events(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the online and offline status events, deduplicated to one row per event."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("stg_driver_status_events")


def int_trips_enriched(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every trip with its city, duration and fare split into base and surge."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("int_trips_enriched")


def int_surge_thresholds(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the surge statistics used by the fraud rules: 95th and 99th percentiles, mean and maximum."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("int_surge_thresholds")


def int_trips_flagged(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every trip with the five fraud signals, their count and the resulting risk tier."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("int_trips_flagged")


def int_trips_revenue(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every trip with its gross revenue, fee, net revenue and payment status."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("int_trips_revenue")


def int_driver_trip_summary(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish each driver's trip counts, revenue and completion rate, and whether they have churned by `as_of`."""
    return Warehouse(spark, raw_dir, warehouse_dir, as_of).publish(
        "int_driver_trip_summary"
    )


def int_driver_activity(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each driver's online hours, session count and session duration."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("int_driver_activity")


def int_rider_lifetime_value(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish each rider's trips, spend and days from sign-up to first trip, and whether they are active on `as_of`."""
    return Warehouse(spark, raw_dir, warehouse_dir, as_of).publish(
        "int_rider_lifetime_value"
    )


def fct_trips(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fact table: one row per trip with its measures, revenue and fraud signals."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("fct_trips")


def dim_drivers(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the driver dimension: current profile, lifetime trips and time online."""
    return Warehouse(spark, raw_dir, warehouse_dir, as_of).publish("dim_drivers")


def dim_riders(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the rider dimension: profile and lifetime value, including riders with no trips."""
    return Warehouse(spark, raw_dir, warehouse_dir, as_of).publish("dim_riders")


def dim_cities(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the city dimension."""
    return Warehouse(spark, raw_dir, warehouse_dir).publish("dim_cities")


def dim_dates(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension: every day from the first trip to the last, with its calendar attributes."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    table = warehouse.stored_in("marts", "dim_dates", ["date_day"])
    return table.read(table.replace(build_date_dimension(warehouse.table("stg_trips"))))
