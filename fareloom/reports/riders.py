"""Rider lifetime value, referral and retention reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, nullif, year

from fareloom.defaults import AS_OF
from fareloom.functions.numbers import sum_money, percentage, rounded_mean
from fareloom.functions.text import lower_trimmed
from fareloom.functions.times import floor_month
from fareloom.models.trips import is_completed
from fareloom.plans.warehouse import Warehouse


def rider_value_by_activity(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare spend, trips and days to first trip for active and inactive riders, excluding riders with no trips."""
    riders = Warehouse(spark, raw_dir, warehouse_dir, as_of).table("dim_riders")
    return (
        riders.filter(col("total_trips").isNotNull())
        .groupBy("is_active")
        .agg(
            count("*").alias("rider_count"),
            rounded_mean("total_spent").alias("avg_lifetime_spend"),
            rounded_mean("completed_trips", scale=1).alias("avg_completed_trips"),
            rounded_mean("days_to_first_trip", scale=0).alias("avg_days_to_first_trip"),
        )
    )


def referral_performance(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate rider counts and spend by referral code. Riders without a code are grouped under null."""
    riders = Warehouse(spark, raw_dir, warehouse_dir, as_of).table("dim_riders")
    return riders.groupBy(
        nullif(lower_trimmed("referral_code"), lit("")).alias("code")
    ).agg(
        count("*").alias("riders"),
        count("total_trips").alias("riders_with_trip"),
        count_if("is_active").alias("active_riders"),
        sum_money("total_spent").alias("total_spent"),
        rounded_mean("days_to_first_trip", scale=1).alias("avg_days_to_first_trip"),
    )


def rider_cohort_retention(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute retention and spend from completed trips, by monthly signup cohort and months since signup.

    Trips are pre-aggregated by rider and month, so even a hot key such as a booking desk contributes only one row
    per month to the cohort join.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    rider_cohorts = (
        warehouse.table("stg_riders")
        .dropna(subset="signup_date")
        .select("rider_id", floor_month(col("signup_date")).alias("cohort_month"))
    )
    rider_months = (
        warehouse.table("stg_trips")
        .filter(is_completed())
        .groupBy("rider_id", _month_number("requested_at").alias("month_number"))
        .agg(count("*").alias("trips"), sum_money("actual_fare").alias("spent"))
    )
    cohort_activity = (
        rider_months.join(rider_cohorts, "rider_id")
        .withColumn(
            "months_since_signup", col("month_number") - _month_number("cohort_month")
        )
        .filter(col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            count("*").alias("active_riders"),
            F.sum("trips").alias("completed_trips"),
            sum_money("spent").alias("total_spent"),
        )
    )
    cohort_sizes = rider_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_riders",
        "completed_trips",
        "total_spent",
        percentage(col("active_riders"), col("cohort_size")).alias("retention_pct"),
    )


def _month_number(time: str) -> Column:
    return year(time) * 12 + month(time)
