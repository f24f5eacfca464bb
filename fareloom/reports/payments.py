"""Payment reliability and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from fareloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money, percentage
from fareloom.functions.times import minutes_between
from fareloom.models.revenue import aggregate_payment_attempts
from fareloom.models.trips import is_completed
from fareloom.plans.warehouse import Warehouse


def payments_per_trip(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate payment attempts to one row per trip, as used by the revenue and fraud rules."""
    return aggregate_payment_attempts(
        Warehouse(spark, raw_dir, warehouse_dir).table("stg_payments")
    )


def payment_failure_rate(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the failure rate per provider from each trip's final payment status, rather than individual attempts."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    return (
        facts.filter(col("payment_status").isNotNull())
        .groupBy("payment_provider")
        .agg(
            count("*").alias("total_payments"),
            count_if(col("payment_status") == "failed").alias("failed_payments"),
        )
        .withColumn(
            "failure_rate_pct",
            percentage(col("failed_payments"), col("total_payments")),
        )
    )


def payment_retry_recovery(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count failed first payment attempts per day and provider, and how many were retried and recovered."""
    payments = Warehouse(spark, raw_dir, warehouse_dir).table("stg_payments")
    per_trip = (
        payments.dropna(subset=["trip_id", "created_at"])
        .groupBy("trip_id")
        .agg(
            F.min(
                struct("created_at", "payment_id", "payment_status", "payment_provider")
            ).alias("first"),
            count("*").alias("attempts"),
            F.min(when(col("payment_status") == "success", col("created_at"))).alias(
                "paid_at"
            ),
        )
    )
    first_attempt_at = col("first.created_at")
    paid_at = col("paid_at")
    first_attempt_failed = col("first.payment_status") == "failed"
    return per_trip.groupBy(
        first_attempt_at.cast("date").alias("attempt_date"), "first.payment_provider"
    ).agg(
        count("*").alias("trips"),
        count_if(first_attempt_failed).alias("first_failed"),
        count_if(first_attempt_failed & (col("attempts") > 1)).alias("retried"),
        count_if(first_attempt_failed & paid_at.isNotNull()).alias("recovered"),
        F.max(
            when(first_attempt_failed, minutes_between(first_attempt_at, paid_at))
        ).alias("max_recovery_minutes"),
    )


def payment_reconciliation(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return unpaid trips, duplicate charges, amount mismatches and payments with no matching trip."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    trips = warehouse.table("stg_trips").select(
        "trip_id",
        col("status").alias("trip_status"),
        "actual_fare",
        lit(True).alias("is_known"),
    )
    payment_totals = (
        warehouse.table("stg_payments")
        .filter((col("payment_status") == "success") & col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            count("*").alias("successful_payments"),
            sum_money("amount").alias("amount_collected"),
        )
    )
    payment_count = col("successful_payments")
    difference = (col("amount_collected") - coalesce("actual_fare", lit(0))).cast(
        MONEY_TOTAL_TYPE
    )
    issue = (
        when(col("is_known").isNull(), "unknown_trip")
        .when(is_completed("trip_status") & (payment_count == 0), "unpaid")
        .when(payment_count > 1, "charged_twice")
        .when((payment_count == 1) & (difference != 0), "amount_differs")
    )
    return (
        trips.join(payment_totals, "trip_id", "full")
        .fillna(0, subset=["successful_payments", "amount_collected"])
        .select(
            "trip_id",
            issue.alias("issue"),
            "trip_status",
            "actual_fare",
            payment_count,
            "amount_collected",
            difference.alias("difference"),
        )
        .filter(col("issue").isNotNull())
    )
