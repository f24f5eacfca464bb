"""Compute trip revenue from payment attempts. No currency conversion is applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fareloom.functions.numbers import MONEY_TYPE, is_true
from fareloom.models.trips import duration_minutes, is_completed

REVENUE_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "city_id",
    "city_name",
    "city_country",
    "trip_status",
    "is_corporate",
    "payment_method",
    "requested_at",
    "surge_multiplier",
    "is_surge",
    "revenue_type",
    "payment_id",
    "payment_status",
    "payment_provider",
    "currency",
    "payment_availability",
    "gross_revenue",
    "payment_fee",
    "net_revenue",
    "is_revenue_realised",
    "surge_revenue_impact",
    "base_fare",
)

# Additional trip and payment columns needed by the fraud rules and the fact table, mapped to their stored names.
PASSTHROUGH_COLUMNS = {
    name: f"_{name}"
    for name in (
        "pickup_at",
        "dropoff_at",
        "created_at",
        "updated_at",
        "estimated_fare",
        "payment_count",
    )
}


def aggregate_payment_attempts(payments: DataFrame) -> DataFrame:
    """Aggregate payment attempts to one row per trip, with the attempt count and the maximum of each column.

    Values may come from different attempts. Taking the maximum gives 'success' precedence over any number of 'failed'.
    """
    renamed = payments.withColumnsRenamed(
        {"amount": "payment_amount", "fee": "payment_fee"}
    )
    value_columns = (
        "payment_id",
        "payment_status",
        "payment_provider",
        "payment_amount",
        "payment_fee",
        "currency",
    )
    return renamed.groupBy("trip_id").agg(
        count("*").alias("payment_count"),
        *(F.max(name).alias(name) for name in value_columns),
    )


def with_payments(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join trips to their aggregated payments. Both sides have one row per trip, so the join has no key skew."""
    return trips.join(aggregate_payment_attempts(payments), "trip_id", "left")


def with_revenue(paid_trips: DataFrame) -> DataFrame:
    """Add the revenue columns to trips already joined to their payments.

    Any successful payment yields net revenue, including cancellation charges. Only completed trips realise revenue.
    """
    succeeded = col("payment_status") == "success"
    fee = coalesce("payment_fee", lit(0))
    availability = (
        when(col("payment_count").isNull(), "no_payment_record")
        .when(succeeded, "payment_success")
        .when(col("payment_status") == "failed", "payment_failed")
    )
    return paid_trips.withColumns(
        {
            "trip_status": col("status"),
            "revenue_type": when(col("is_corporate"), "corporate").otherwise(
                "personal"
            ),
            "payment_availability": availability,
            "gross_revenue": col("actual_fare"),
            "payment_fee": fee,
            "net_revenue": when(succeeded, col("actual_fare") - fee)
            .otherwise(0)
            .cast(MONEY_TYPE),
            "is_revenue_realised": is_true(is_completed() & succeeded),
        }
    )


def trip_revenue(enriched: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute gross revenue, fee, net revenue and payment status for every enriched trip."""
    return with_revenue(with_payments(enriched, payments)).select(*REVENUE_COLUMNS)


def build_revenue_with_passthrough(
    enriched: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute trip revenue and include PASSTHROUGH_COLUMNS, so that downstream models can reuse the join.

    The merge hint prevents a broadcast: there are about as many payments as trips, even if their files are small.
    """
    passthrough = (
        col(name).alias(stored_name)
        for name, stored_name in PASSTHROUGH_COLUMNS.items()
    )
    return with_revenue(with_payments(enriched.hint("merge"), payments)).select(
        *REVENUE_COLUMNS, *passthrough
    )


def extract_paid_trips(revenue: DataFrame) -> DataFrame:
    """Reconstruct trips with their measures and payments from the output of `build_revenue_with_passthrough`."""
    renames = {stored_name: name for name, stored_name in PASSTHROUGH_COLUMNS.items()}
    trips = revenue.withColumnsRenamed(
        {**renames, "trip_status": "status", "gross_revenue": "actual_fare"}
    )
    return trips.withColumn("trip_duration_minutes", duration_minutes())


def realised_amount(amount_column: str) -> Column:
    """Return the amount if the trip's revenue is realised, otherwise null."""
    return when(col("is_revenue_realised"), col(amount_column))
