"""Score trips against five fraud rules and assign a risk tier so that investigators can prioritise the riskiest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
)

from fareloom.functions.numbers import to_hundredths, is_true
from fareloom.models.revenue import with_payments
from fareloom.models.trips import is_completed

# Surge multipliers above this are always flagged, regardless of the overall distribution.
SURGE_CEILING = 10.0
MIN_PLAUSIBLE_MINUTES = 2
MAX_PLAUSIBLE_MINUTES = 480

# Risk tiers for trips with 0, 1, 2, and 3 or more signals.
RISK_TIERS = ("clean", "low", "medium", "high")
RISKY_TIERS = ("medium", "high")

SIGNALS = (
    "is_extreme_surge",
    "is_completed_with_failed_payment",
    "has_duplicate_payment",
    "is_suspicious_duration",
    "is_zero_fare_completed",
)
RISK_COLUMNS = (*SIGNALS, "fraud_signal_score", "risk_tier")
FLAGGED_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "city_id",
    "city_name",
    "status",
    "actual_fare",
    "surge_multiplier",
    "trip_duration_minutes",
    "requested_at",
    "payment_status",
    *RISK_COLUMNS,
)


def surge_thresholds(trips: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return one row of statistics for the non-null surge multipliers. Each input row counts as `weight` trips.

    Percentiles are exact, so the flags don't depend on partitioning. This is cheap because they are computed from a
    histogram, and a four-digit multiplier has fewer than 20,000 distinct values.
    """
    surge = col("surge_multiplier")
    count = col("trips")
    counts = (
        trips.groupBy(surge)
        .agg(F.sum(lit(weight)).alias("trips"))
        .filter(surge.isNotNull() & (count > 0))
    )
    summary = counts.agg(
        sort_array(collect_list(struct(surge, count))).alias("histogram"),
        (F.sum(to_hundredths(surge) * count) / F.sum(100 * count)).alias("avg_surge"),
        F.max(surge).alias("max_surge"),
        coalesce(F.sum(count), lit(0)).alias("total_trips_analysed"),
    )
    return summary.select(_percentile(95), _percentile(99), "*").drop("histogram")


def surge_limit(thresholds: DataFrame) -> Column:
    """Return the surge threshold (p99) above which a trip is flagged, as a scalar subquery."""
    return thresholds.select("p99_surge").scalar()


def with_fraud_signals(paid_trips: DataFrame, surge_threshold: Column) -> DataFrame:
    """Add fraud signals, score and risk tier to trips with measures and payments. Null rule results count as false."""
    completed = is_completed()
    is_plausible_duration = col("trip_duration_minutes").between(
        MIN_PLAUSIBLE_MINUTES, MAX_PLAUSIBLE_MINUTES
    )
    rules = {
        "is_extreme_surge": col("surge_multiplier")
        > least(surge_threshold, lit(SURGE_CEILING)),
        "is_completed_with_failed_payment": completed
        & (col("payment_status") == "failed"),
        "has_duplicate_payment": col("payment_count") > 1,
        "is_suspicious_duration": completed & ~is_plausible_duration,
        "is_zero_fare_completed": completed & ~is_true(col("actual_fare") != 0),
    }
    tier = get(
        lit(list(RISK_TIERS)),
        least(col("fraud_signal_score").cast("int"), lit(len(RISK_TIERS) - 1)),
    )
    return (
        paid_trips.withColumns(
            {signal: is_true(rule) for signal, rule in rules.items()}
        )
        .withColumn(
            "fraud_signal_score", sum(col(signal).cast("bigint") for signal in SIGNALS)
        )
        .withColumn("risk_tier", tier)
    )


def flagged_trips(
    enriched: DataFrame, payments: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return every enriched trip with its fraud signals, score and risk tier."""
    return flags_of(with_payments(enriched, payments), thresholds)


def flags_of(paid_trips: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute fraud signals, score and risk tier for enriched trips already joined to their payments."""
    return with_fraud_signals(paid_trips, surge_limit(thresholds)).select(
        *FLAGGED_COLUMNS
    )


def _percentile(percent: int) -> Column:
    """Compute the nearest-rank surge percentile from the histogram's cumulative trip counts."""
    return expr(f"""
        aggregate(
            histogram,
            struct(0L as passed, double(null) as surge),
            (so_far, bar) -> if(
                100 * so_far.passed < {percent} * total_trips_analysed,
                struct(so_far.passed + bar.trips as passed, bar.surge_multiplier as surge),
                so_far
            )
        ).surge as p{percent}_surge
        """)
