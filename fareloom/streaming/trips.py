"""Streaming jobs for demand, revenue and fraud alerts.

An update can move a trip to another hour or city, or reassign a payment to another trip. A streaming aggregation
can't retract an earlier version's contribution, so after each micro-batch the live tables are updated incrementally
from the inserts and deletes in the staging tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fareloom.functions.numbers import MONEY_TOTAL_TYPE
from fareloom.functions.times import floor_hour
from fareloom.models import fraud, staging
from fareloom.models.lifetime import trip_date
from fareloom.models.revenue import realised_amount, with_payments, with_revenue
from fareloom.models.trips import OUTCOMES, is_surge, with_measures
from fareloom.operators.unions import with_labels, union_by_name
from fareloom.plans.upkeep import refresh_groups, refresh_aggregates
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel
from fareloom.sources.tables import StoredTable
from fareloom.streaming.ingest import (
    AVAILABLE_NOW,
    Feed,
    TriggerConfig,
    ingest_feeds,
    staging_feed,
)

LIVE_KEYS = {
    "demand_by_surge": ("city_id", "hour_start", "surge_multiplier"),
    "hourly_city_demand": ("city_id", "hour_start"),
    "trip_takings": ("trip_id",),
    "daily_city_revenue": ("trip_date", "city_id"),
    "alert_thresholds": (),
    "fraud_alerts": ("trip_id",),
}


def stream_hourly_city_demand(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live request, outcome and surge counts per city and hour, using each trip's latest version."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    ingest_feeds(
        warehouse,
        [staging_feed(warehouse, staging.TRIPS)],
        pace,
        partial(_refresh_demand, warehouse),
    )
    return read_dashboard(warehouse, "hourly_city_demand")


def stream_daily_city_revenue(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the live daily revenue report. A payment may arrive before its trip or any time after it."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    ingest_feeds(
        warehouse,
        _trip_and_payment_feeds(warehouse),
        pace,
        partial(_refresh_revenue, warehouse),
    )
    return read_dashboard(warehouse, "daily_city_revenue")


def stream_fraud_alerts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live alerts for trips with two or more fraud signals, retracting any that a later update clears."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    _pin_alert_thresholds(warehouse)
    ingest_feeds(
        warehouse,
        _trip_and_payment_feeds(warehouse),
        pace,
        partial(_refresh_alerts, warehouse),
    )
    return read_dashboard(warehouse, "fraud_alerts")


def stream_trip_dashboards(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the demand, revenue and alert tables from one stream, and return each table's row count.

    Use this to run all three in one warehouse, so that trips and payments are ingested once, by a single writer.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    refresh_tasks = {
        "hourly_city_demand": partial(_refresh_demand, warehouse),
        "daily_city_revenue": partial(_refresh_revenue, warehouse),
        "fraud_alerts": partial(_refresh_alerts, warehouse),
    }
    _pin_alert_thresholds(warehouse)
    ingest_feeds(
        warehouse,
        _trip_and_payment_feeds(warehouse),
        pace,
        partial(in_parallel, spark, refresh_tasks.values()),
    )
    return union_by_name(
        with_labels(
            read_dashboard(warehouse, name).agg(count("*").alias("row_count")),
            live_table=name,
        )
        for name in refresh_tasks
    )


def read_dashboard(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest snapshot of hourly_city_demand, daily_city_revenue or fraud_alerts, even while a stream runs."""
    df = _live_table(warehouse, name).read()
    if "fares_known" not in df.columns:
        return df
    revenue_cols = ("total_net_revenue", "total_gross_revenue")
    revenue_exprs = {
        col_name: when(col("fares_known") > 0, col(col_name))
        for col_name in revenue_cols
    }
    return df.withColumns(revenue_exprs).drop("fares_known")


def _live_table(warehouse: Warehouse, name: str) -> StoredTable:
    dated_by = "requested_at" if LIVE_KEYS[name] == ("trip_id",) else None
    return warehouse.stored_in("live", name, LIVE_KEYS[name], dated_by=dated_by)


def _trip_and_payment_feeds(warehouse: Warehouse) -> list[Feed]:
    return [
        staging_feed(warehouse, staging.TRIPS),
        staging_feed(warehouse, staging.PAYMENTS),
    ]


def _refresh_demand(warehouse: Warehouse) -> None:
    """Refresh hourly demand. A max can't be retracted, so trips are counted per surge value and then rolled up."""
    outcome_flags = {
        f"{outcome}_trips": (col("status") == outcome).cast("bigint")
        for outcome in OUTCOMES
    }

    def aggregate_demand(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.dropna(subset=["city_id", "hour_start"])
            .groupBy("city_id", "hour_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("total_trips", *outcome_flags)),
                F.sum(when(is_surge(), col("total_trips")).otherwise(0)).alias(
                    "surge_trips"
                ),
                F.max("surge_multiplier").alias("max_surge"),
            )
        )

    demand_by_surge = _live_table(warehouse, "demand_by_surge")
    group_cols = [
        "city_id",
        floor_hour(col("requested_at")).alias("hour_start"),
        "surge_multiplier",
    ]
    refresh_aggregates(
        demand_by_surge,
        warehouse.stored("stg_trips"),
        group_cols,
        "total_trips",
        outcome_flags,
    )
    refresh_groups(
        _live_table(warehouse, "hourly_city_demand"),
        [demand_by_surge],
        aggregate_demand,
    )


def _refresh_revenue(warehouse: Warehouse) -> None:
    """Refresh daily revenue, storing per-trip revenue so that it can later be retracted from the daily totals.

    `fares_known` distinguishes a zero total from a null one.
    """

    def compute_trip_revenue(trips_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        return with_revenue(with_payments(trips_df, payments_df)).select(
            "trip_id",
            "requested_at",
            "city_id",
            "is_revenue_realised",
            "net_revenue",
            "gross_revenue",
        )

    measures = {
        "paid_trips": col("is_revenue_realised").cast("bigint"),
        "total_net_revenue": realised_amount("net_revenue").cast(MONEY_TOTAL_TYPE),
        "total_gross_revenue": realised_amount("gross_revenue").cast(MONEY_TOTAL_TYPE),
        "fares_known": realised_amount("gross_revenue").isNotNull().cast("bigint"),
    }
    trip_revenue = _live_table(warehouse, "trip_takings")
    refresh_groups(
        trip_revenue,
        [feed.table for feed in _trip_and_payment_feeds(warehouse)],
        compute_trip_revenue,
    )
    refresh_aggregates(
        _live_table(warehouse, "daily_city_revenue"),
        trip_revenue,
        [trip_date(), "city_id"],
        "total_trips",
        measures,
    )


def _pin_alert_thresholds(warehouse: Warehouse) -> None:
    """Compute the surge threshold from the trips available on the first run, and persist it across restarts.

    A changing threshold would raise and retract alerts for trips whose data hasn't changed.
    """
    thresholds = _live_table(warehouse, "alert_thresholds")
    if not thresholds.version():
        thresholds.replace(
            fraud.surge_thresholds(staging.TRIPS.stage(warehouse.table("trips_raw")))
        )


def _refresh_alerts(warehouse: Warehouse) -> None:
    def build_alerts(trips_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        surge_threshold = fraud.surge_limit(
            _live_table(warehouse, "alert_thresholds").read()
        )
        return (
            fraud.with_fraud_signals(
                with_measures(with_payments(trips_df, payments_df)), surge_threshold
            )
            .filter(col("risk_tier").isin(*fraud.RISKY_TIERS))
            .select(
                "trip_id", "rider_id", "driver_id", "requested_at", *fraud.RISK_COLUMNS
            )
        )

    refresh_groups(
        _live_table(warehouse, "fraud_alerts"),
        [feed.table for feed in _trip_and_payment_feeds(warehouse)],
        build_alerts,
    )
