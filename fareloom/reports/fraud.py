"""Fraud reports: signals by risk tier and driver, overlapping trips and rider-driver fraud rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from fareloom.functions.numbers import percentage
from fareloom.models.fraud import RISKY_TIERS
from fareloom.models.trips import is_completed
from fareloom.operators.components import with_component
from fareloom.operators.joins import lookup_join
from fareloom.operators.timelines import with_running_aggregate
from fareloom.operators.unions import union_by_name
from fareloom.plans.warehouse import Warehouse
from fareloom.session import materialize

SIGNAL_COUNTS = {
    "is_extreme_surge": "extreme_surge_count",
    "is_completed_with_failed_payment": "failed_payment_count",
    "has_duplicate_payment": "duplicate_payment_count",
    "is_suspicious_duration": "suspicious_duration_count",
    "is_zero_fare_completed": "zero_fare_count",
}

_RIDE_TIME_COLUMNS = ("pickup_at", "dropoff_at")


def fraud_monitoring(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count trips and each fraud signal per risk tier, ordered by descending trip count."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    count_exprs = [
        count_if(signal).alias(name) for signal, name in SIGNAL_COUNTS.items()
    ]
    tier_counts = facts.groupBy("risk_tier").agg(
        count("*").alias("trip_count"), *count_exprs
    )
    return tier_counts.orderBy(desc("trip_count"), "risk_tier")


def driver_fraud_insights(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return fraud metrics for each driver with flagged trips, including the most frequent rider on those trips."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    is_flagged = col("fraud_signal_score") >= 1
    per_rider = (
        facts.dropna(subset="driver_id")
        .groupBy("driver_id", when(is_flagged, col("rider_id")).alias("rider_id"))
        .agg(
            count("*").alias("trips"),
            count_if(is_flagged).alias("flagged"),
            count_if(col("risk_tier").isin(*RISKY_TIERS)).alias("risky"),
            F.max("fraud_signal_score").alias("score"),
        )
    )
    top_rider = F.min(
        when(
            col("rider_id").isNotNull(),
            struct((-col("flagged")).alias("negated"), "rider_id"),
        )
    )
    return (
        per_rider.groupBy("driver_id")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum("flagged").alias("flagged_trips"),
            F.sum("risky").alias("risky_trips"),
            F.max("score").alias("max_score"),
            percentage(F.sum("flagged"), F.sum("trips")).alias("flagged_pct"),
            top_rider["rider_id"].alias("top_rider_id"),
            (-top_rider["negated"]).alias("top_rider_trips"),
        )
        .filter(col("flagged_trips") > 0)
    )


def overlapping_trips(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each completed ride, count overlapping rides with the same driver and, separately, the same rider.

    Overlaps indicate shared accounts or fake trips. Adjacent intervals don't overlap, and rides with no overlaps are
    excluded. A sweep line avoids a self-join: the overlap count is the number of other rides started before this one
    ends, minus the number ended by its start. Both are running counts per account.
    """
    trips = Warehouse(spark, raw_dir, warehouse_dir).table("stg_trips")
    rides = trips.filter(is_completed() & (col("dropoff_at") > col("pickup_at")))
    rides = materialize(
        rides.select("trip_id", "driver_id", "rider_id", *_RIDE_TIME_COLUMNS), "rides"
    )
    is_pickup = col("is_pickup")
    increments = {
        "begun": is_pickup.cast("bigint"),
        "ended": (~is_pickup).cast("bigint"),
    }
    overlap_count = F.sum(when(is_pickup, -col("ended")).otherwise(col("begun") - 1))

    def count_overlaps(party: str) -> DataFrame:
        df = rides.selectExpr(
            "trip_id",
            f"'{party}' as party_type",
            f"{party}_id as party_id",
            *_RIDE_TIME_COLUMNS,
        )
        df = df.dropna(subset="party_id")
        events = df.withColumn("is_pickup", explode(lit([False, True])))
        events = events.withColumn("time", expr("if(is_pickup, pickup_at, dropoff_at)"))
        counts = with_running_aggregate(
            events, "party_id", ["time", "is_pickup", "trip_id"], F.sum, increments
        )
        return (
            counts.groupBy(*df.columns)
            .agg(overlap_count.alias("overlapping_rides"))
            .filter("overlapping_rides > 0")
        )

    return union_by_name(map(count_overlaps, ("driver", "rider")))


def fraud_rings(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    min_flagged_trips: int = 2,
) -> DataFrame:
    """Find rings of riders and drivers connected by repeated flagged trips, which per-trip rules cannot detect.

    A rider and a driver are linked if they share at least `min_flagged_trips` trips with a fraud signal.
    """
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    links = (
        facts.filter(col("fraud_signal_score") >= 1)
        .dropna(subset=["rider_id", "driver_id"])
        .groupBy("rider_id", "driver_id")
        .agg(count("*").alias("trips"))
        .filter(col("trips") >= min_flagged_trips)
    )
    return ring_members(links)


def ring_members(links: DataFrame) -> DataFrame:
    """Return one row per rider and per driver in `links`, with their ring (connected component).

    The ring ID is the component's minimum driver ID. Each rider is contracted into their lowest-ID driver (`anchor`),
    which produces a smaller, driver-only graph without generating all pairs of a rider's drivers.
    """
    links = materialize(links, "links")
    anchors = links.groupBy("rider_id").agg(F.min("driver_id").alias("anchor"))
    links_with_anchor = lookup_join(links, anchors, ["rider_id"], spread_by="driver_id")
    edges = links_with_anchor.select(
        col("anchor").alias("a"), col("driver_id").alias("b")
    )

    riders = anchors.select(
        lit("rider").alias("member_type"), col("rider_id").alias("member_id"), "anchor"
    )
    drivers = links.groupBy(
        lit("driver").alias("member_type"),
        col("driver_id").alias("member_id"),
        col("driver_id").alias("anchor"),
    ).agg(F.sum("trips").alias("trips"))
    members = with_component(
        drivers.unionByName(riders, allowMissingColumns=True),
        "anchor",
        edges,
        "member_id",
    )

    rings = members.groupBy("component").agg(
        F.min("anchor").alias("ring_id"),
        count_if(col("member_type") == "rider").alias("ring_riders"),
        count_if(col("member_type") == "driver").alias("ring_drivers"),
        F.sum("trips").alias("ring_flagged_trips"),
    )
    return lookup_join(members, rings, ["component"], spread_by="member_id").drop(
        "anchor", "trips", "component"
    )
