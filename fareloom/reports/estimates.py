"""Approximate reports that use mergeable sketches to avoid skew from large cities, with a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    sequence,
)

from fareloom.functions.times import floor_month
from fareloom.models.lifetime import IDLE_DAYS
from fareloom.models.trips import is_completed
from fareloom.plans.warehouse import Warehouse

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, so a 5% error would be a six-sigma event.
SKETCH_PRECISION_BITS = 14


def approx_city_surge_and_fare_percentiles(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate surge and fare percentiles of completed trips per city and month, for city-level fraud thresholds."""
    trips = Warehouse(spark, raw_dir, warehouse_dir).table("stg_trips")
    surge_percentiles = percentile_approx(
        "surge_multiplier", [0.95, 0.99], PERCENTILE_ACCURACY
    )
    fare_percentiles = percentile_approx(
        "actual_fare", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return (
        trips.filter(is_completed())
        .dropna(subset=["city_id", "requested_at", "surge_multiplier", "actual_fare"])
        .groupBy("city_id", floor_month(col("requested_at")).alias("trip_month"))
        .agg(
            count("*").alias("trips_analysed"),
            *(
                surge_percentiles[index].alias(name)
                for index, name in enumerate(["p95_surge", "p99_surge"])
            ),
            *(
                fare_percentiles[index].alias(name)
                for index, name in enumerate(["p50_fare", "p95_fare", "p99_fare"])
            ),
        )
    )


def approx_daily_active_riders(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate, per city and day, the distinct riders who requested a trip that day or in the preceding 30 days.

    One HyperLogLog sketch is built per city and day. The sketches, rather than the trips, are then exploded into
    31 rolling windows.
    """
    trips = Warehouse(spark, raw_dir, warehouse_dir).table("stg_trips")
    trip_requests = trips.select(
        "city_id", "rider_id", col("requested_at").cast("date").alias("day")
    ).dropna()
    max_date = trip_requests.agg(F.max("day")).scalar()
    return (
        trip_requests.groupBy("city_id", "day")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg("rider_id", SKETCH_PRECISION_BITS).alias("riders"),
        )
        .withColumn(
            "activity_date",
            explode(sequence("day", least(date_add("day", IDLE_DAYS), max_date))),
        )
        .groupBy("city_id", "activity_date")
        .agg(
            F.sum("trips").alias("trips_in_period"),
            hll_sketch_estimate(hll_union_agg("riders")).alias("active_riders"),
        )
    )
