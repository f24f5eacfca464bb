"""Rider-driver pair frequency features. Dispatch rarely repeats a pair, so repeats can indicate collusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fareloom.operators.joins import lookup_join
from fareloom.session import materialize

# Smoothing term added to a rider's trip count, so just two trips with one driver don't produce a high pair share.
PRIOR_TRIPS = 3


def with_pair_features(trips: DataFrame) -> DataFrame:
    """Add `pair_repeats` (count of the pair's other trips) and `pair_share` (their smoothed share of rider trips).

    Both are 0 for pairs with a single trip or a null id, so only the few repeated pairs are joined back.
    """
    valid_trips_df = trips.dropna(subset=["rider_id", "driver_id"])
    pair_counts_df = valid_trips_df.groupBy("rider_id", "driver_id").agg(
        (count("*") - 1).alias("pair_repeats")
    )
    rider_counts_df = valid_trips_df.groupBy("rider_id").agg(
        count("*").alias("rider_trips")
    )
    repeated_pairs_df = lookup_join(
        pair_counts_df.filter(col("pair_repeats") > 0),
        rider_counts_df,
        ["rider_id"],
        spread_by="driver_id",
    ).select(
        *pair_counts_df.columns,
        (col("pair_repeats") / (col("rider_trips") + PRIOR_TRIPS)).alias("pair_share"),
    )
    joined_df = lookup_join(
        trips,
        materialize(repeated_pairs_df, "pairs"),
        ["rider_id", "driver_id"],
        spread_by="trip_id",
    )
    return joined_df.fillna(0, subset=["pair_repeats", "pair_share"])
