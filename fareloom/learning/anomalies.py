"""Unsupervised anomaly detection for trips. It uses no rules or labels, so it can surface unknown fraud patterns.

Features are first standardised per city as robust z-scores, using a median and scale that fraud barely affects. This
removes price level and currency differences. The z-scores are then compared with the driver's and rider's other trips.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from fareloom.functions.numbers import clip, round_double
from fareloom.functions.times import seconds_between
from fareloom.learning.pairing import with_pair_features
from fareloom.models.revenue import with_payments
from fareloom.models.trips import is_completed
from fareloom.operators.joins import lookup_join
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel, materialize

# Minimum scale for each feature, needed because some features are nearly constant within a city.
MIN_SCALE = {
    "fare_to_quote": 0.1,
    "fare_per_minute": 0.2,
    "duration": 0.3,
    "surge": 0.4,
    "payment_attempts": 0.25,
    "pair_share": 0.1,
}

# Smooth each driver's or rider's history with this many typical trips, so short histories carry little weight.
PRIOR_TRIPS = 10

# Clip z-scores to this magnitude when aggregating a history, so a single outlier cannot dominate it.
MAX_HISTORY_DEVIATION = 8

# A trip's own z-score is roughly linear up to this magnitude and logarithmic beyond it.
LINEAR_DEVIATION = 8
SCORE_DECIMALS = 3


def fraud_anomaly_scores(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all trips by anomaly score (1 is the most anomalous) and report each trip's most extreme feature.

    `city_score`, `driver_score` and `rider_score` are a trip's standardised distances from the respective baselines.
    `anomaly_score` weights the city score as much as the other two combined, because a driver who always overcharges
    looks normal against their own history. Tied scores share a rank.
    """
    measures_df = _compute_measures(
        with_payments(
            *Warehouse(spark, raw_dir, warehouse_dir).tables(
                "stg_trips", "stg_payments"
            )
        )
    )
    trips = materialize(
        _standardise_by_city(with_pair_features(materialize(measures_df, "measures"))),
        "deviations",
    )

    score_col_by_key = {"driver_id": "driver_score", "rider_id": "rider_score"}
    history_dfs = in_parallel(
        spark,
        (
            partial(materialize, _aggregate_history(trips, key_col), "records")
            for key_col in score_col_by_key
        ),
    )
    trips = trips.withColumn("city_score", _euclidean_norm(map(col, MIN_SCALE)))
    history_distance = _euclidean_norm(map(_deviation_from_history, MIN_SCALE))
    for (key_col, score_col), history_df in zip(score_col_by_key.items(), history_dfs):
        trips = lookup_join(trips, history_df, [key_col], spread_by="trip_id").select(
            *trips.columns, history_distance.alias(score_col)
        )

    score = (2 * col("city_score") + col("driver_score") + col("rider_score")) / 4
    top_feature = greatest(
        *(
            struct(F.abs(name).alias("off"), lit(name).alias("name"))
            for name in MIN_SCALE
        )
    )
    scored_df = trips.select(
        "trip_id",
        "city_id",
        "driver_id",
        "rider_id",
        "city_score",
        "driver_score",
        "rider_score",
        round_double(score, SCORE_DECIMALS).alias("anomaly_score"),
        when(top_feature["off"] > 0, top_feature["name"]).alias("most_unusual"),
    )
    return _rank_by_score(materialize(scored_df, "scores"))


def _compute_measures(paid_trips: DataFrame) -> DataFrame:
    """Compute log-scaled trip features. A feature is null when it is unavailable for a trip."""
    log_fare = when(
        is_completed(), log1p(clip(col("actual_fare").cast("double"), 0, float("inf")))
    )
    minutes = seconds_between(col("pickup_at"), col("dropoff_at")) / 60
    log_duration = when(is_completed(), log1p(clip(minutes, 0, float("inf"))))
    return paid_trips.select(
        "trip_id",
        "city_id",
        "driver_id",
        "rider_id",
        (log_fare - log1p("estimated_fare")).alias("fare_to_quote"),
        (log_fare - log_duration).alias("fare_per_minute"),
        log_duration.alias("duration"),
        log(clip(col("surge_multiplier"), 0.01, float("inf"))).alias("surge"),
        log("payment_count").alias("payment_attempts"),
    )


def _standardise_by_city(trips: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score around its city's median. Trips with a null city form one group."""
    # In a normal distribution, the 16th and 84th percentiles are one standard deviation from the median.
    city_stats_df = trips.groupBy("city_id").agg(
        *(
            percentile_approx(name, [0.16, 0.5, 0.84], 1000).alias(f"{name}_norm")
            for name in MIN_SCALE
        )
    )

    def standardise(name: str) -> Column:
        p16, median, p84 = (col(f"{name}_norm")[index] for index in range(3))
        scale = greatest((p84 - p16) / 2, lit(MIN_SCALE[name]))
        return (
            LINEAR_DEVIATION * asinh((col(name) - median) / scale / LINEAR_DEVIATION)
        ).alias(name)

    joined_df = lookup_join(
        trips,
        materialize(city_stats_df, "city-norms"),
        ["city_id"],
        spread_by="trip_id",
        null_matches=True,
    )
    return joined_df.select(
        "trip_id", "city_id", "driver_id", "rider_id", *map(standardise, MIN_SCALE)
    )


def _aggregate_history(trips: DataFrame, key_col: str) -> DataFrame:
    """Compute each feature's count and clipped sum per driver or rider, for use in leave-one-out means."""
    return trips.groupBy(key_col).agg(
        *(count(name).alias(f"{name}_count") for name in MIN_SCALE),
        *(F.sum(_clip_for_history(name)).alias(f"{name}_sum") for name in MIN_SCALE),
    )


def _deviation_from_history(name: str) -> Column:
    """Return a feature's deviation from the person's leave-one-out mean, or from the city median if the id is null."""
    leave_one_out_mean = (col(f"{name}_sum") - _clip_for_history(name)) / (
        col(f"{name}_count") - 1 + PRIOR_TRIPS
    )
    return col(name) - coalesce(leave_one_out_mean, lit(0))


def _clip_for_history(name: str) -> Column:
    return clip(col(name), -MAX_HISTORY_DEVIATION, MAX_HISTORY_DEVIATION)


def _euclidean_norm(deviations: Iterable[Column]) -> Column:
    return round_double(
        sqrt(sum(coalesce(deviation**2, lit(0)) for deviation in deviations)),
        SCORE_DECIMALS,
    )


def _rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Rank trips using a score histogram. Scores are rounded and below 100, so it has fewer than 100,000 rows."""
    higher_scores_window = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        scored_df.groupBy("anomaly_score")
        .count()
        .select(
            "anomaly_score",
            (coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1).alias(
                "anomaly_rank"
            ),
        )
    )
    return lookup_join(
        scored_df,
        materialize(ranks_df, "ranks"),
        ["anomaly_score"],
        spread_by="trip_id",
    )
