"""Rider segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from fareloom.defaults import AS_OF
from fareloom.operators.unions import with_labels
from fareloom.plans.warehouse import Warehouse
from fareloom.session import materialize

logger = logging.getLogger(__name__)

RFM_FEATURES = ("frequency", "spend", "recency")

# K-means has converged when no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01

Point = Sequence[float]


@dataclass(frozen=True)
class _Clustering:
    """A k-means result: centroids ordered by mean spend, and the within-cluster sum of squares over all riders."""

    centres: list[Point]
    cost: float


def rider_segments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    segments: int = 5,
    variance_goal: float = 0.3,
    max_starts: int = 12,
) -> DataFrame:
    """Cluster all riders with a dated trip into non-empty segments, numbered from 1 by ascending spend.

    Trip count and spend are log-transformed so that outliers, such as booking desks, don't dominate the scale.

    K-means can converge to a poor local optimum, so it runs up to `max_starts` times, until the within-cluster share
    of variance is at most `variance_goal`. The best share achieved is stored in `audit/segment_quality`, and a warning
    is logged if it exceeds the goal.
    """
    if max_starts < 1:
        raise ValueError("max_starts must be at least 1.")
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    rider_metrics_df = warehouse.table("dim_riders").select(
        "rider_id", "total_trips", "total_spent", "days_since_last_trip"
    )
    riders, total_sum_squares = _standardise_features(
        materialize(rider_metrics_df.dropna(subset="days_since_last_trip"), "riders")
    )
    segment = lit(1)
    unexplained_variance = 0.0
    clusterings = []
    if total_sum_squares:
        points_df = materialize(riders.groupBy(*RFM_FEATURES).count(), "points")
        for seed in range(max_starts):
            clusterings.append(_fit_kmeans(points_df, segments, seed))
            if clusterings[-1].cost <= variance_goal * total_sum_squares:
                break
        best = min(clusterings, key=lambda clustering: clustering.cost)
        segment = _nearest_centroid(best.centres)["index"] + 1
        unexplained_variance = best.cost / total_sum_squares

    if unexplained_variance > variance_goal:
        logger.warning(
            "The segments leave %.3f of the variance, which misses the goal.",
            unexplained_variance,
        )
    quality_metrics = {
        "starts": len(clusterings),
        "variance_left": unexplained_variance,
        "variance_goal": float(variance_goal),
    }
    warehouse.stored_in("audit", "segment_quality", []).replace(
        with_labels(spark.range(0, 1, 1, 1), **quality_metrics).drop("id")
    )
    return riders.select(*rider_metrics_df.columns, segment.alias("segment"))


def _standardise_features(riders: DataFrame) -> tuple[DataFrame, int]:
    """Return the riders with RFM features as z-scores (0 for constant features), and the total sum of squares."""
    features_df = riders.withColumns(
        {
            "frequency": log1p("total_trips"),
            "spend": log1p(greatest("total_spent", lit(0))),
            "recency": col("days_since_last_trip").cast("double"),
        }
    )
    row_count, *feature_stats = features_df.agg(
        count("*"),
        *(
            struct(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in RFM_FEATURES
        ),
    ).collect()[0]
    scaled_features = {
        feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(RFM_FEATURES, feature_stats)
    }
    return features_df.withColumns(scaled_features), sum(
        row_count for _, stddev in feature_stats if stddev
    )


def _fit_kmeans(points_df: DataFrame, segments: int, seed: int) -> _Clustering:
    """Run k-means once. If MLlib leaves a cluster empty, reseed it with the point furthest from its own centroid."""
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        seed=seed,
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=100,
    )
    model = kmeans.fit(
        points_df.withColumn("features", array_to_vector(array(*RFM_FEATURES)))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    weight = col("count")
    squared_distance = col("nearest.distance")
    while True:
        clusters = (
            points_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(
                struct(
                    *(
                        (F.sum(weight * col(feature)) / F.sum(weight)).alias(feature)
                        for feature in RFM_FEATURES
                    )
                ).alias("mean"),
                F.sum(weight * squared_distance).alias("cost"),
                when(
                    count("*") > 1, F.max(struct(squared_distance, *RFM_FEATURES))
                ).alias("furthest"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: (cluster.mean.spend, cluster.mean))
        previous_centroids = [centroids[cluster["index"]] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters]
        outliers = [cluster.furthest for cluster in clusters if cluster.furthest]
        if len(clusters) < segments and outliers:
            centroids.append(max(outliers)[1:])
        elif (
            max(map(math.dist, previous_centroids, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            return _Clustering(
                previous_centroids, sum(cluster.cost for cluster in clusters)
            )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and that centroid's `index`."""
    candidates = [
        struct(
            sum(
                (col(feature) - coordinate) ** 2
                for feature, coordinate in zip(RFM_FEATURES, centroid)
            ).alias("distance"),
            lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))
