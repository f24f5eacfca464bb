"""Supervised fraud model trained on labels from investigator reviews.

The five rules weight all signals equally and miss the two most common fraud patterns: fares far above the quote, and
repeated rider-driver pairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log, log1p, try_divide, when

from fareloom.defaults import FRAUD_TRAINING_CUTOFF
from fareloom.functions.numbers import clip
from fareloom.functions.times import instant
from fareloom.learning.classifier import fit, quality, report_quality
from fareloom.learning.pairing import with_pair_features
from fareloom.models.fraud import SIGNALS
from fareloom.models.trips import is_completed
from fareloom.plans.warehouse import Warehouse
from fareloom.session import materialize
from fareloom.sources.raw import read_fraud_reviews

# Traffic and detours explain a final fare of up to about this multiple of the quote.
DEFAULT_FARE_TO_QUOTE = 1.2


def fraud_model_scores(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    training_ends: datetime = FRAUD_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a fraud probability for every trip, training on reviews completed before `training_ends`.

    Later reviews are held out to compare the model with the rule score. Metrics go to `audit/fraud_model_quality`.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    facts_df = warehouse.table("fct_trips").select(
        "trip_id",
        "rider_id",
        "driver_id",
        "surge_multiplier",
        *SIGNALS,
        "fraud_signal_score",
        is_completed("trip_status").alias("is_completed"),
        try_divide(col("actual_fare").cast("double"), "estimated_fare").alias(
            "fare_to_quote"
        ),
    )
    split = (
        when(col("reviewed_at").isNull(), "unlabelled")
        .when(col("reviewed_at") < instant(training_ends), "train")
        .otherwise("test")
    )
    joined_df = facts_df.join(
        read_fraud_reviews(spark, warehouse.raw_dir), "trip_id", "left"
    ).withColumn("split", split)
    trips = with_pair_features(
        materialize(joined_df.drop("reviewed_at"), "split-trips")
    )

    features = _build_features()
    model = fit(trips.filter(col("split") == "train"), features, "is_fraud")
    scored_df = trips.withColumn("fraud_probability", model.probability(features))
    report_quality(
        warehouse.stored_in("audit", "fraud_model_quality", ["scored_by"]),
        model,
        quality(
            scored_df.filter(col("split") == "test"),
            "is_fraud",
            "fraud_probability",
            "fraud_signal_score",
        ),
    )
    return scored_df.select(
        "trip_id", "split", "fraud_signal_score", "fraud_probability"
    )


def _build_features() -> dict[str, Column]:
    """Build the feature expressions, clipping values so a single fare or surge outlier cannot distort the fit."""
    return {
        **{name: col(name) for name in (*SIGNALS, "is_completed", "pair_share")},
        "overcharge": 3 * clip(col("fare_to_quote") - DEFAULT_FARE_TO_QUOTE, 0, 0.5),
        "surge": log(clip(col("surge_multiplier"), 1, 10)),
        "pair_repeats": log1p(clip(col("pair_repeats"), 0, 20)),
    }
