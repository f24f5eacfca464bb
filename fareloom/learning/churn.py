"""Predict which active drivers are about to churn, early enough for retention outreach.

History is split into 30-day periods, counting back from the prediction date. A driver with trips in one period and
none in the next is labelled as churned. Earlier periods provide training examples, and the latest period is scored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    struct,
    when,
)

from fareloom.defaults import CHURN_PREDICTION_DATE
from fareloom.functions.numbers import clip
from fareloom.functions.times import days_between, instant
from fareloom.learning.classifier import fit, quality, report_quality
from fareloom.models import staging
from fareloom.models.lifetime import IDLE_DAYS
from fareloom.plans.warehouse import Warehouse
from fareloom.session import materialize

DEFAULT_RATING = 4.7


def driver_churn_prediction(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    predicted_on: date = CHURN_PREDICTION_DATE,
    least_days_covered: int = 24,
) -> DataFrame:
    """Predict the churn probability of each known driver with a trip in the 30 days before `predicted_on`.

    `is_churned` is the observed outcome: no further trips in the available data. It is only used to evaluate the model
    against a baseline that ranks by idle days. The metrics are stored in `audit/churn_model_quality`.

    If the data starts mid-period, every driver would appear idle at the start of that period. Training data therefore
    starts at the oldest period whose trips go back at least `least_days_covered` days. Pass 0 to disable this filter.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    periods_df = materialize(
        _aggregate_driver_periods(warehouse, predicted_on), "driver-periods"
    )

    oldest_covered_period = (
        periods_df.filter(col("first_trip_age") >= least_days_covered)
        .agg(F.max("period"))
        .scalar()
    )
    train_df = periods_df.filter(
        (col("period") > 0) & (col("period") <= greatest(oldest_covered_period, lit(1)))
    )
    features = _build_features()
    model = fit(train_df, features, "idle_next_period")

    scored_df = (
        periods_df.filter(col("period") == 0)
        .join(warehouse.table("stg_drivers"), "driver_id", "left_semi")
        .withColumn("churn_probability", model.probability(features))
        .select("driver_id", "days_since_last_trip", "is_churned", "churn_probability")
    )
    report_quality(
        warehouse.stored_in("audit", "churn_model_quality", ["scored_by"]),
        model,
        quality(scored_df, "is_churned", "churn_probability", "days_since_last_trip"),
    )
    return scored_df


def _aggregate_driver_periods(warehouse: Warehouse, predicted_on: date) -> DataFrame:
    """Return one row per driver and period with trips. Period 0 ends at `predicted_on`; later periods are negative."""
    # Filter status events to before the prediction date prior to staging, to prevent leakage from later corrections.
    status_events_df = warehouse.table("driver_status_events_raw").filter(
        col("event_timestamp") < instant(predicted_on)
    )
    online_status_df = staging.STATUS_EVENTS.stage(status_events_df).select(
        "driver_id",
        col("event_timestamp").alias("time"),
        (col("status") == "online").alias("is_online"),
    )
    profiles_df = staging.DRIVERS.clean(
        warehouse.table("drivers_raw")
    ).withColumnRenamed("updated_at", "time")
    trips = warehouse.table("stg_trips").selectExpr(
        "driver_id", "requested_at as time", "true as is_trip"
    )

    days_back = days_between(col("time"), instant(predicted_on - timedelta(days=1)))
    period = floor(days_back / IDLE_DAYS).alias("period")
    age_days = pmod(days_back, lit(IDLE_DAYS)) + 1
    is_trip = col("is_trip")
    is_online = col("is_online")
    activity_df = (
        trips.unionByName(online_status_df, allowMissingColumns=True)
        .groupBy("driver_id", period)
        .agg(
            count_if(is_trip).alias("trips"),
            count_if(is_online).alias("logins"),
            count_if(is_online & (age_days <= 14)).alias("recent_logins"),
            F.min(when(is_trip, age_days)).alias("days_since_last_trip"),
            F.min(when(is_trip | is_online, age_days)).alias("days_since_seen"),
            F.max(when(is_trip, age_days)).alias("first_trip_age"),
        )
    )
    latest_profile = F.max(struct("time", "driver_status", "rating"))
    profile_changes_df = profiles_df.groupBy("driver_id", period).agg(
        latest_profile.alias("profile")
    )

    driver_window = Window.partitionBy("driver_id").orderBy(desc("period"))

    def has_no_trips_within(periods_ahead: int) -> Column:
        return (
            coalesce(
                F.sum("trips").over(driver_window.rangeBetween(1, periods_ahead)),
                lit(0),
            )
            == 0
        )

    return (
        activity_df.join(profile_changes_df, ["driver_id", "period"], "full")
        .dropna(subset=["driver_id", "period"])
        .withColumns(
            {
                "profile": F.max("profile").over(driver_window),
                "idle_next_period": has_no_trips_within(1),
                "is_churned": has_no_trips_within(Window.unboundedFollowing),
            }
        )
        .filter((col("trips") > 0) & (col("period") >= 0))
    )


def _build_features() -> dict[str, Column]:
    count_cols = (
        "trips",
        "logins",
        "recent_logins",
        "days_since_last_trip",
        "days_since_seen",
    )
    return {
        **{name: log1p(name) for name in count_cols},
        "is_inactive": col("profile.driver_status") == "inactive",
        "has_no_profile": col("profile").isNull(),
        "rating": clip(col("profile.rating"), 4, 5) - DEFAULT_RATING,
    }
