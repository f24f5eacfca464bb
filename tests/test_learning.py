"""Tests for the ML scoring jobs: holdout accuracy, temporal data leakage and edge-case inputs."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from fareloom.learning import churn
from fareloom.learning.anomalies import fraud_anomaly_scores
from fareloom.learning.churn import driver_churn_prediction
from fareloom.learning.classifier import fit
from fareloom.learning.fraud_model import fraud_model_scores
from fareloom.learning.segments import rider_segments
from fareloom.sources.tables import StoredTable
from tests.support import (
    RAW_SCHEMAS,
    assert_same,
    expected_result,
    connect_duckdb,
    make_df,
    write_raw_files,
    rows_of,
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def write_filtered_copy(raw_dir, output_dir, **filters) -> str:
    conn = connect_duckdb(raw_dir)
    for name in RAW_SCHEMAS:
        conn.table(name).filter(filters.get(name, "true")).write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_fraud_model_outperforms_rules_on_holdout_labels(
    spark, samples, tmp_path, warehouse_dir
):
    raw_dir = samples / "sf0.01"
    scores_df = fraud_model_scores(spark, raw_dir, warehouse_dir)
    holdout = (
        to_pandas(scores_df)
        .merge(pd.read_parquet(raw_dir / "fraud_reviews.parquet"))
        .query("split == 'test'")
    )
    auc_by_scorer = {
        name: area_under_curve(holdout[name], holdout.is_fraud)
        for name in scores_df.columns[2:]
    }
    assert holdout.reviewed_at.min() >= datetime(2025, 5, 15)
    assert (
        auc_by_scorer["fraud_probability"] >= auc_by_scorer["fraud_signal_score"] + 0.05
    )

    audit_df = StoredTable(spark, f"{warehouse_dir}/audit/fraud_model_quality").read()
    assert dict(rows_of(audit_df.select("scored_by", "auc"))) == pytest.approx(
        auc_by_scorer
    )

    pre_cutoff_dir = write_filtered_copy(
        raw_dir, tmp_path, fraud_reviews="reviewed_at < '2025-05-15'"
    )
    assert_same(
        fraud_model_scores(spark, pre_cutoff_dir).drop("split"), scores_df.drop("split")
    )


def test_single_class_labels_yield_constant_probability(spark, messy_dir, tmp_path):
    scores_df = fraud_model_scores(
        spark, write_filtered_copy(messy_dir, tmp_path, fraud_reviews="not is_fraud")
    )
    ((probability,),) = rows_of(scores_df.select("fraud_probability").distinct())
    assert 0 < probability < 0.5


def test_churn_model_outperforms_recency_baseline_without_leakage(
    spark, samples, tmp_path
):
    raw_dir = samples / "sf0.1"
    predictions_df = driver_churn_prediction(spark, raw_dir)
    drivers = to_pandas(predictions_df)
    churned = drivers.is_churned
    probability = drivers.churn_probability
    assert area_under_curve(probability, churned) > area_under_curve(
        drivers.days_since_last_trip, churned
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)

    pre_cutoff_dir = write_filtered_copy(
        raw_dir,
        tmp_path,
        trips_raw="trip_id not in (from trips_raw select trip_id where requested_at >= '2025-06-01' and trip_id > 0)",
        driver_status_events_raw="event_timestamp < '2025-06-01'",
        drivers_raw="updated_at < '2025-06-01'",
    )
    assert_same(
        driver_churn_prediction(spark, pre_cutoff_dir).drop("is_churned"),
        predictions_df.drop("is_churned"),
    )


def test_churn_predictions_cover_exactly_known_drivers_with_recent_trips(
    spark, messy_dir
):
    churn_labels = dict(
        rows_of(
            expected_result(messy_dir, "dim_drivers").select(
                ["driver_id", "is_churned"]
            )
        )
    )
    trips = (
        expected_result(messy_dir, "stg_trips")
        .select(["driver_id", "requested_at"])
        .drop_null()
    )
    idle_days = {
        driver_id: 32 - requested_at.day
        for driver_id, requested_at in sorted(rows_of(trips))
        if driver_id in churn_labels
        and datetime(2025, 5, 2) <= requested_at < datetime(2025, 6, 1)
    }
    actual = sorted(rows_of(driver_churn_prediction(spark, messy_dir)))
    assert [row[:3] for row in actual] == [
        (driver_id, days, churn_labels[driver_id])
        for driver_id, days in idle_days.items()
    ]
    assert all(0 <= row[3] <= 1 for row in actual)


@pytest.mark.parametrize(
    "least_days_covered, learned_from", [(24, [1, 2]), (0, [1, 2, 3])]
)
def test_training_excludes_periods_below_minimum_coverage(
    spark, tmp_path, monkeypatch, least_days_covered, learned_from
):
    # The data covers only the last five days of the third lookback period.
    request_times = [
        datetime(2025, 6, 1) - timedelta(days=days) for days in (1, 58, 88, 95)
    ]
    trips = [
        {"trip_id": i, "driver_id": 1, "requested_at": requested_at}
        for i, requested_at in enumerate(request_times)
    ]
    training_periods = []

    def fit_spy(training_df, *args):
        training_periods.extend(
            period for (period,) in rows_of(training_df.select("period"))
        )
        return fit(training_df, *args)

    monkeypatch.setattr(churn, "fit", fit_spy)
    driver_churn_prediction(
        spark,
        write_raw_files(tmp_path, trips_raw=trips),
        least_days_covered=least_days_covered,
    )
    assert sorted(training_periods) == learned_from


def test_segments_are_compact_clusters_ordered_by_spend(spark, samples):
    riders = to_pandas(rider_segments(spark, samples / "sf0.01"))
    spend = riders.total_spent.astype(float).fillna(0).clip(lower=0)
    features = np.column_stack(
        [np.log1p(riders.total_trips), np.log1p(spend), riders.days_since_last_trip]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[riders.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        squared_distances[np.arange(len(features)), riders.segment - 1].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == riders.segment - 1).mean() >= 0.95


@pytest.mark.parametrize(
    "fares, segments", [([5, 5], [1, 1]), ([50, 5, 5, -1, 0], [3, 2, 2, 1, 1])]
)
def test_few_distinct_feature_vectors_get_one_segment_each(
    spark, tmp_path, fares, segments
):
    common_fields = {"status": "completed", "requested_at": datetime(2025, 6, 1)}
    trips = [
        {"trip_id": i, "rider_id": i, "actual_fare": Decimal(fare), **common_fields}
        for i, fare in enumerate(fares)
    ]
    raw_dir = write_raw_files(
        tmp_path, trips_raw=trips, riders_raw=[{"rider_id": i} for i in range(9)]
    )
    assert sorted(
        rows_of(rider_segments(spark, raw_dir).select("rider_id", "segment"))
    ) == list(enumerate(segments))


def test_anomaly_scores_detect_confirmed_fraud_without_labels(spark, samples):
    scores = to_pandas(fraud_anomaly_scores(spark, samples / "sf0.01"))
    reviewed = scores.merge(
        pd.read_parquet(samples / "sf0.01" / "fraud_reviews.parquet")
    )
    assert area_under_curve(reviewed.anomaly_score, reviewed.is_fraud) > 0.8
    assert (
        scores.anomaly_rank == scores.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_fare_anomalies_are_scored_per_city(spark, tmp_path):
    def make_trip(trip_id, city_id, fare):
        pickup_at = datetime(2025, 6, 1)
        return {
            "trip_id": trip_id,
            "rider_id": trip_id,
            "driver_id": 100 * city_id + trip_id % 5,
            "city_id": city_id,
            "status": "completed",
            "pickup_at": pickup_at,
            "dropoff_at": pickup_at + timedelta(minutes=10),
            "estimated_fare": Decimal(fare),
            "actual_fare": Decimal(fare),
        }

    low_fare_trips = [make_trip(i, 1, 10 + i % 3) for i in range(1, 50)]
    high_fare_trips = [make_trip(i, 2, 200 + i % 3) for i in range(50, 100)]
    scores_df = fraud_anomaly_scores(
        spark,
        write_raw_files(
            tmp_path,
            trips_raw=[make_trip(0, 1, 200), *low_fare_trips, *high_fare_trips],
        ),
    )
    assert rows_of(
        scores_df.where("anomaly_rank = 1").select("trip_id", "most_unusual")
    ) == [(0, "fare_per_minute")]


def test_larger_outliers_rank_higher(spark, tmp_path):
    fares = [10**7, 10**5, 10**3, *[10] * 60]
    common_fields = {"city_id": 1, "status": "completed", "estimated_fare": Decimal(10)}
    trips = [
        {"trip_id": i, "actual_fare": Decimal(fare), **common_fields}
        for i, fare in enumerate(fares)
    ]
    scores_df = fraud_anomaly_scores(spark, write_raw_files(tmp_path, trips_raw=trips))
    assert sorted(rows_of(scores_df.select("trip_id", "anomaly_rank")))[:4] == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]


def test_classifier_learns_from_small_scale_features(spark):
    training_df = make_df(
        spark, "share double, outcome boolean", [(0.0, False), (0.04, True)] * 20
    )
    assert (
        fit(training_df, {"share": training_df.share}, "outcome").weights["share"] > 50
    )


def test_segmentation_reports_missed_variance_goal(
    spark, messy_dir, warehouse_dir, caplog
):
    rider_segments(spark, messy_dir, warehouse_dir, variance_goal=0, max_starts=2)
    ((num_starts, unexplained_variance, _),) = rows_of(
        StoredTable(spark, f"{warehouse_dir}/audit/segment_quality").read()
    )
    assert (
        num_starts == 2
        and 0 < unexplained_variance < 1
        and "misses the goal" in caplog.text
    )


@pytest.mark.parametrize(
    "job, score",
    [
        (fraud_model_scores, "fraud_probability"),
        (fraud_anomaly_scores, "anomaly_score"),
    ],
)
def test_every_trip_gets_finite_score_on_dirty_data(spark, messy_dir, job, score):
    scores_df = job(spark, messy_dir)
    assert_same(
        scores_df.select("trip_id"),
        expected_result(messy_dir, "stg_trips").select(["trip_id"]),
    )
    assert np.isfinite(to_pandas(scores_df)[score]).all()


@pytest.mark.parametrize(
    "job",
    [fraud_model_scores, fraud_anomaly_scores, driver_churn_prediction, rider_segments],
)
def test_empty_input_yields_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
