"""Logistic regression training, scoring and evaluation for the fraud and churn models."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    try_divide,
    when,
)

from fareloom.functions.numbers import round_double
from fareloom.session import materialize
from fareloom.sources.tables import StoredTable

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01

# Floating-point sums vary in their last digits between runs. Rounding the weights keeps the scores reproducible.
WEIGHT_DECIMALS = 4
PROBABILITY_DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression that scores with a column expression, without ML vectors or Python UDFs."""

    intercept: float
    weights: dict[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            weight * _to_numeric_feature(features[name])
            for name, weight in self.weights.items()
        )
        return round_double(
            1 / (1 + exp(-sum(terms, lit(self.intercept)))), PROBABILITY_DECIMALS
        )


def fit(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Classifier:
    """Fit a binary classifier on features of roughly unit scale. Null features are treated as 0.

    Identical examples are merged into one weighted row. If either class is missing, return an intercept-only model.
    """
    grouped_examples = train_df.groupBy(
        array(*map(_to_numeric_feature, features.values())).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    weighted_df = materialize(grouped_examples.count(), "examples")
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return Classifier(
            math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)),
            {},
        )

    estimator = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY)
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(col("features")))
    )
    weights = (
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    )
    return Classifier(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )


def quality(
    scored_df: DataFrame, label_col: str, probability_col: str, baseline_col: str
) -> DataFrame:
    """Compute ROC AUC for the predicted probability and the baseline score, returning one row for each.

    The probability row also reports its mean squared error, alongside that of the best constant predictor. Both scores
    have low cardinality, so AUC is computed exactly from a histogram, with ties counted as half.
    """
    scores = create_map(
        *(
            expr
            for name in (probability_col, baseline_col)
            for expr in (lit(name), col(name))
        )
    )
    histogram_df = (
        scored_df.select(explode(scores).alias("scored_by", "score"), label_col)
        .groupBy("scored_by", "score")
        .agg(count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no"))
        .withColumn(
            "no_below",
            F.sum("no").over(Window.partitionBy("scored_by").orderBy("score"))
            - col("no") / 2,
        )
    )
    score = col("score")
    positives = col("yes")
    negatives = col("no")
    total_count = F.sum(positives + negatives)
    mse = F.sum(positives * (1 - score) ** 2 + negatives * score**2) / total_count
    return histogram_df.groupBy("scored_by").agg(
        total_count.alias("cases"),
        F.sum(positives).alias("positives"),
        try_divide(
            try_divide(F.sum(positives * col("no_below")), F.sum(positives)),
            F.sum(negatives),
        ).alias("auc"),
        when(col("scored_by") == probability_col, mse).alias("mean_squared_error"),
        (F.sum(positives) / total_count * F.sum(negatives) / total_count).alias(
            "error_of_best_constant"
        ),
    )


def report_quality(
    table: StoredTable, model: Classifier, metrics_df: DataFrame
) -> None:
    """Store and log the metrics from `quality`, recording the model's coefficients in the table version's notes."""
    version = table.replace(
        metrics_df, notes={"intercept": model.intercept, "weights": model.weights}
    )
    for row in table.read(version).collect():
        logger.info("%s: %s", table.name, row.asDict())


def _to_numeric_feature(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
