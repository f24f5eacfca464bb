"""Grade text toxicity with cumulative-link ordinal regression (McCullagh, "Regression models for ordinal data",
1980).

A single weight vector scores each text, and P(grade >= k) = sigmoid(score - threshold k), with ordered thresholds.
Features are words and their stems, valued by saturating, length-normalised term frequency. Weights are sparse and
non-negative, so the model acts as a learned lexicon and benign words cannot offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from fareloom.llm import arrays
from fareloom.llm.corpus import Corpus
from fareloom.llm.runtime import Workspace, repartition_small_input

STEM_BYTES = range(4, 13)
# A feature reaches half saturation at HALF_COUNT + HALF_SHARE * word count occurrences. This limits the effect of an
# isolated word and keeps long texts from scoring higher due to length alone.
HALF_COUNT, HALF_SHARE = 2, 0.02
# Ratio of the L2 penalty to the L1 penalty. The L2 term distributes weight across correlated words.
RIDGE_SHARE = 0.3
# Minimum support for a candidate feature, as an equivalent number of texts whose grade no other feature explains.
MIN_SUPPORT = 2.5
BYTES_PER_BATCH = 1 << 20
MAX_GRADES = 100
MAX_SWEEPS = 200
TOLERANCE = 1e-3

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


class _SparseFeatures(NamedTuple):
    """Sparse matrix in COO format, sorted by column, with one row per text and one column per feature key."""

    keys: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: ascending grades, a threshold per grade except the lowest, and weights for sorted feature keys."""

    grades: np.ndarray
    thresholds: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for start, end in arrays.chunk_ranges(
            arrays.flatten_bytes(texts)[1], BYTES_PER_BATCH
        ):
            features = _extract_features(texts[start:end], self.keys)
            np.add.at(
                scores,
                start + features.rows,
                features.values * self.weights[features.columns],
            )
        return scores

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per score and one column per grade."""
        return -np.diff(
            _sigmoid(scores[:, None] - _pad_thresholds(self.thresholds)), axis=1
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    max_labelled: int = 20_000,
    penalty: float = 0.003,
    rounds: int = 3,
    features_per_round: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a model on a hash-based sample of at most `max_labelled` documents that have a numeric grade in `labels`.

    In each round, Spark selects the features that best explain the residuals. The weights of the new and active
    features are then refitted with an elastic-net `penalty`. The feature matrix holds at most
    `max_labelled * rounds * features_per_round` values.

    Labels with a null id, a null grade or no matching document are ignored. Duplicate texts and texts with multiple
    labels count once, with their highest grade. If there is only one distinct grade, the model always predicts it; if
    there are none, it predicts zero.
    """
    corpus = Corpus(docs, id_column, text_column)
    graded = labels.select(
        labels[id_column].cast("long"), labels[grade_column].cast("double")
    ).toDF("doc", "grade")
    graded = graded.dropna().groupBy("doc").agg(F.max("grade").alias("grade"))
    sampled_labels = graded.orderBy(xxhash64("doc"), "doc").limit(max_labelled)
    with Workspace(corpus.spark, "severity") as workspace:
        texts = corpus.texts.join(broadcast(sampled_labels), "doc")
        texts = workspace.table(
            texts.groupBy("tag", "text").agg(F.max("grade").alias("grade"))
        )
        examples = (
            texts.select("tag", "grade").orderBy("tag").limit(max_labelled).toArrow()
        )
        tags = examples["tag"].to_numpy()
        grades, levels, counts = np.unique(
            examples["grade"].to_numpy(), return_inverse=True, return_counts=True
        )
        if len(grades) > MAX_GRADES:
            raise ValueError(
                f"{grade_column} has more than {MAX_GRADES} different values."
            )
        cum_counts = np.cumsum(counts)[:-1]
        model = SeverityModel(
            grades,
            np.log(cum_counts / (len(tags) - cum_counts)),
            np.zeros(0, np.int64),
            np.zeros(0),
        )
        if len(grades) < 2:
            return model if len(grades) else replace(model, grades=np.zeros(1))

        sample = repartition_small_input(texts.filter(col("tag") <= int(tags[-1])))
        for _ in range(rounds):
            gradients = sample.mapInArrow(
                partial(_compute_feature_gradients, model),
                "key long, pull double, spread double",
            ).groupBy("key")
            gradients = gradients.agg(
                *(F.round(F.sum(name), 9).alias(name) for name in ("pull", "spread"))
            )
            support = expr("try_divide(pull * pull, spread)")
            candidates = gradients.filter(
                (col("pull") > penalty) & (support > MIN_SUPPORT)
            )
            top_features = candidates.orderBy(support.desc(), "key").limit(
                features_per_round
            )
            keys = np.union1d(model.keys, top_features.toArrow()["key"].to_numpy())
            if len(keys) == len(model.keys):
                break
            entries = sample.mapInArrow(
                partial(_extract_sparse_entries, keys),
                "column long, tag long, value double",
            ).toArrow()
            columns, rows, values = (
                array.to_numpy()
                for array in entries.sort_by("tag").sort_by("column").columns
            )
            model = _refit_model(
                model,
                _SparseFeatures(keys, columns, np.searchsorted(tags, rows), values),
                levels,
                penalty,
            )
    return model


def predict_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add `expected_severity`, the median `grade` and the `grade_probabilities` to every row.

    Null texts and texts without words get the lowest severity the model can predict. Duplicate rows get the same
    result. See `fareloom.llm.corpus` for the handling of column name collisions, long texts and empty tables.
    """
    corpus = Corpus(docs, None, text_column)

    @arrow_udf(
        "expected_severity double, grade double, grade_probabilities array<double>"
    )
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(scores := model.scores(texts))
        return arrays.to_struct_array(
            expected_severity=probs @ model.grades,
            grade=model.grades[np.searchsorted(model.thresholds, scores)],
            grade_probabilities=arrays.to_list_array(
                probs.ravel(), np.arange(len(texts) + 1) * len(model.grades)
            ),
        )

    df = corpus.rows.withColumn(
        "predicted", predict.asNondeterministic()(corpus.content.cast("binary"))
    )
    return corpus.restored(
        df,
        {
            name: col("predicted")[name]
            for name in df.schema["predicted"].dataType.names
        },
    )


def _extract_features(
    texts: pa.Array, keys: np.ndarray | None = None
) -> _SparseFeatures:
    """Extract sparse features from complete texts, restricted to the sorted `keys` if given."""
    lowercased = [
        (text or b"").decode(errors="replace").lower() for text in texts.to_pylist()
    ]
    data, bounds = arrays.flatten_bytes(pa.array(lowercased, pa.large_string()))
    words = arrays.find_words(_IS_WORD_BYTE[data], bounds)
    encoded = pa.array(
        arrays.hash_ranges(data, words.starts, words.ends)
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()

    # Compute stems once per distinct word. The full word follows its stems and gets a separate key.
    word_positions = np.zeros(len(encoded.dictionary), np.int64)
    word_positions[word_ids] = np.arange(len(word_ids))
    starts = words.starts[word_positions]
    lengths = (words.ends - words.starts)[word_positions]
    counts = np.clip(lengths - STEM_BYTES.start, 0, len(STEM_BYTES)) + 1
    stem_lengths = arrays.expand_ranges(np.full(len(counts), STEM_BYTES.start), counts)
    stem_lengths[np.cumsum(counts) - 1] = lengths
    starts = np.repeat(starts, counts)
    stem_hashes = arrays.hash_ranges(data, starts, starts + stem_lengths).view(np.int64)
    stem_hashes[np.cumsum(counts) - 1] ^= 1

    keys = pc.unique(stem_hashes).to_numpy() if keys is None else keys
    columns = (
        pc.index_in(stem_hashes, pa.array(keys))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    stem_offsets = arrays.lengths_to_bounds(columns >= 0)[
        arrays.lengths_to_bounds(counts)
    ]
    columns = columns[columns >= 0]
    counts = np.diff(stem_offsets)[word_ids]
    cell_ids = columns[arrays.expand_ranges(stem_offsets[word_ids], counts)] * len(
        texts
    )
    cell_ids, term_counts = np.unique(
        cell_ids + np.repeat(arrays.parent_indices(words.bounds), counts),
        return_counts=True,
    )
    columns, rows = np.divmod(cell_ids, len(texts))
    half_saturation = HALF_COUNT + HALF_SHARE * np.diff(words.bounds)
    return _SparseFeatures(
        keys, columns, rows, term_counts / (term_counts + half_saturation[rows])
    )


def _compute_feature_gradients(
    model: SeverityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's log-likelihood gradient (`pull`) and the sum of squares that normalises it (`spread`)."""
    for batch in arrays.split_batches(batches, "text", BYTES_PER_BATCH):
        levels = np.searchsorted(model.grades, batch["grade"].to_numpy())
        score_grads, _ = _loss_derivatives(
            model.scores(batch["text"]), levels, _pad_thresholds(model.thresholds)
        )
        keys, columns, rows, values = _extract_features(batch["text"])
        grad, sum_sq = (
            np.bincount(columns, terms, len(keys))
            for terms in (-values * score_grads[rows], values**2)
        )
        yield pa.record_batch(
            {"key": keys, "pull": grad.astype(float), "spread": sum_sq.astype(float)}
        )


def _extract_sparse_entries(
    keys: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BYTES_PER_BATCH):
        features = _extract_features(batch["text"], keys)
        yield pa.record_batch(
            {
                "column": features.columns,
                "tag": batch["tag"].take(features.rows),
                "value": features.values,
            }
        )


def _refit_model(
    model: SeverityModel, features: _SparseFeatures, levels: np.ndarray, penalty: float
) -> SeverityModel:
    """Minimise the penalised negative log-likelihood by coordinate descent with clipped Newton steps."""
    keys, columns, rows, values = features
    bounds = np.searchsorted(columns, np.arange(len(keys) + 1))
    weights = np.zeros(len(keys))
    cutpoints = _pad_thresholds(model.thresholds)
    weights[np.searchsorted(keys, model.keys)] = model.weights
    scores = np.bincount(rows, values * weights[columns], len(levels))
    for _ in range(MAX_SWEEPS):
        weight_grads = (
            np.bincount(
                columns,
                values * _loss_derivatives(scores, levels, cutpoints)[0][rows],
                len(keys),
            )
            + penalty
        )
        active_set = np.flatnonzero((weights > 0) | (weight_grads < 0))
        previous_params = np.append(weights, cutpoints[1:-1])
        for column in active_set[np.argsort(weight_grads[active_set], kind="stable")]:
            row_ids = rows[bounds[column] : bounds[column + 1]]
            col_values = values[bounds[column] : bounds[column + 1]]
            score_grads, score_hessians = _loss_derivatives(
                scores[row_ids], levels[row_ids], cutpoints
            )
            grad = col_values @ score_grads + penalty * (
                1 + RIDGE_SHARE * weights[column]
            )
            hessian = col_values**2 @ score_hessians + penalty * RIDGE_SHARE
            step = max(_newton_step(grad, hessian, col_values.max()), -weights[column])
            weights[column] += step
            scores[row_ids] += step * col_values
        for level in range(1, len(cutpoints) - 1):
            cutpoints[level] += _threshold_step(scores, levels, cutpoints, level)
        if (
            np.abs(np.append(weights, cutpoints[1:-1]) - previous_params).max()
            < TOLERANCE
        ):
            break
    return SeverityModel(
        model.grades, cutpoints[1:-1], keys[weights > 0], weights[weights > 0]
    )


def _loss_derivatives(
    scores: np.ndarray, levels: np.ndarray, cutpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each example's loss with respect to its score."""
    p_at_least = _sigmoid(scores - cutpoints[levels])
    p_above = _sigmoid(scores - cutpoints[levels + 1])
    return p_at_least + p_above - 1, p_at_least * (1 - p_at_least) + p_above * (
        1 - p_above
    )


def _threshold_step(
    scores: np.ndarray, levels: np.ndarray, cutpoints: np.ndarray, level: int
) -> float:
    """Return the step for a grade's lower threshold, clipped to half the gap to each neighbour to preserve order."""
    p_lower, p_upper = (
        _sigmoid(scores[levels == k] - cutpoints[level]) for k in (level - 1, level)
    )
    gaps = np.diff(cutpoints[level - 1 : level + 2])
    counts = np.array([len(p_lower), len(p_upper)])
    gap_grads = 1 / np.expm1(gaps)
    grad = (1 - p_upper).sum() - p_lower.sum() + np.diff(counts * gap_grads)[0]
    hessian = (
        p_upper @ (1 - p_upper)
        + p_lower @ (1 - p_lower)
        + counts @ (gap_grads * (1 + gap_grads))
    )
    return min(max(_newton_step(grad, hessian), -gaps[0] / 2), gaps[1] / 2)


def _newton_step(grad: float, hessian: float, max_feature_value: float = 1) -> float:
    """Return a Newton step, clipped so that no score changes by more than 1.

    Within that range, the curvature of the logistic loss changes too little for the step to overshoot.
    """
    return -grad / max(hessian, abs(grad) * max_feature_value, 1e-12)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
