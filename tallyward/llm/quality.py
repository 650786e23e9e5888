"""A calibrated quality classifier using Gaussian-kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a dot product. Ridge
regression on them needs only sums over the examples, which each partition computes independently.
Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on
out-of-fold scores, so that it does not learn the overconfidence of in-sample predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, pmod, stddev_pop

from tallyward.functions.columns import ColumnOrName
from tallyward.llm.arrays import matrix_to_list_array
from tallyward.llm.scratch import write_checkpoint
from tallyward.llm.tasks import apply_to_arrays, apply_to_partitions, apply_to_texts
from tallyward.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tallyward.operators.skew import fits_broadcast

QUALITY_THRESHOLD = 0.7

_NUM_FOLDS = 4
# For calibration, ridge scores are clipped to this range and grouped into bins of this width.
_SCORE_STEP = 0.005
_SCORE_RANGE = (-1.0, 2.0)
# Each statistic is clipped to this many standard deviations from its mean.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features that approximate a Gaussian kernel, plus a bias term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        deviations: np.ndarray,
        count: int,
        width: float,
        seed: int,
    ):
        """Sample ``count`` features for a kernel with a bandwidth of ``width`` standard deviations."""
        frequencies = np.random.default_rng(seed).normal(
            scale=1 / width, size=(len(means), count // 2)
        )
        return cls(means, np.where(deviations > 1e-9, deviations, 1.0), frequencies)

    @property
    def size(self) -> int:
        """The length of a feature vector, including the bias term."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = ((statistics - self.means) / self.deviations).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        ) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ``scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or has no words."""

        def predict_proba(texts: pa.StringArray) -> pa.Array:
            statistics = text_statistics(texts)
            calibrated = np.interp(
                self.features(statistics) @ self.weights, self.scores, self.chances
            )
            # Round off floating-point differences caused by the order in which partitions were summed.
            return pa.array(
                np.where(
                    statistics[:, STATISTIC_NAMES.index("log_words")] > 0,
                    calibrated.round(6),
                    0.0,
                )
            )

        return apply_to_texts(predict_proba, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    feature_count: int = 256,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels, null ids and texts without words are ignored. A document with several labels gets
    the lowest, and duplicate documents count as separate examples. With only one class, every text
    that has words scores that class; with no examples it scores 1, as there is no evidence against it.
    """
    examples = write_checkpoint(_build_training_examples(docs, labels))
    statistic_cols = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = examples.agg(
        *(array(*map(agg_fn, statistic_cols)) for agg_fn in (avg, stddev_pop))
    ).first()
    means, deviations = np.nan_to_num(np.array(moments, float))
    features = FourierFeatures.draw(
        means, deviations, feature_count, kernel_width, seed
    )

    fold_sums = _compute_normal_equations(examples, features)
    total = fold_sums.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - fold_sum, penalty) for fold_sum in fold_sums]
    )

    def score_out_of_fold(statistics: pa.ListArray, folds: pa.Array) -> pa.Array:
        scores = (
            features(_to_statistics_matrix(statistics))
            * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            (scores.clip(*_SCORE_RANGE) / _SCORE_STEP).round() * _SCORE_STEP
        )

    scored = examples.select(
        "label",
        apply_to_arrays(score_out_of_fold, "double", "statistics", "fold").alias(
            "score"
        ),
    )
    bins = sorted(scored.groupBy("score").agg(avg("label"), F.count("*")).collect())
    scores, positive_rates, counts = np.array(bins or [(0, 1, 1)], float).T
    return QualityModel(
        features,
        _solve_ridge(total, penalty),
        scores,
        fit_isotonic(positive_rates, counts),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``. Rows are scored independently."""
    return docs.filter(model.score("text") >= threshold)


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        total, length = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, length = np.add(pools.pop(), (total, weight, length))
        pools.append((total, weight, int(length)))
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in pools]
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to document statistics. A small label table is broadcast; text is never shuffled."""
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    min_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label")
    )
    statistics = apply_to_texts(
        lambda texts: matrix_to_list_array(text_statistics(texts)),
        "array<double>",
        "text",
    )
    docs = docs.select("doc_id", "text").filter(col("text").rlike(r"(?U)\S"))
    if fits_broadcast(valid_labels):
        labelled = docs.join(broadcast(min_labels), "doc_id").withColumn(
            "statistics", statistics
        )
    else:
        labelled = docs.withColumn("statistics", statistics).join(min_labels, "doc_id")
    # Assign duplicate texts to the same fold to avoid leakage between folds.
    return labelled.select(
        "statistics", "label", pmod(F.hash("statistics"), lit(_NUM_FOLDS)).alias("fold")
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's augmented matrix ``[Z'Z | Z'y]`` for features Z and labels y."""
    partial_sums = apply_to_partitions(
        examples, partial(_sum_partition, features), "cell bigint, value double"
    )
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow()
    sums = np.zeros((_NUM_FOLDS, features.size, features.size + 1))
    sums.reshape(-1)[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return sums


def _sum_partition(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_NUM_FOLDS, features.size, features.size + 1))
    for batch in batches:
        rows = np.column_stack(
            [
                features(_to_statistics_matrix(batch["statistics"])),
                batch["label"].to_numpy(),
            ]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    nonzero_cells = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": nonzero_cells, "value": sums.reshape(-1)[nonzero_cells]}
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _to_statistics_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
