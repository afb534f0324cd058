"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of its features, and the probability that one document is preferred to another
is the sigmoid of their difference in strength. The weights are fitted on a bounded number of preference pairs.
Scoring requires no shuffle, and the filtering threshold is an exact quantile of all document strengths.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adfunnel.llm.arrays import sigmoid
from adfunnel.llm.batches import to_list_array, map_texts, to_struct_array
from adfunnel.llm.frames import with_struct_fields
from adfunnel.llm.labelled import stratified_sample, positive_rate, clean_labels
from adfunnel.llm.quality_features import text_features

_KNOT_QUANTILES = (0, 0.05, 0.25, 0.5, 0.75, 0.95, 1)
_NEWTON_STEPS = 50
_DECIMALS = 3
_MAX_STRENGTH = 100


@dataclass(frozen=True)
class QualityRanker:
    """Piecewise linear ranking model. `slope` and `intercept` calibrate strength to the log odds of label 1."""

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute strengths, clipped and rounded so that a corpus has at most 200,001 distinct values."""
        return np.clip(
            _piecewise_linear_basis(features, self.knots) @ self.weights,
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        ).round(_DECIMALS)


def fit_preferences(
    features: np.ndarray, preferred: np.ndarray, rejected: np.ndarray, ridge: float = 1
) -> QualityRanker:
    """Fit a ranker on preference pairs, given as `preferred` and `rejected` row indices into `text_features` output."""
    knots = np.quantile(
        features if len(features) else text_features([b""]), _KNOT_QUANTILES, axis=0
    ).T
    basis = _piecewise_linear_basis(features, knots)
    differences = basis[preferred] - basis[rejected]
    return QualityRanker(
        knots, _fit_logistic_regression(differences, np.ones(len(differences)), ridge)
    )


def train_quality_ranker(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5000,
    pairs_per_doc: int = 4,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on `labels` (`doc_id`, `quality`), preferring any document with label 1 to any with label 0.

    Up to `rows_per_label` documents are sampled per label, and each is paired with `pairs_per_doc` random documents of
    the other label. Features are collected to the driver; texts stay on the executors. Null labels and labels of
    missing documents are ignored. If either class is absent, all documents get the same strength, and their score is
    the smoothed positive rate.
    """
    labels = clean_labels(labels, "quality")
    sample = stratified_sample(docs, labels, rows_per_label, seed)
    rows = sample.select(
        "doc_id", "label", map_texts(_feature_lists, "array<double>").alias("features")
    ).toArrow()
    rows = rows.sort_by("doc_id")
    is_positive = rows["label"].to_numpy() == 1
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, text_features([b""]).size)
    )
    ranker = fit_preferences(
        features,
        *_sample_pairs(is_positive, pairs_per_doc, seed),
        ridge=pairs_per_doc / 4
    )
    return _calibrate_ranker(ranker, features, is_positive, positive_rate(labels))


def score_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add or overwrite `strength` and `score` (the probability of label 1), computed from each row's full `text`.

    Scores depend only on the text, so duplicate rows score the same. A null text is treated as empty, and empty input
    produces empty output.
    """
    return with_struct_fields(
        docs,
        map_texts(
            partial(_score_batch, ranker), "struct<strength: double, score: double>"
        ),
    )


def keep_above_quantile(scored: DataFrame, quantile: float) -> DataFrame:
    """Add a `kept` flag that is false for the bottom `quantile` of rows by strength. Ties at the threshold are kept.

    Finding the threshold triggers a scan of `scored`, so persist it first if scoring is expensive.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must lie between 0 and 1")
    counts = scored.groupBy("strength").count().toPandas().sort_values("strength")
    retained_strengths = counts["strength"][
        counts["count"].cumsum() > quantile * counts["count"].sum()
    ]
    return scored.withColumn(
        "kept", col("strength") >= min(retained_strengths, default=math.inf)
    )


def _feature_lists(texts: list[bytes]) -> pa.Array:
    features = text_features(texts)
    return to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    )


def _score_batch(ranker: QualityRanker, texts: list[bytes]) -> pa.Array:
    strengths = ranker.strengths(text_features(texts))
    return to_struct_array(
        strength=strengths, score=sigmoid(ranker.slope * strengths + ranker.intercept)
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into 0-to-1 ramp functions between its knots, allowing a bounded, nonlinear effect."""
    widths = np.diff(knots)
    scaled = (features[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return np.clip(scaled, 0, 1).reshape(len(features), widths.size)


def _sample_pairs(
    is_positive: np.ndarray, pairs_per_doc: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    pos, neg = (
        np.repeat(np.flatnonzero(mask), pairs_per_doc)
        for mask in (is_positive, ~is_positive)
    )
    if not len(pos) or not len(neg):
        return pos[:0], neg[:0]
    choice = np.random.default_rng(seed).choice
    return np.concatenate([pos, choice(pos, len(neg))]), np.concatenate(
        [choice(neg, len(pos)), neg]
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the weights."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _calibrate_ranker(
    ranker: QualityRanker,
    features: np.ndarray,
    is_positive: np.ndarray,
    base_rate: float,
) -> QualityRanker:
    """Apply Platt scaling, then adjust the intercept from the sample's positive rate to `base_rate`."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    log_odds = math.log(base_rate / (1 - base_rate))
    if not n_positive or not n_negative:
        return replace(ranker, intercept=log_odds)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([ranker.strengths(features), np.ones(len(targets))])
    slope, intercept = _fit_logistic_regression(inputs, targets, ridge=1e-6)
    return replace(
        ranker,
        slope=slope,
        intercept=intercept + log_odds - math.log(n_positive / n_negative),
    )
