"""Shared classifier training utilities: bounded label sampling and logistic calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, xxhash64

NEWTON_STEPS = 100
RIDGE = 0.1


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id, label``, deterministically by id hash.

    Drops rows with a null id or without a 0/1 label, and documents with conflicting labels.
    """
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class Calibration:
    """A logistic regression that maps a few features to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the model to ``features``, which has one row per example.

        Weak L2 regularisation keeps the weights finite when the classes are separable or one is
        missing. With no examples, the model always predicts 0.5.
        """
        if not len(labels):
            return cls(0.0, (0.0,) * features.shape[1])
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        std[std < 1e-9] = 1
        design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
        weights = _fit_ridge_logistic(design, labels)
        slopes = weights[1:] / std
        return cls(float(weights[0] - slopes @ mean), tuple(slopes.tolist()))

    def probability(self, *features: Column) -> Column:
        """Return the calibrated probability of label 1."""
        terms = (
            slope * value for slope, value in zip(self.slopes, features, strict=True)
        )
        return sigmoid(sum(terms, lit(self.intercept)))


def _fit_ridge_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, clipping steps to avoid overshooting."""
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (labels - probs) - RIDGE * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
