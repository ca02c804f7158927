"""Logistic regression on the driver, for small training sets, and its use as a column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """Weights of standardized features, with the intercept last."""

    weights: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights[:-1] + self.weights[-1]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))

    def column(self, features: list[Column]) -> Column:
        """The log-odds as a column expression over the features."""
        total = F.lit(float(self.weights[-1]))
        for weight, feature in zip(self.weights[:-1], features, strict=True):
            total += float(weight) * feature
        return total


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> LinearModel:
    """Logistic regression by Newton's method; the penalty applies to standardized features.

    With no rows, or only one class, it predicts the (smoothed) share of ones for everything.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = np.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return LinearModel(np.append(np.zeros(rows.shape[1]), start))
    # Rows that agree in everything are fitted once, with their number as weight.
    mark = np.random.default_rng(0).random(rows.shape[1] + 1)
    _, first, counts = np.unique(np.column_stack([rows, labels]) @ mark, return_index=True, return_counts=True)
    rows, labels = rows[first], labels[first]
    mean = np.average(rows, axis=0, weights=counts)
    scale = np.sqrt(np.average((rows - mean) ** 2, axis=0, weights=counts))
    scale[scale < 1e-9] = 1
    x = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
    weights = np.append(np.zeros(rows.shape[1]), start)
    ridge = np.append(np.full(rows.shape[1], penalty), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (p - labels)) + ridge * weights
        curvature = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    own = weights[:-1] / scale
    return LinearModel(np.append(own, weights[-1] - own @ mean))


def drawn(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids, drawn evenly by their hash and the same in every run."""
    return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(rows)


def hash_order(ids: pd.Series) -> np.ndarray:
    """A sort key that puts ids in an order unrelated to their values, for repeatable folds."""
    return pd.util.hash_array(ids.to_numpy())
