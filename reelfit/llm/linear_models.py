"""Linear classifiers over sparse rows, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows of (feature, value) entries; row i is first[i]:first[i + 1]."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray], size: int):
        self.first = np.concatenate([[0], np.cumsum([len(x) for x in features])]).astype(np.int64)
        self.feature = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.value = np.concatenate([*values, np.zeros(0)])
        self.row = np.repeat(np.arange(len(features)), np.diff(self.first))
        self.size = size

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, len(self.first) - 1)

    def sum(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, by_row[self.row] * self.value, self.size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(rows: SparseRows, labels: np.ndarray, steps: int = 200, rate: float = 0.5, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a class-balanced logistic regression (full-batch Adagrad)."""
    weights, intercept = np.zeros(rows.size), 0.0
    if not len(labels):
        return weights, intercept
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    seen, seen_intercept = np.full(rows.size, 1e-12), 1e-12
    for _ in range(steps):
        error = (sigmoid(rows.dot(weights) + intercept) - labels) * share
        slope, slope_intercept = rows.sum(error) + decay * weights, error.sum()
        seen += slope**2
        seen_intercept += slope_intercept**2
        weights -= rate * slope / np.sqrt(seen)
        intercept -= rate * slope_intercept / np.sqrt(seen_intercept)
    return weights, intercept


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities: Platt's fit, by Newton steps on smoothed labels."""
    good, bad = labels.sum(), (1 - labels).sum()
    if not good or not bad:
        return 1.0, 0.0
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs = np.stack([scores / (scores.std() or 1.0), np.ones(len(scores))])
    line = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(line @ inputs)
        curve = (inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, inputs @ (p - target) + 1e-3 * line)
    return line[0] / (scores.std() or 1.0), line[1]
