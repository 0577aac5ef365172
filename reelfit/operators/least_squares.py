"""Least-squares fits on many choices of columns and rows after one pass over the data.

The sums of all products of the columns, group by group, hold everything that
such fits and their errors need. They are a few numbers for each group, so the
fits themselves run on the driver.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the largest direction below which columns count as depending on each other.
DEPENDENT = 1e-11


def product_sums(points: DataFrame, xs: Sequence[Column], label: Column, group: Column) -> dict[Hashable, np.ndarray]:
    """For each group, the sums of all products among (x_0 .. x_d-1, label, 1); one aggregation."""
    columns = [*xs, label, F.lit(1.0)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = points.groupBy(group.alias("group")).agg(*[F.sum(columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect()
    found = {}
    for key, *values in rows:
        sums = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, values, strict=True):
            sums[i, j] = sums[j, i] = value
        found[key] = sums
    return found


def least_norm_weights(sums: np.ndarray, chosen: Sequence[int]) -> np.ndarray:
    """Weights of the chosen columns, without intercept, with the least squared error; of several, the shortest.

    Sums that overflowed give NaN.
    """
    gram, xy = sums[np.ix_(chosen, chosen)], sums[chosen, -2]
    if not (np.isfinite(gram).all() and np.isfinite(xy).all()):
        return np.full(len(chosen), np.nan)
    # Columns of one length each, so that small ones do not look dependent.
    scale = 1 / np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    size, direction = np.linalg.eigh(gram * np.outer(scale, scale))
    free = size <= DEPENDENT * max(size[-1], 1e-300)
    kept = direction[:, ~free]
    weights = scale * (kept @ ((kept.T @ (scale * xy)) / size[~free]))
    if free.any():  # directions that change no prediction: take out whatever points that way
        idle = np.linalg.qr(scale[:, None] * direction[:, free])[0]
        weights -= idle @ (idle.T @ weights)
    return weights


def squared_error(sums: np.ndarray, chosen: Sequence[int], weights: np.ndarray) -> float:
    """Sum of squared errors of the weights over the rows behind `sums`."""
    gram, xy = sums[np.ix_(chosen, chosen)], sums[chosen, -2]
    return max(0.0, float(weights @ gram @ weights - 2 * weights @ xy + sums[-2, -2])) if np.isfinite(weights).all() else float("nan")
