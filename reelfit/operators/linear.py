"""No-intercept linear regression by full-batch gradient descent.

The update is the one a deterministic full-batch SGD trainer performs::

    G = mean(x x^T)    b = mean(x y)    w_0 = 0
    w_t = w_{t-1} - (step / sqrt(t)) * (G w_{t-1} - b)
    stop after step t >= 2 once ||w_t - w_{t-1}|| < tol * max(||w_t||, 1)

The gradient ``G w - b`` only needs the second moments of the data, so the
whole fit is ONE aggregation pass over the points, then a d-by-d recurrence on
the driver. The sums of a few products run in generated code; for more than
``MAX_COLUMNS`` features each task multiplies whole blocks of rows instead.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features whose products are summed one by one, as columns of an aggregation.
MAX_COLUMNS = 32
#: Numbers in a block of rows that a task multiplies at once.
BLOCK_VALUES = 1 << 20


@dataclass
class Moments:
    """Second moments of a point set: n, G = mean(xx^T), b = mean(xy), mean(y^2)."""

    n: int
    gram: np.ndarray
    xy: np.ndarray
    yy: float


@dataclass
class LinearModel:
    """Fitted weights and the path that led to them (``path[t]`` is ``w_t``)."""

    weights: np.ndarray
    iterations_run: int
    path: list[np.ndarray] = field(default_factory=list)


def feature_columns(points: DataFrame, features: str | Sequence[str], width: int | None = None) -> list[Column]:
    """Feature Columns: named scalar columns, or the first ``width`` slots of an array column."""
    if isinstance(features, str):
        if width is None:
            raise ValueError("width is required for an array feature column")
        return [F.col(features).getItem(i) for i in range(width)]
    return [F.col(c) for c in features]


def moments(points: DataFrame, xs: Sequence[Column], label: str = "label") -> Moments:
    """One aggregation pass: count, mean(x_i x_j), mean(x_i y), mean(y^2); rows with a null are left out."""
    sums = _summed_by_column(points, xs, label) if len(xs) <= MAX_COLUMNS else _summed_by_block(points, xs, label)
    n = int(sums[-1, -1])
    if n == 0:
        raise ValueError("cannot fit linear weights on an empty point set")
    means = sums / n
    return Moments(n=n, gram=means[:-2, :-2], xy=means[:-2, -2], yy=float(means[-2, -2]))


def _summed_by_column(points: DataFrame, xs: Sequence[Column], label: str) -> np.ndarray:
    """Sums of all products among (x_0 .. x_d-1, y, 1), one Column each."""
    columns = [*xs, F.col(label), F.lit(1.0)]
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = points.where(reduce(and_, [c.isNotNull() for c in columns])).agg(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).first()
    sums = np.zeros((d, d))
    for (i, j), value in zip(pairs, row, strict=True):
        sums[i, j] = sums[j, i] = value or 0.0
    return sums


def _summed_by_block(points: DataFrame, xs: Sequence[Column], label: str) -> np.ndarray:
    """The same sums from matrix products of row blocks."""
    d = len(xs) + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((d, d))
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, BLOCK_VALUES // d)):
                rows = batch.column(0).slice(start, max(1, BLOCK_VALUES // d)).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
                sums += rows.T @ rows
        for i in range(d):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d - i, i)), pa.array(np.arange(i, d)), pa.array(sums[i, i:])], ["i", "j", "value"])

    row = F.array(*[x.cast("double") for x in xs], F.col(label).cast("double"), F.lit(1.0)).alias("row")
    complete = points.select(row).where(F.forall("row", lambda x: x.isNotNull()))
    cells = complete.mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((d, d))
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    sums[i, j] = sums[j, i] = cells["value"].to_numpy()
    return sums


def descend(m: Moments, iterations: int = 100, step_size: float = 1.0, tol: float = 1e-3) -> LinearModel:
    """Run the gradient recurrence on precomputed moments."""
    w = np.zeros(m.xy.shape[0])
    path = [w.copy()]
    t_run = 0
    for t in range(1, iterations + 1):
        w_next = w - (step_size / math.sqrt(t)) * (m.gram @ w - m.xy)
        t_run = t
        converged = t >= 2 and np.linalg.norm(w_next - w) < tol * max(np.linalg.norm(w_next), 1.0)
        w = w_next
        path.append(w.copy())
        if converged:
            break
    return LinearModel(weights=w, iterations_run=t_run, path=path)


def fit_linear_gd(
    points: DataFrame,
    xs: Sequence[Column],
    label: str = "label",
    iterations: int = 100,
    step_size: float = 1.0,
    tol: float = 1e-3,
    warn_divergence: bool = True,
) -> LinearModel:
    """Fit no-intercept weights by full-batch gradient descent."""
    m = moments(points, xs, label)
    model = descend(m, iterations, step_size, tol)
    end, start = quadratic_mse(m, model.weights), m.yy
    if warn_divergence and not end <= start:
        warnings.warn(
            f"linear fit diverged: training error {end:.6g} ends above its start {start:.6g} (step {step_size})",
            RuntimeWarning,
            stacklevel=2,
        )
    return model


def quadratic_mse(m: Moments, w: np.ndarray) -> float:
    """Training error from moments alone: w'Gw - 2w'b + mean(y^2)."""
    return float(w @ m.gram @ w - 2.0 * w @ m.xy + m.yy)


def least_squares(m: Moments) -> np.ndarray:
    """Exact no-intercept least squares: solve G w = b."""
    return np.linalg.solve(m.gram, m.xy)


def prediction_column(xs: Sequence[Column], weights: Sequence[float]) -> Column:
    """``w . x`` as a JVM expression with the weights folded in as literals."""
    total = None
    for x, w in zip(xs, weights):
        term = F.lit(float(w)) * x
        total = term if total is None else total + term
    return total


def predict_linear(points: DataFrame, xs: Sequence[Column], weights: Sequence[float]) -> DataFrame:
    """Add ``prediction = w . x``; a narrow projection, no shuffle."""
    return points.withColumn("prediction", prediction_column(xs, weights))


def training_mse(points: DataFrame, xs: Sequence[Column], weights: Sequence[float], label: str = "label") -> DataFrame:
    """In-sample error of fixed weights: one row ``n_rows, training_mse``."""
    d = prediction_column(xs, weights) - F.col(label)
    return points.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(d * d).alias("training_mse"))


def squared_error_means(
    points: DataFrame, xs: Sequence[Column], weight_sets: Sequence[Sequence[float]], label: str = "label"
) -> list[float]:
    """mean((w . x - y)^2) for several weight vectors in ONE pass."""
    y = F.col(label)
    aggs = []
    for k, w in enumerate(weight_sets):
        d = prediction_column(xs, w) - y
        aggs.append(F.avg(d * d).alias(f"mse_{k}"))
    row = points.agg(*aggs).first()
    return [float(row[f"mse_{k}"]) for k in range(len(weight_sets))]
