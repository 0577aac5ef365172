"""The five regression metrics as aggregate Column builders.

``p`` is the prediction, ``y`` the label. Every builder is a plain aggregate,
so any subset evaluates in one two-phase ``HashAggregate`` pass, globally or
per group. Explained variance is the mean squared distance of predictions from
the label mean (in squared label units), not the ratio form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_NAMES = ("mse", "rmse", "r2", "mae", "explained_variance")

# Report names of the five metrics, in report order.
METRIC_TITLES = ("MSE", "RMSE", "R Squared", "MAE", "Explained Variance")


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mse(p: str | Column, y: str | Column) -> Column:
    """Mean squared error."""
    d = _c(p) - _c(y)
    return F.avg(d * d)


def rmse(p: str | Column, y: str | Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(p, y))


def r2(p: str | Column, y: str | Column) -> Column:
    """1 - SSE/SST about the label mean; null when the labels do not vary."""
    var_y = F.var_pop(_c(y))
    return F.when(var_y != 0, F.lit(1.0) - mse(p, y) / var_y)


def mae(p: str | Column, y: str | Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_c(p) - _c(y)))


def explained_variance(p: str | Column, y: str | Column) -> Column:
    """mean((p - mean(y))^2), computed as var_pop(p) + (mean(p) - mean(y))^2."""
    shift = F.avg(_c(p)) - F.avg(_c(y))
    return F.var_pop(_c(p)) + shift * shift


def metric_columns(p: str | Column = "prediction", y: str | Column = "label") -> list[Column]:
    """All five metrics, aliased by their column names."""
    return [
        mse(p, y).alias("mse"),
        rmse(p, y).alias("rmse"),
        r2(p, y).alias("r2"),
        mae(p, y).alias("mae"),
        explained_variance(p, y).alias("explained_variance"),
    ]


def compare_scored(
    scored_by_name: dict[str, DataFrame], prediction: str = "prediction", label: str = "label"
) -> DataFrame:
    """One row of the five metrics per model: ``model, n, mse, rmse, r2, mae, explained_variance``.

    The scored tables are stacked with their model name and measured in one
    grouped aggregation.
    """
    stacked = None
    for name, scored in scored_by_name.items():
        part = scored.select(F.lit(name).alias("model"), F.col(prediction).alias("prediction"), F.col(label).alias("label"))
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no scored tables to compare")
    return regression_metrics(stacked, by=["model"])


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    prediction: str = "prediction",
    label: str = "label",
    count_name: str = "n",
) -> DataFrame:
    """Five metrics (and the row count) in one aggregation, globally or per group.

    A row with a null prediction or label is left out of every term, so all
    metrics share one population.
    """
    rows = scored.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    aggs = [F.count(F.lit(1)).alias(count_name), *metric_columns(prediction, label)]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)
