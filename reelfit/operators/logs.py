"""Console logs of model runs: recover scored pairs and printed metrics.

A run prints five metric lines ``<TAG> <metric> = <value>`` and one line
``prediction: <p> \\t actual rating: <y>`` per holdout row, mixed with
scheduler noise and possibly cut short. Both recognisers are anchored
regular expressions evaluated JVM-side in one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import NUMBER, is_finite, strip_both

MODEL_TAGS = ("LR", "DT", "GBDT", "IS", "RFM")

# Printed metric names, in print order, and the column names they map to.
METRIC_LINE_NAMES = {
    "MSE": "mse",
    "RMSE": "rmse",
    "R Squared": "r2",
    "MAE": "mae",
    "Explained Variance": "explained_variance",
}

PREDICTION_LINE = rf"^prediction: ({NUMBER}) \t actual rating: ({NUMBER})\z"
METRIC_LINE = (
    rf"^({'|'.join(MODEL_TAGS)}) ({'|'.join(METRIC_LINE_NAMES)}) = ({NUMBER}|NaN)\z"
)


def run_tag(path: Column) -> Column:
    """The folder after ``logs/``: the text between the first and second '/'."""
    return F.try_element_at(F.split(path, "/"), F.lit(2))


def prediction_pair(value: Column) -> tuple[Column, Column, Column]:
    """(is_prediction_line, prediction, label) for a raw log line."""
    text = strip_both(value)
    p = F.regexp_extract(text, PREDICTION_LINE, 1).try_cast("double")
    y = F.regexp_extract(text, PREDICTION_LINE, 2).try_cast("double")
    ok = text.rlike(PREDICTION_LINE) & is_finite(p) & is_finite(y)
    return F.coalesce(ok, F.lit(False)), p, y


def metric_fields(value: Column) -> tuple[Column, Column, Column, Column]:
    """(is_metric_line, tag, metric, value) for a raw log line."""
    text = strip_both(value)
    tag = F.regexp_extract(text, METRIC_LINE, 1)
    name = F.regexp_extract(text, METRIC_LINE, 2)
    raw = F.regexp_extract(text, METRIC_LINE, 3)
    number = F.when(raw == "NaN", F.lit(float("nan"))).otherwise(raw.try_cast("double"))
    ok = text.rlike(METRIC_LINE) & ((raw == "NaN") | is_finite(number))
    metric = F.lit(None).cast("string")
    for title, column in METRIC_LINE_NAMES.items():
        metric = F.when(name == title, F.lit(column)).otherwise(metric)
    return F.coalesce(ok, F.lit(False)), tag, metric, number


def classify_log_lines(logs: DataFrame) -> DataFrame:
    """Add ``kind`` ('metric', 'prediction' or 'other') plus the parsed fields."""
    is_pred, p, y = prediction_pair(F.col("value"))
    is_metric, tag, metric, number = metric_fields(F.col("value"))
    kind = F.when(is_pred, "prediction").when(is_metric, "metric").otherwise("other")
    return logs.select(
        "*",
        kind.alias("kind"),
        F.when(is_pred, p).alias("prediction"),
        F.when(is_pred, y).alias("label"),
        F.when(is_metric, tag).alias("tag"),
        F.when(is_metric, metric).alias("metric"),
        F.when(is_metric, number).alias("metric_value"),
    )


def parse_log_predictions(logs: DataFrame) -> DataFrame:
    """Prediction lines as ``log_line_id, run_id, line_no, prediction, label``."""
    is_pred, p, y = prediction_pair(F.col("value"))
    return logs.where(is_pred).select(
        "log_line_id", "run_id", "line_no", p.alias("prediction"), y.alias("label")
    )


def parse_log_metrics(logs: DataFrame) -> DataFrame:
    """Metric lines as ``log_line_id, run_id, tag, metric, value``."""
    is_metric, tag, metric, number = metric_fields(F.col("value"))
    return logs.where(is_metric).select(
        "log_line_id", "run_id", tag.alias("tag"), metric.alias("metric"), number.alias("value")
    )


def tagged_pairs(logs: DataFrame) -> DataFrame:
    """Prediction pairs with the tag of their run, taken from the run's path."""
    is_pred, p, y = prediction_pair(F.col("value"))
    return logs.where(is_pred).select(
        "log_line_id",
        "run_id",
        "line_no",
        run_tag(F.col("path")).alias("tag"),
        p.alias("prediction"),
        y.alias("label"),
    )
