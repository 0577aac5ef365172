"""Console-style report lines, rendered as DataFrames and written from executors.

Metric lines:     ``<TAG> <metric> = <value with six decimals>``
Prediction lines: ``prediction: <p> \\t actual rating: <y>`` (doubles as Java prints them)
Training error:   ``training Mean Squared Error = <double>``

Lines are built as columns and written with ``DataFrameWriter.text``, one
folder per report key; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.metrics import METRIC_NAMES, METRIC_TITLES
from reelfit.functions.numbers import java_double_text, six_decimal_text


def java_text(x: Column) -> Column:
    """Java ``Double.toString`` spelling of the shortest round-trip decimal; null stays null."""
    return F.when(x.isNotNull(), java_double_text(x))


def metrics_report(metrics: DataFrame, tag: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """Five rows per metrics row: ``keys..., position, value, line``.

    ``metrics`` carries the columns mse, rmse, r2, mae, explained_variance;
    ``tag`` is the model tag (a column name or a Column).
    """
    tag_col = F.col(tag) if isinstance(tag, str) else tag
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(title).alias("title"), F.col(name).alias("value"))
            for i, (name, title) in enumerate(zip(METRIC_NAMES, METRIC_TITLES))
        ]
    )
    long = metrics.select(*keys, tag_col.alias("_tag"), F.inline(entries))
    line = F.concat_ws(" ", F.col("_tag"), F.col("title"), F.lit("="), six_decimal_text(F.col("value")))
    return long.select(*keys, F.col("position").cast("int"), "value", line.alias("line"))


def prediction_report(scored: DataFrame, keys: Sequence[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One line per scored row: ``keys..., line``."""
    line = F.concat(
        F.lit("prediction: "),
        java_text(F.col(prediction)),
        F.lit(" \t actual rating: "),
        java_text(F.col(label)),
    )
    return scored.select(*keys, line.alias("line"))


def training_error_line(mse_col: str = "training_mse") -> Column:
    """``training Mean Squared Error = <double>``."""
    return F.concat(F.lit("training Mean Squared Error = "), java_text(F.col(mse_col)))


def write_lines(lines: DataFrame, folder: str, by: Sequence[str] = (), order: Sequence[str] = ()) -> str:
    """Write the ``line`` column as text, one sub-folder per ``by`` key.

    Rows are sorted within each task (no global sort, no shuffle), so every
    file lists its lines in ``order``.
    """
    out = lines
    if order:
        out = out.sortWithinPartitions(*by, *order)
    writer = out.select(*by, "line").write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.text(folder)
    return folder
