"""Labelled points from typed tables: a label and an ordered feature array.

Points keep ``features`` as ``array<double>``; estimators get a vector column
only for the duration of a fit or a scoring pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_points(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``keep..., label, features``: the label and the named columns, in order, as doubles."""
    features = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return df.select(*keep, F.col(label_col).cast("double").alias("label"), features.alias("features"))


def complete_points(points: DataFrame) -> DataFrame:
    """Points whose label and every feature are present and not NaN."""
    label_ok = F.col("label").isNotNull() & ~F.isnan("label")
    features_ok = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    return points.where(label_ok & F.coalesce(features_ok, F.lit(False)))


def project_isotonic_input(points: DataFrame, feature_index: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., label, feature, weight``: one feature of each point with unit weight."""
    feature = F.col("features").getItem(feature_index)
    return points.select(*keep, "label", feature.alias("feature"), F.lit(1.0).alias("weight"))
