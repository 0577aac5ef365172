"""Shared inputs of the jobs: typed training and holdout points from line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators.parsing import distinct_by_key, parse_rating_points, training_points
from reelfit.sources.tables import read_table


def train_points(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid training rating lines, one row per distinct line_id, in no fixed order."""
    return distinct_by_key(parse_rating_points(read_table(spark, folder, "train_lines"), keep=keep))


def tree_points(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The training points in the fixed order that makes tree fits repeatable."""
    return training_points(read_table(spark, folder, "train_lines"), keep=keep)


def holdout_points(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid holdout rating lines; holdout line_ids are unique, so no de-duplication shuffle."""
    return parse_rating_points(read_table(spark, folder, "holdout_lines"), keep=keep)
