"""Linear-regression jobs: gradient-descent fits, traces, checks and scoring.

Every fit is one moments aggregation over the points followed by the
recurrence on the driver; the training error of any weights follows from the
same moments, so the input is read once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from reelfit.operators import linear
from reelfit.operators.parsing import FEATURES, parse_labeled_vectors
from reelfit.operators.reports import training_error_line, write_lines
from reelfit.config import new_output_dir
from reelfit.plans.inputs import holdout_points, train_points
from reelfit.sources.tables import read_table

# The two historical linear settings (diverging, tiny step) and a stable step for comparison.
DIVERGING = dict(iterations=5, step_size=1.0, tol=1e-3)
STABLE = dict(iterations=100, step_size=0.005, tol=1e-3)
TINY_STEP = dict(iterations=100, step_size=1e-8, tol=1e-3)

# Defaults of a stored linear setting whose values are unset.
LINEAR_DEFAULTS = dict(iterations=100, step_size=1.0, tol=1e-3)

WEIGHT_SCHEMA = StructType(
    [
        StructField("feature_index", IntegerType(), False),
        StructField("weight", DoubleType(), False),
        StructField("iterations_run", IntegerType(), False),
    ]
)


def rating_xs() -> list:
    return [F.col(f) for f in FEATURES]


def fit_rating_weights(spark: SparkSession, folder: str, settings: dict) -> linear.LinearModel:
    """Fit on the training rating points with the given iterations/step/tol."""
    return linear.fit_linear_gd(train_points(spark, folder), rating_xs(), **settings)


def _weights_frame(spark: SparkSession, model: linear.LinearModel) -> DataFrame:
    rows = [(i, float(w), int(model.iterations_run)) for i, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, WEIGHT_SCHEMA)


def fit_linear_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after five steps of size 1.0 (the diverging setting)."""
    return _weights_frame(spark, fit_rating_weights(spark, folder, DIVERGING))


def fit_linear_gd_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after up to 100 steps of size 0.005."""
    return _weights_frame(spark, fit_rating_weights(spark, folder, STABLE))


def vector_points(spark: SparkSession, folder: str, width: int = 8) -> DataFrame:
    """Labelled vectors parsed with the last feature zeroed, of exactly ``width`` features."""
    lines = read_table(spark, folder, "vector_text")
    parsed = parse_labeled_vectors(lines, zero_last=True, keep=("line_id",))
    return parsed.where(F.col("width") == width)


def fit_vector_weights(spark: SparkSession, folder: str, width: int = 8) -> tuple[linear.Moments, linear.LinearModel]:
    """Moments of the vectors of one width, and the tiny-step weights."""
    points = vector_points(spark, folder, width)
    xs = linear.feature_columns(points, "features", width)
    m = linear.moments(points, xs)
    return m, linear.descend(m, **TINY_STEP)


def fit_linear_gd_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Weights on eight-feature vectors: 100 steps of size 1e-8, last feature zeroed."""
    _, model = fit_vector_weights(spark, folder)
    return _weights_frame(spark, model)


def training_error_linear_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of the tiny-step fit on eight-feature vectors; writes the report line."""
    m, model = fit_vector_weights(spark, folder)
    result = spark.createDataFrame(
        [(m.n, int(model.iterations_run), linear.quadratic_mse(m, model.weights))],
        "n_rows bigint, iterations_run int, training_mse double",
    )
    write_lines(result.select(training_error_line().alias("line")), new_output_dir(spark, "training-error"))
    return result


def training_mse_linear(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of the stable-step weights; writes the report line."""
    m = linear.moments(train_points(spark, folder), rating_xs())
    model = linear.descend(m, **STABLE)
    result = spark.createDataFrame(
        [(m.n, linear.quadratic_mse(m, model.weights))], "n_rows bigint, training_mse double"
    )
    write_lines(result.select(training_error_line().alias("line")), new_output_dir(spark, "training-error"))
    return result


def linear_gd_loss_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Training error and weight norm after every step of the diverging fit."""
    m = linear.moments(train_points(spark, folder), rating_xs())
    path = linear.descend(m, **DIVERGING).path
    rows = [(t, linear.quadratic_mse(m, w), float(np.linalg.norm(w))) for t, w in enumerate(path)]
    return spark.createDataFrame(rows, "iteration int, training_mse double, weight_norm double")


def resolved_linear_specs(spark: SparkSession, folder: str) -> list[dict]:
    """Stored linear settings with unset values replaced by the defaults."""
    specs = read_table(spark, folder, "model_specs").where(F.col("algorithm") == "linear_sgd")
    out = []
    for r in specs.select("spec_id", "iterations", "step_size", "tol").collect():
        out.append(
            dict(
                spec_id=int(r["spec_id"]),
                iterations=int(r["iterations"] if r["iterations"] is not None else LINEAR_DEFAULTS["iterations"]),
                step_size=float(r["step_size"] if r["step_size"] is not None else LINEAR_DEFAULTS["step_size"]),
                tol=float(r["tol"] if r["tol"] is not None else LINEAR_DEFAULTS["tol"]),
            )
        )
    return out


def linear_divergence_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored linear setting: start and end training error, and whether it diverged.

    One moments pass serves every setting.
    """
    m = linear.moments(train_points(spark, folder), rating_xs())
    specs = resolved_linear_specs(spark, folder)
    models = [linear.descend(m, s["iterations"], s["step_size"], s["tol"]) for s in specs]
    ends = [linear.quadratic_mse(m, model.weights) for model in models]
    rows = [
        (s["spec_id"], mod.iterations_run, m.yy, end, bool(end > m.yy))
        for s, mod, end in zip(specs, models, ends)
    ]
    schema = StructType(
        [
            StructField("spec_id", LongType(), False),
            StructField("iterations_run", IntegerType(), False),
            StructField("start_mse", DoubleType(), False),
            StructField("end_mse", DoubleType(), False),
            StructField("diverged", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def fit_least_squares_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact no-intercept least-squares weights and their training error."""
    m = linear.moments(train_points(spark, folder), rating_xs())
    w = linear.least_squares(m)
    mse = linear.quadratic_mse(m, w)
    rows = [(i, float(wi), mse) for i, wi in enumerate(w)]
    return spark.createDataFrame(rows, "feature_index int, weight double, training_mse double")


def predict_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout points scored with the diverging fit's weights (values near 1e10 expected)."""
    model = fit_rating_weights(spark, folder, DIVERGING)
    scored = linear.predict_linear(holdout_points(spark, folder), rating_xs(), model.weights)
    return scored.select("line_id", "label", "prediction")
