"""Gradient-descent linear fits against a row-wise recurrence, MLlib and least squares."""

from __future__ import annotations

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.operators import linear

def xs():
    return [F.col("f0"), F.col("f1"), F.col("f2")]

def _rowwise(x, y, iterations, step, tol):
    """The update computed point by point, as a per-step gradient pass would."""
    w = np.zeros(x.shape[1])
    t_run = 0
    for t in range(1, iterations + 1):
        grad = (x * ((x @ w) - y)[:, None]).mean(axis=0)
        nxt = w - step / math.sqrt(t) * grad
        t_run = t
        done = t >= 2 and np.linalg.norm(nxt - w) < tol * max(np.linalg.norm(nxt), 1.0)
        w = nxt
        if done:
            break
    return w, t_run

@pytest.fixture(scope="module")
def points(spark, sf001):
    from reelfit.plans.inputs import train_points

    return train_points(spark, sf001).cache()

@pytest.mark.parametrize("iterations, step", [(5, 1.0), (100, 1e-8), (5, 0.005), (100, 0.005)])
def test_matches_rowwise_recurrence(points, iterations, step):
    pdf = points.select("f0", "f1", "f2", "label").toPandas()
    x, y = pdf[["f0", "f1", "f2"]].to_numpy(), pdf["label"].to_numpy()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        model = linear.fit_linear_gd(points, xs(), iterations=iterations, step_size=step, tol=1e-3)
    w, t = _rowwise(x, y, iterations, step, 1e-3)
    assert model.iterations_run == t
    assert np.allclose(model.weights, w, rtol=1e-9, atol=1e-15)

def test_diverging_setting_warns_and_grows(points):
    with pytest.warns(RuntimeWarning, match="diverged"):
        model = linear.fit_linear_gd(points, xs(), iterations=5, step_size=1.0)
    assert np.all(np.abs(model.weights) > 1e8)

def test_matches_mllib_sgd_trainer(spark, points):
    mllib = pytest.importorskip("pyspark.mllib.regression")
    from pyspark.mllib.regression import LabeledPoint

    rdd = points.select("label", "f0", "f1", "f2").rdd.map(lambda r: LabeledPoint(r[0], [r[1], r[2], r[3]]))
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        ref = mllib.LinearRegressionWithSGD.train(rdd, iterations=5, step=0.005, miniBatchFraction=1.0)
        ours = linear.fit_linear_gd(points, xs(), iterations=5, step_size=0.005)
    assert np.allclose(ours.weights, np.array(ref.weights), rtol=1e-9)

def test_stable_fit_beats_zero_and_least_squares_is_lower_bound(spark, sf001, points):
    from reelfit.plans.linear import STABLE

    m = linear.moments(points, xs())
    stable = linear.descend(m, **STABLE)
    exact = linear.least_squares(m)
    errs = linear.squared_error_means(points, xs(), [np.zeros(3), stable.weights, exact])
    assert errs[1] < errs[0] == pytest.approx(m.yy)
    assert errs[2] <= errs[1] + 1e-12
    assert linear.quadratic_mse(m, stable.weights) == pytest.approx(errs[1], rel=1e-9)

def test_wide_vectors_match_rowwise_recurrence(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 40))
    y = x @ rng.normal(size=40)
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)], "label double, features array<double>")
    xs = linear.feature_columns(df, "features", 40)
    model = linear.fit_linear_gd(df, xs, iterations=20, step_size=0.1, tol=1e-6, warn_divergence=False)
    w, t = _rowwise(x, y, 20, 0.1, 1e-6)
    assert model.iterations_run == t
    assert np.allclose(model.weights, w, rtol=1e-9)

def test_vector_fit_zeroes_last_weight(spark, sf001):
    from reelfit.plans.linear import fit_linear_gd_vectors, training_error_linear_vectors

    rows = fit_linear_gd_vectors(spark, sf001).orderBy("feature_index").collect()
    assert [r["feature_index"] for r in rows] == list(range(8))
    assert rows[7]["weight"] == 0.0
    err = training_error_linear_vectors(spark, sf001).first()
    assert err["n_rows"] > 0 and err["iterations_run"] == rows[0]["iterations_run"]

def test_loss_trace_and_divergence_check(spark, sf001, points):
    from reelfit.plans.linear import linear_divergence_check, linear_gd_loss_trace

    trace = linear_gd_loss_trace(spark, sf001).orderBy("iteration").collect()
    yy = points.agg(F.avg(F.col("label") * F.col("label"))).first()[0]
    assert trace[0]["weight_norm"] == 0.0 and trace[0]["training_mse"] == pytest.approx(yy)
    assert trace[-1]["training_mse"] > trace[0]["training_mse"]
    checks = {r["spec_id"]: r for r in linear_divergence_check(spark, sf001).collect()}
    assert all(r["start_mse"] == pytest.approx(yy) for r in checks.values())
    assert any(r["diverged"] for r in checks.values()) and not all(r["diverged"] for r in checks.values())
