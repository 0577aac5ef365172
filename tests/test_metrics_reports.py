"""Metrics against hand values and Spark's evaluator; report line rendering."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from reelfit.functions.metrics import regression_metrics
from reelfit.functions.numbers import java_texts, six_decimal_texts
from reelfit.operators.reports import metrics_report, prediction_report, training_error_line, write_lines

PAIRS = [(2.0, 1.0), (2.0, 2.0), (4.0, 3.0), (6.0, 6.0)]


def test_hand_checked_metrics(spark):
    df = spark.createDataFrame(PAIRS, "prediction double, label double")
    m = regression_metrics(df).first()
    assert m["n"] == 4
    assert m["mse"] == pytest.approx(0.5)
    assert m["rmse"] == pytest.approx(0.707107, abs=1e-6)
    assert m["r2"] == pytest.approx(0.857143, abs=1e-6)
    assert m["mae"] == pytest.approx(0.5)
    assert m["explained_variance"] == pytest.approx(3.0)


def test_metrics_match_spark_evaluator(spark, sf001):
    from reelfit.plans.fits import predict_decision_tree

    scored = predict_decision_tree(spark, sf001).cache()
    ours = regression_metrics(scored).first()
    for name, key in (("mse", "mse"), ("rmse", "rmse"), ("r2", "r2"), ("mae", "mae"), ("var", "explained_variance")):
        ev = RegressionEvaluator(metricName=name, predictionCol="prediction", labelCol="label").evaluate(scored)
        assert ours[key] == pytest.approx(ev, rel=1e-9)
    assert ours["mae"] <= ours["rmse"]
    assert ours["rmse"] ** 2 == pytest.approx(ours["mse"])
    scored.unpersist()


def test_constant_labels_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 1.0), (3.0, None)], "prediction double, label double")
    m = regression_metrics(df).first()
    assert m["n"] == 2 and m["r2"] is None
    assert m["mse"] == pytest.approx((16 + 9) / 2)


@pytest.mark.parametrize(
    "x, text",
    [
        (7.0, "7.0"),
        (6.862970375527686, "6.862970375527686"),
        (6.4147657959816e10, "6.4147657959816E10"),
        (1.0e-4, "1.0E-4"),
        (0.001, "0.001"),
        (1.0e7, "1.0E7"),
        (9999999.5, "9999999.5"),
        (8.41e21, "8.41E21"),
        (-2.5, "-2.5"),
        (0.0, "0.0"),
    ],
)
def test_java_double_text(x, text):
    assert java_texts(pa.array([x], pa.float64())).to_pylist() == [text]
    assert float(text) == x


def test_java_double_text_reads_back():
    # Made-up doubles of every size, drawn as bit patterns.
    drawn = np.random.default_rng(7).integers(0, 2**64, 50_000, dtype=np.uint64).view(np.float64)
    drawn = drawn[np.isfinite(drawn)]
    texts = java_texts(pa.array(drawn)).to_pylist()
    assert [float(t) for t in texts] == drawn.tolist()
    digits = lambda t: re.sub(r"[eE].*|[-.]", "", t).strip("0")
    assert [digits(t) for t in texts] == [digits(repr(x)) for x in drawn.tolist()]


@pytest.mark.parametrize(
    "x, text",
    [
        (4.1149220217295465e21, "4114922021729546500000.000000"),
        (0.0078125, "0.007813"),
        (0.855746, "0.855746"),
        (-3.1046320007844725e21, "-3104632000784472500000.000000"),
        (float("nan"), "NaN"),
    ],
)
def test_six_decimals(x, text):
    assert six_decimal_texts(pa.array([x], pa.float64())).to_pylist() == [text]


def test_six_decimals_match_exact_rounding():
    # Made-up doubles of every size, drawn as bit patterns, and shorter ones near ties.
    rng = np.random.default_rng(8)
    drawn = rng.integers(0, 2**64, 20_000, dtype=np.uint64).view(np.float64)
    drawn = np.concatenate([drawn[np.isfinite(drawn)], rng.integers(-(10**9), 10**9, 20_000) / 10.0 ** rng.integers(0, 10, 20_000), [-1e-9, 5e-7, -5e-7, 1e17, 99999999999999984.0]])
    with localcontext() as context:
        context.prec = 400
        exact = [f"{Decimal(repr(x)).quantize(Decimal('0.000001'), rounding=ROUND_HALF_UP):f}" for x in drawn.tolist()]
    assert six_decimal_texts(pa.array(drawn)).to_pylist() == exact


def test_report_lines(spark, scratch):
    metrics = spark.createDataFrame(
        [("DT", 0.952388, 0.975904, 0.281441, 0.758522, 0.491929), ("LR", 4.1149220217295465e21, 6.4e10, None, 6.3e10, 1.0)],
        "model string, mse double, rmse double, r2 double, mae double, explained_variance double",
    )
    lines = {(r["model"], r["position"]): r["line"] for r in metrics_report(metrics, "model", keys=("model",)).collect()}
    assert lines[("DT", 1)] == "DT MSE = 0.952388"
    assert lines[("DT", 3)] == "DT R Squared = 0.281441"
    assert lines[("DT", 5)] == "DT Explained Variance = 0.491929"
    assert lines[("LR", 1)] == "LR MSE = 4114922021729546500000.000000"
    assert lines[("LR", 3)] == "LR R Squared = NaN"
    scored = spark.createDataFrame([(1, 6.4147657959816e10, 7.5), (2, 7.0, 6.0)], "k int, prediction double, label double")
    got = {r["k"]: r["line"] for r in prediction_report(scored, keys=("k",)).collect()}
    assert got[1] == "prediction: 6.4147657959816E10 \t actual rating: 7.5"
    assert got[2] == "prediction: 7.0 \t actual rating: 6.0"
    out = write_lines(prediction_report(scored, keys=("k",)), f"{scratch}/pred", order=("k",))
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(got.values())
    mse_line = spark.createDataFrame([(0.5742760702171014,)], "training_mse double").select(training_error_line())
    assert mse_line.first()[0] == "training Mean Squared Error = 0.5742760702171014"


def test_explained_variance_is_not_the_ratio(spark):
    df = spark.createDataFrame([(1e10, 7.0), (2e10, 6.0)], "prediction double, label double")
    m = regression_metrics(df).first()
    assert m["explained_variance"] > 1.0
    assert math.isclose(m["explained_variance"], ((1e10 - 6.5) ** 2 + (2e10 - 6.5) ** 2) / 2, rel_tol=1e-12)


def test_compare_scored_tables(spark):
    from reelfit.functions.metrics import compare_scored

    a = spark.createDataFrame(PAIRS, "prediction double, label double")
    b = spark.createDataFrame([(1.0, 1.0), (3.0, 3.0)], "prediction double, label double")
    rows = {r["model"]: r for r in compare_scored({"A": a, "B": b}).collect()}
    assert rows["A"]["mse"] == pytest.approx(0.5) and rows["A"]["n"] == 4
    assert rows["B"]["mse"] == 0.0 and rows["B"]["r2"] == pytest.approx(1.0)


def test_prediction_report_round_trips(spark, sf001):
    from pyspark.sql import functions as F

    from reelfit.operators.logs import prediction_pair
    from reelfit.plans import run_logs

    lines = run_logs.prediction_report(spark, sf001)
    ok, p, y = prediction_pair(F.col("line"))
    back = {r["log_line_id"]: (r["p"], r["y"]) for r in lines.where(ok).select("log_line_id", p.alias("p"), y.alias("y")).collect()}
    pairs = {r["log_line_id"]: (r["prediction"], r["label"]) for r in run_logs.parse_log_predictions(spark, sf001).collect()}
    assert back == pairs


def test_metrics_report_lines_follow_values(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    from reelfit.plans import run_logs

    metrics = {r["run_id"]: r for r in run_logs.regression_metrics_by_run(spark, sf001).collect()}
    names = ("mse", "rmse", "r2", "mae", "explained_variance")
    titles = ("MSE", "RMSE", "R Squared", "MAE", "Explained Variance")
    rows = run_logs.metrics_report(spark, sf001).collect()
    assert len(rows) == 5 * len(metrics)
    for r in rows:
        m = metrics[r["run_id"]]
        assert r["value"] == m[names[r["position"] - 1]]
        text = f"{Decimal(repr(r['value'])).quantize(Decimal('0.000001'), rounding=ROUND_HALF_UP):f}"
        assert r["line"] == f"{m['tag']} {titles[r['position'] - 1]} = {text}"
