"""Drift between months, feature sets, blends and stored models, against plain numpy and reference SQL."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from reelfit.plans import combinations as combined
from reelfit.plans import drift, stored_models
from reelfit.plans.evaluation import resolve_specs


def test_month_gaps_match_sql(spark, sf001):
    assert_same(drift.crawl_month_drift(spark, sf001), duck(sf001), drift.MONTHLY_DISTRIBUTION_GAPS_SQL, rel=1e-9)


def test_month_gaps_match_sql_on_odd_rows(spark, odd):
    assert_same(drift.crawl_month_drift(spark, odd), duck(odd), drift.MONTHLY_DISTRIBUTION_GAPS_SQL, rel=1e-9)


def test_gaps_of_small_samples(spark):
    rng = np.random.default_rng(2)
    rows = [(name, date(2020, m, 1), float(v)) for name in "ab" for m in (1, 2, 4, 7) for v in rng.integers(0, 9, 30) + (m if name == "b" else 0)]
    rows += [("a", date(2020, 1, 1), float("nan")), ("a", None, 1.0), ("a", date(2020, 2, 1), None), ("b", date(2020, 7, 1), float("inf")), ("once", date(2020, 7, 1), 1.0)]
    got = {(r["name"], r["month"]): r for r in drift.distribution_gaps(spark.createDataFrame(rows, "name string, month date, value double")).collect()}
    assert len(got) == 6
    rows = [r for r in rows if None not in r and r[2] == r[2]]
    for (name, month), r in got.items():
        new = np.array([v for n, m, v in rows if n == name and m == month])
        old = np.array([v for n, m, v in rows if n == name and m < month])
        gap = max(abs((new <= x).mean() - (old <= x).mean()) for x in [*new, *old])
        assert (r["n_month"], r["n_before"]) == (len(new), len(old)) and r["gap"] == pytest.approx(gap, abs=1e-12)


def test_gaps_of_no_rows(spark):
    assert drift.distribution_gaps(spark.createDataFrame([], "name string, month date, value double")).count() == 0


def test_feature_sets_match_direct_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (90, 4)) * [1, 1000, 1, 1]
    x[:, 3] = 2 * x[:, 0]  # depends on another feature, so that the shortest weights matter
    y = x @ [1, 0.002, 0, 0] + rng.normal(0, 0.3, 90)
    points = spark.createDataFrame([(i, float(y[i]), x[i].tolist()) for i in range(90)], "line_id long, label double, features array<double>")
    got = {r["features"]: r for r in combined.feature_set_errors(points, 4).collect()}
    assert len(got) == 15
    fold = np.arange(90) % 3
    for size in range(1, 5):
        for chosen in map(list, combinations(range(4), size)):
            errors = np.zeros(90)
            for k in range(3):
                w = np.linalg.lstsq(x[fold != k][:, chosen], y[fold != k], rcond=1e-10)[0]
                errors[fold == k] = (x[fold == k][:, chosen] @ w - y[fold == k]) ** 2
            w = np.linalg.lstsq(x[:, chosen], y, rcond=1e-10)[0]
            row = got[",".join(map(str, chosen))]
            assert row["cv_mse"] == pytest.approx(errors.mean(), rel=1e-8)
            assert row["training_mse"] == pytest.approx(((x[:, chosen] @ w - y) ** 2).mean(), rel=1e-8)
    assert [f for f, r in got.items() if r["chosen"]] in (["0,1"], ["1,3"], ["0,1,2"])


def test_vector_features_obey_their_law(spark, sf0001):
    rows = {frozenset(r["features"].split(",")): r for r in combined.select_vector_features(spark, sf0001).collect()}
    assert len(rows) == 255 and sum(r["chosen"] for r in rows.values()) == 1
    for features, r in rows.items():
        for more in set("01234567") - features:
            assert rows[features | {more}]["training_mse"] <= r["training_mse"] * (1 + 1e-9)


def _points(spark, n: int = 120):
    rng = np.random.default_rng(9)
    x = rng.uniform(0, 1, (n, 3))
    y = 5 * x[:, 0] ** 2 + x[:, 1] + rng.normal(0, 0.1, n)
    return spark.createDataFrame([(i, float(y[i]), *map(float, x[i])) for i in range(n)], "line_id long, label double, f0 double, f1 double, f2 double")


def test_blend_is_at_least_as_good_as_its_members(spark):
    points = _points(spark)
    members = {"linear_sgd": dict(iterations=20, step_size=0.5), "isotonic": {}}
    rows = {r["model"]: r for r in combined.blend_errors(points, points.where("line_id < 40"), members).collect()}
    assert set(rows) == {"LR", "IS", "BLEND"} and rows["BLEND"]["weight"] is None
    assert rows["BLEND"]["fold_mse"] <= min(rows["LR"]["fold_mse"], rows["IS"]["fold_mse"])
    fewer = {r["model"]: r for r in combined.blend_errors(points, points.where("line_id < 10"), members).collect()}
    for model, r in rows.items():
        assert fewer[model]["fold_mse"] == pytest.approx(r["fold_mse"]) and fewer[model]["weight"] == pytest.approx(r["weight"])


def test_stored_models_score_alike_later(spark, tmp_path):
    points, store = _points(spark), str(tmp_path / "store")
    names = "spec_id long, tag string, algorithm string, iterations int, step_size double, tol double, max_depth int, max_bins int, num_trees int, " \
            "learning_rate double, increasing boolean, feature_index int, zero_last boolean, seed long"
    kinds = ["linear_sgd", "decision_tree", "boosted_trees", "random_forest", "isotonic"]
    specs = resolve_specs(spark.createDataFrame([(i, "same tag", a, 2, *[None] * 10) for i, a in enumerate(kinds)], names)).orderBy("spec_id").collect()
    stored_models.store_models(points, specs, store)
    read = lambda: {(r["spec_id"], r["line_id"]): r["prediction"] for r in stored_models.score_from_store(points, store).collect()}
    first = read()
    assert len(first) == 5 * 120 and first == read()
    stored_models.store_models(points.withColumn("label", F.col("label") + 100), specs[1:2], store)
    second = read()
    assert all((second[k] > 90) if k[0] == 1 else second[k] == v for k, v in first.items())
    assert stored_models.score_from_store(points, store, [4]).count() == 120
