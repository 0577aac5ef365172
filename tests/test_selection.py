"""Cross-validation, month-by-month tests and ratings for unrated films."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.plans import selection


@pytest.fixture
def two_models(monkeypatch):
    monkeypatch.setattr(selection, "PREFERENCE", ("decision_tree", "isotonic"))


def test_unrated_films_keep_their_rows(spark, sf0001, two_models):
    films = spark.read.parquet(f"{sf0001}/movie_points.parquet").where("label is null").toPandas().set_index("point_id")
    got = selection.predict_unrated_movies(spark, sf0001).toPandas().set_index("point_id")
    assert sorted(got.index) == sorted(films.index)
    known = films[["f0", "f1", "f2"]].notna().all(axis=1)
    assert (got["prediction"].notna() == known.reindex(got.index)).all()
    assert got["model"].nunique() == 1 and got["holdout_mse"].nunique() == 1
    assert got["prediction"].dropna().between(2.0, 9.7).all()


def test_months_are_tested_on_what_came_before(spark, sf0001, two_models):
    rows = selection.backtest_by_crawl_month(spark, sf0001).toPandas()
    one = rows[rows["model"] == "IS"].sort_values("month")
    assert len(one) > 1 and len(rows) == 2 * len(one)
    assert ((one["n_train"] + one["n_test"]).values[:-1] == one["n_train"].values[1:]).all()
    assert np.allclose(rows["rmse"] ** 2, rows["mse"]) and (rows["mae"] <= rows["rmse"]).all()


def test_folds_are_scored_by_fits_without_them(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, (90, 3))
    y = x @ [1.0, 2.0, 3.0] + rng.normal(0, 0.1, 90)
    points = spark.createDataFrame([(i, float(y[i]), *map(float, x[i])) for i in range(90)], "line_id long, label double, f0 double, f1 double, f2 double")
    (got,) = selection.cross_validated_errors(points, [("linear_sgd", dict(iterations=1, step_size=0.5, tol=1e-3))])
    fold, errors = np.arange(90) % 3, []
    for k in range(3):
        w = 0.5 * (x[fold != k] * y[fold != k, None]).mean(axis=0)
        errors.append(((x[fold == k] @ w - y[fold == k]) ** 2).mean())
    assert got == pytest.approx(np.mean(errors))


def test_each_setting_has_its_report(spark, sf0001, monkeypatch):
    grid = spark.createDataFrame([(7, "LR", 4.0, 2.0, 0.5, 1.5, 3.0), (8, "LR", 9.0, 3.0, None, 2.5, 1.0)],
                                 "spec_id long, tag string, mse double, rmse double, r2 double, mae double, explained_variance double")
    monkeypatch.setattr(selection, "evaluate_spec_grid", lambda *_: grid)
    for _ in range(2):
        report = selection.evaluate_spec_grid_reports(spark, sf0001)
    written = spark.read.text(selection.table_dir(spark, "spec-reports", sf0001)).groupBy("spec_id").agg(F.count("*").alias("n"))
    assert {(r["spec_id"], r["n"]) for r in written.collect()} == {(7, 5), (8, 5)}
    assert report.where("spec_id = 8 and position = 3").first()["line"] == "LR R Squared = NaN"
