"""Tree and ensemble laws, holdout jobs, the spec grid, the scored-table merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plans import plan_text
from reelfit.plans import evaluation, fits
from reelfit.plans.inputs import holdout_points, train_points


def test_tree_description_laws(spark, sf001):
    nodes = {r["node_id"]: r for r in fits.fit_decision_tree(spark, sf001).collect()}
    n_train = train_points(spark, sf001).count()
    assert nodes[1]["n_rows"] == n_train and nodes[1]["depth"] == 0
    leaves = [r for r in nodes.values() if r["is_leaf"]]
    assert len(leaves) <= 32 and sum(r["n_rows"] for r in leaves) == n_train
    for k, r in nodes.items():
        assert r["depth"] <= 5
        if not r["is_leaf"]:
            left, right = nodes[2 * k], nodes[2 * k + 1]
            assert left["n_rows"] + right["n_rows"] == r["n_rows"] and left["n_rows"] > 0 and right["n_rows"] > 0
            assert r["feature"] in (0, 1, 2) and r["threshold"] is not None
            weighted = left["n_rows"] * left["prediction"] + right["n_rows"] * right["prediction"]
            assert weighted == pytest.approx(r["n_rows"] * r["prediction"], rel=1e-9)
        else:
            assert r["feature"] is None and r["threshold"] is None


def test_tree_predictions_are_leaf_means(spark, sf001):
    pred = fits.predict_decision_tree(spark, sf001)
    leaves = {round(r["prediction"], 9) for r in fits.fit_decision_tree(spark, sf001).where("is_leaf").collect()}
    got = {round(r["prediction"], 9) for r in pred.select("prediction").distinct().collect()}
    assert got <= leaves and len(got) <= 32
    assert pred.count() == holdout_points(spark, sf001).count()


def test_boosting_rounds(spark, sf001):
    rounds = fits.fit_boosted_trees(spark, sf001).orderBy("round").collect()
    assert [r["tree_weight"] for r in rounds] == [1.0] + [0.1] * 9
    assert rounds[-1]["training_mse"] <= rounds[0]["training_mse"]
    tree = evaluation.holdout_decision_tree(spark, sf001).first()
    curve = fits.boosting_learning_curve(spark, sf001).orderBy("round").collect()
    # Round 1 of boosting is the depth-5 tree.
    assert curve[0]["holdout_mse"] == pytest.approx(tree["mse"], rel=1e-9)
    boosted = evaluation.holdout_boosted_trees(spark, sf001).first()
    assert curve[-1]["holdout_mse"] == pytest.approx(boosted["mse"], rel=1e-9)


def test_forest_shapes_and_range(spark, sf001):
    trees = fits.fit_random_forest(spark, sf001).collect()
    assert len(trees) == 20
    assert all(t["n_nodes"] <= 63 and t["depth"] <= 5 and t["n_leaves"] == (t["n_nodes"] + 1) // 2 for t in trees)
    lo, hi = train_points(spark, sf001).agg(F.min("label"), F.max("label")).first()
    p = fits.predict_random_forest(spark, sf001).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_compare_models_laws(spark, sf0001):
    rows = {r["model"]: r for r in evaluation.compare_models(spark, sf0001).collect()}
    assert set(rows) == {"LR", "DT", "GBDT", "IS", "RFM"}
    assert len({(r["n_train"], r["n_test"]) for r in rows.values()}) == 1
    for r in rows.values():
        assert r["rmse"] ** 2 == pytest.approx(r["mse"], rel=1e-9)
        assert r["mae"] <= r["rmse"] * (1 + 1e-12)
        assert r["r2"] <= 1
    assert rows["IS"]["mse"] == pytest.approx(evaluation.holdout_isotonic(spark, sf0001).first()["mse"], rel=1e-12)


def test_spec_grid_covers_every_spec(spark, sf0001):
    specs = evaluation.resolve_model_specs(spark, sf0001)
    grid = evaluation.evaluate_spec_grid(spark, sf0001)
    assert sorted(r[0] for r in grid.select("spec_id").collect()) == sorted(r[0] for r in specs.select("spec_id").collect())
    for r in grid.collect():
        assert r["rmse"] ** 2 == pytest.approx(r["mse"], rel=1e-9)


def test_merge_replaces_one_model(spark, scratch):
    table = f"{scratch}/scored"
    a = spark.createDataFrame([("LR", 1, 5.0, 1.0), ("LR", 2, 6.0, 2.0)], "model string, line_id bigint, label double, prediction double")
    b = spark.createDataFrame([("DT", 1, 5.0, 4.0)], "model string, line_id bigint, label double, prediction double")
    evaluation.merge_predictions(a, table)
    evaluation.merge_predictions(b, table)
    again = spark.createDataFrame([("LR", 1, 5.0, 9.0)], "model string, line_id bigint, label double, prediction double")
    evaluation.merge_predictions(again, table)
    got = sorted((r["model"], r["line_id"], r["prediction"]) for r in spark.read.parquet(table).collect())
    assert got == [("DT", 1, 4.0), ("LR", 1, 9.0)]


def test_scoring_does_not_shuffle_the_holdout(spark, sf001):
    from reelfit.plans.models import HOLDOUT_SETTINGS, fit_model

    train = train_points(spark, sf001)
    test = holdout_points(spark, sf001)
    for algorithm in ("linear_sgd", "decision_tree"):
        scored = fit_model(algorithm, train, HOLDOUT_SETTINGS[algorithm]).score(test)
        assert "Exchange" not in plan_text(scored)


def test_table_comparison_agrees_with_single_runs(spark, sf0001):
    rows = {r["model"]: r for r in evaluation.compare_models_from_table(spark, sf0001).collect()}
    assert set(rows) == {"LR", "DT", "GBDT", "IS", "RFM"}
    single = evaluation.holdout_isotonic_from_table(spark, sf0001).first()
    assert rows["IS"]["mse"] == pytest.approx(single["mse"], rel=1e-12)
    assert rows["IS"]["n_train"] == single["n_train"] and rows["IS"]["n_test"] == single["n_test"]


def test_trees_do_not_depend_on_input_layout(spark, sf001):
    from reelfit.operators import trees
    from reelfit.operators.parsing import training_points
    from reelfit.sources.tables import read_table

    lines = read_table(spark, sf001, "train_lines")
    shuffled = lines.repartition(5, "path")
    a = trees.describe_tree(spark, trees.fit_decision_tree(training_points(lines))).collect()
    b = trees.describe_tree(spark, trees.fit_decision_tree(training_points(shuffled))).collect()
    assert a == b


def test_scored_table_and_gaps_agree_with_single_queries(spark, sf0001):
    from reelfit.plans import linear

    table = evaluation.upsert_holdout_predictions(spark, sf0001)
    assert table.count() == 5 * holdout_points(spark, sf0001).count()
    assert table.groupBy("model", "line_id").count().where("count > 1").count() == 0
    lr = {r["line_id"]: r["prediction"] for r in table.where("model = 'LR'").collect()}
    want = {r["line_id"]: r["prediction"] for r in linear.predict_linear(spark, sf0001).collect()}
    assert lr.keys() == want.keys()
    assert all(lr[k] == pytest.approx(want[k], rel=1e-9) for k in want)
    iso = {r["line_id"]: r["prediction"] for r in table.where("model = 'IS'").collect()}
    want = {r["line_id"]: r["prediction"] for r in fits.predict_isotonic(spark, sf0001).collect()}
    assert all(iso[k] == pytest.approx(want[k], abs=1e-12) for k in want)
    gaps = {r["model"]: r for r in evaluation.train_vs_holdout_error(spark, sf0001).collect()}
    for r in gaps.values():
        assert r["gap"] == pytest.approx(r["holdout_mse"] - r["training_mse"])
    assert gaps["IS"]["holdout_mse"] == pytest.approx(evaluation.holdout_isotonic(spark, sf0001).first()["mse"], rel=1e-12)


def test_scored_points_give_the_reported_errors(spark, sf0001):
    d = F.col("prediction") - F.col("label")
    for score, holdout in (
        (fits.predict_boosted_trees, evaluation.holdout_boosted_trees),
        (fits.predict_random_forest, evaluation.holdout_random_forest),
    ):
        n, mse, mae = score(spark, sf0001).agg(F.count("*"), F.avg(d * d), F.avg(F.abs(d))).first()
        run = holdout(spark, sf0001).first()
        assert run["n_test"] == n
        assert (run["mse"], run["mae"]) == (pytest.approx(mse, rel=1e-9), pytest.approx(mae, rel=1e-9))


def test_table_tree_metrics_from_its_leaves(spark, sf0001):
    from reelfit.operators import trees
    from reelfit.sources.tables import read_table

    points = read_table(spark, sf0001, "movie_points").dropna(subset=["label", "f0", "f1", "f2", "is_test"])
    train = points.where("NOT is_test").select("point_id", "label", "f0", "f1", "f2", "is_test")
    nodes = {r["node_id"]: r for r in trees.describe_tree(spark, trees.fit_decision_tree(train)).collect()}
    errors = []
    for r in points.where("is_test").collect():
        node = nodes[1]
        while not node["is_leaf"]:
            right = r[f"f{node['feature']}"] > node["threshold"]
            node = nodes[2 * node["node_id"] + right]
        errors.append(node["prediction"] - r["label"])
    run = evaluation.holdout_decision_tree_from_table(spark, sf0001).first()
    assert (run["n_train"], run["n_test"]) == (train.count(), len(errors))
    assert run["mse"] == pytest.approx(sum(e * e for e in errors) / len(errors), rel=1e-9)
    assert run["mae"] == pytest.approx(sum(map(abs, errors)) / len(errors), rel=1e-9)


def test_spec_grid_fixed_rows_match_single_runs(spark, sf0001):
    grid = {r["spec_id"]: r for r in evaluation.evaluate_spec_grid(spark, sf0001).collect()}
    specs = {r["spec_id"]: r for r in evaluation.resolve_model_specs(spark, sf0001).collect()}
    iso = {r["feature_index"]: r for r in fits.isotonic_by_feature(spark, sf0001).collect()}
    diverging = evaluation.holdout_linear_sgd(spark, sf0001).first()
    for spec_id, s in specs.items():
        row = grid[spec_id]
        if s["algorithm"] == "isotonic" and s["increasing"]:
            assert row["mse"] == pytest.approx(iso[s["feature_index"]]["mse"], rel=1e-12)
        if s["algorithm"] == "linear_sgd" and (s["iterations"], s["step_size"]) == (5, 1.0):
            assert row["mse"] == pytest.approx(diverging["mse"], rel=1e-9)


def test_accepted_lines_go_on_without_their_text(spark, scratch):
    from reelfit.plans.evaluation import _parsed_once

    rows = [(1, "p", 1, "1 2 3 4"), (1, "p", 1, "1 2 3 4"), (2, "p", 2, "no number"), (3, "p", 3, None)]
    spark.createDataFrame(rows, "line_id long, path string, line_no long, value string").write.parquet(f"{scratch}/train_lines.parquet")
    lines = _parsed_once(spark, scratch, "train_lines", f"{scratch}/out", repeats=True)
    got = sorted((r.line_id, r.value, r.label, r.reason) for r in lines.collect())
    lines.unpersist()
    assert got == [(1, None, 1.0, None), (2, "no number", None, "too_few_tokens"), (3, None, None, "null")]
    aside = spark.read.parquet(f"{scratch}/out/quarantine/train_lines").collect()
    assert sorted((r.line_id, r.value) for r in aside) == [(2, "no number"), (3, None)]


def test_trees_of_many_points_are_fitted_on_their_bins(spark, monkeypatch):
    from reelfit.operators import trees

    features = ("f0", "f1")
    points = spark.range(3000).select(
        "id", (F.col("id") % 4).cast("double").alias("f0"), (F.floor(F.col("id") / 4) % 3 / 2).alias("f1"),
        (F.col("id") % 4 * 1.5 + F.floor(F.col("id") / 4) % 3 * F.col("id") % 7).alias("label"),
    )
    fitted_rows, with_vector = [], trees.with_vector

    def counted(rows, names):
        fitted_rows.append(rows.count())
        return with_vector(rows, names)

    monkeypatch.setattr(trees, "with_vector", counted)
    for fit, settings in ((trees.fit_decision_tree, {}), (trees.fit_boosted_trees, {"iterations": 3})):
        binned = fit(points, features, max_depth=2, max_bins=4, **settings)
        assert fitted_rows.pop() == 12
        # With more bins than values there are fewer points than combinations, and all are read.
        plain = fit(points, features, max_depth=2, max_bins=64, **settings)
        assert fitted_rows.pop() == 3000
        both = trees.predict_trees(binned, points.limit(50), features).withColumnRenamed("prediction", "of_bins")
        for r in trees.predict_trees(plain, both, features).collect():
            assert r.of_bins == pytest.approx(r.prediction, rel=1e-9)
        fitted_rows.clear()
    tree = trees.fit_decision_tree(points, features, max_depth=2, max_bins=4)
    assert trees.describe_tree(spark, tree).where("node_id = 1").first()["n_rows"] == 3000


def test_bins_of_continuous_features_hold_about_equally_many_points(spark):
    from reelfit.operators import trees

    points = spark.range(20_000).select("id", (F.rand(3) ** 3).alias("f0"), F.lit(1.0).alias("f1"), F.rand(4).alias("label"))
    rows = trees._by_bins(points, ("f0", "f1"), "label", 16, 20_000).toPandas()
    assert len(rows) == 16 and rows[trees._WEIGHT].sum() == 20_000 and rows[trees._WEIGHT].max() < 2 * 20_000 / 16


def test_forest_draws_from_small_groups_that_hold_every_point(spark, monkeypatch):
    from reelfit.operators import trees

    points = spark.range(20_000).select("id", (F.rand(3) ** 3).alias("f0"), F.rand(5).alias("f1")).withColumn("label", F.col("f0") + F.col("f1")).persist()
    fitted, with_vector = [], trees.with_vector

    def seen(rows, names):
        fitted.append(rows.select("label", trees._WEIGHT).toPandas())
        return with_vector(rows, names)

    monkeypatch.setattr(trees, "FOREST_GROUPS", 2_000)
    monkeypatch.setattr(trees, "with_vector", seen)
    model = trees.fit_random_forest(points, ("f0", "f1"), num_trees=5, max_bins=8)
    monkeypatch.undo()
    rows, = fitted
    weight = rows[trees._WEIGHT]
    assert 1_500 < len(rows) <= 2_000 + 8 * 8
    assert weight.sum() == 20_000 and weight.max() < 50
    assert (weight * rows["label"]).sum() == pytest.approx(points.agg(F.sum("label")).first()[0], rel=1e-9)
    assert len(model.trees) == 5
    error = trees.predict_trees(model, points, ("f0", "f1")).agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]
    assert error < points.agg(F.var_pop("label")).first()[0] / 4
    points.unpersist()


def test_fits_on_the_same_points_sum_them_once(spark, monkeypatch):
    from reelfit.operators import trees

    points = spark.range(20_000).select(
        (F.col("id") % 97).cast("double").alias("f0"), (F.col("id") % 89).cast("double").alias("f1"), (F.col("id") % 7).cast("double").alias("label")
    )
    summed, by_bins = [], trees._by_bins
    monkeypatch.setattr(trees, "_by_bins", lambda *args: summed.append(args[3]) or by_bins(*args))
    features = ("f0", "f1")
    with trees.Summaries() as kept:
        shallow = trees.fit_decision_tree(points, features, max_depth=3, max_bins=16, kept=kept)
        trees.fit_boosted_trees(points, features, iterations=2, max_bins=16, kept=kept)
        deep = trees.fit_decision_tree(points, features, max_depth=4, max_bins=32, kept=kept)
        assert summed == [16, 32]
    assert not any(rows.is_cached for rows in kept.rows.values())
    for model, settings in ((shallow, {"max_depth": 3, "max_bins": 16}), (deep, {"max_depth": 4, "max_bins": 32})):
        assert model.toDebugString.split("\n", 1)[1] == trees.fit_decision_tree(points, features, **settings).toDebugString.split("\n", 1)[1]
