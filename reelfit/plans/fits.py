"""Model-description and scoring jobs for trees, ensembles and isotonic fits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.metrics import mse, r2
from reelfit.operators import isotonic, trees
from reelfit.operators.parsing import FEATURES
from reelfit.plans.inputs import holdout_points, train_points, tree_points
from reelfit.plans.models import HOLDOUT_SETTINGS, Fitted, fit_model


def _fitted(spark: SparkSession, folder: str, algorithm: str) -> Fitted:
    """The standard model; tree learners pass over the points many times, so these are persisted."""
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_model(algorithm, train, HOLDOUT_SETTINGS[algorithm])
    finally:
        train.unpersist()


def _scored(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    fitted = _fitted(spark, folder, algorithm)
    return fitted.score(holdout_points(spark, folder)).select("line_id", "label", "prediction")


# --------------------------------------------------------------------------
# Trees and ensembles
# --------------------------------------------------------------------------


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-5 variance tree, node by node."""
    return trees.describe_tree(spark, _fitted(spark, folder, "decision_tree").model)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The ten boosting rounds: weight, leaves and training error of the partial ensemble."""
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_model("boosted_trees", train, HOLDOUT_SETTINGS["boosted_trees"]).model
        errors = trees.round_errors(model, train)
    finally:
        train.unpersist()
    rows = [
        (i + 1, float(w), int((t.numNodes + 1) // 2), float(e))
        for i, (w, t, e) in enumerate(zip(model.treeWeights, model.trees, errors))
    ]
    return spark.createDataFrame(rows, "round int, tree_weight double, n_leaves int, training_mse double")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty forest trees: node count, depth and leaves of each."""
    model = _fitted(spark, folder, "random_forest").model
    rows = [(i, int(t.numNodes), int(t.depth), int((t.numNodes + 1) // 2)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, n_nodes int, depth int, n_leaves int")


def predict_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout points scored by the depth-5 tree."""
    return _scored(spark, folder, "decision_tree")


def predict_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout points scored by the ten-round boosted ensemble."""
    return _scored(spark, folder, "boosted_trees")


def predict_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout points scored by the twenty-tree forest."""
    return _scored(spark, folder, "random_forest")


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout and training error after each boosting round."""
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_model("boosted_trees", train, HOLDOUT_SETTINGS["boosted_trees"]).model
        train_err = trees.round_errors(model, train)
    finally:
        train.unpersist()
    holdout_err = trees.round_errors(model, holdout_points(spark, folder))
    rows = [(i + 1, float(h), float(t)) for i, (h, t) in enumerate(zip(holdout_err, train_err))]
    return spark.createDataFrame(rows, "round int, holdout_mse double, training_mse double")


# --------------------------------------------------------------------------
# Isotonic
# --------------------------------------------------------------------------


def _isotonic_fit(
    spark: SparkSession, folder: str, feature: str, increasing: bool, points: DataFrame | None = None
) -> isotonic.IsotonicModel:
    points = train_points(spark, folder) if points is None else points
    return isotonic.fit_isotonic(points.select(F.col(feature).alias("feature"), "label"), increasing=increasing)


def fit_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Non-decreasing fit of rating on the first feature: one row per distinct value."""
    return _isotonic_fit(spark, folder, "f0", True).fitted_values()


def fit_isotonic_decreasing(spark: SparkSession, folder: str) -> DataFrame:
    """Non-increasing fit of rating on the second feature: one row per distinct value."""
    return _isotonic_fit(spark, folder, "f1", False).fitted_values()


def predict_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout points scored by interpolating the first-feature isotonic fit."""
    model = _isotonic_fit(spark, folder, "f0", True)
    test = holdout_points(spark, folder).select("line_id", "label", F.col("f0").alias("feature"))
    return model.transform(test, "feature")


def isotonic_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """A non-decreasing isotonic fit per feature and its holdout error."""
    rows = []
    train = train_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for k, feature in enumerate(FEATURES):
            model = _isotonic_fit(spark, folder, feature, True, train)
            test = holdout.select("label", F.col(feature).alias("feature"))
            m = model.transform(test, "feature").agg(
                F.count(F.lit(1)).alias("n"),
                mse("prediction", "label").alias("mse"),
                r2("prediction", "label").alias("r2"),
            ).first()
            rows.append((k, int(m["n"]), m["mse"], m["r2"]))
    finally:
        train.unpersist()
        holdout.unpersist()
    return spark.createDataFrame(rows, "feature_index int, n_test bigint, mse double, r2 double")


def holdout_error_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Isotonic holdout error per holdout source file."""
    model = _isotonic_fit(spark, folder, "f0", True)
    test = holdout_points(spark, folder, keep=("line_id", "path")).select(
        "path", "label", F.col("f0").alias("feature")
    )
    d = F.col("prediction") - F.col("label")
    return (
        model.transform(test, "feature")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_test"), F.avg(d * d).alias("mse"), F.avg(F.abs(d)).alias("mae"))
    )
