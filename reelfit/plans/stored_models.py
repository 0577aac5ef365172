"""Fitted models kept in the shared folder, and scoring from there without the training data.

A store has one entry for each stored setting: what kind of model it is and in
which folder it lies. A fit writes its model to a new folder first and then
replaces the entry, so whoever scores meanwhile finds a whole model, and the
entries of other settings stay. Folders of replaced models are left for the
store's owner to clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelfit.config import table_dir
from reelfit.operators import isotonic, linear, trees
from reelfit.operators.parsing import FEATURES
from reelfit.plans.evaluation import SPEC_SETTINGS, resolve_model_specs
from reelfit.plans.inputs import holdout_points, tree_points
from reelfit.plans.models import Fitted, fit_model

_TREES = {"decision_tree": DecisionTreeRegressionModel, "boosted_trees": GBTRegressionModel, "random_forest": RandomForestRegressionModel}
_SCORED = ("line_id", "label", "prediction")
_ENTRY = "spec_id long, tag string, algorithm string, feature string, path string"


def _save(spark: SparkSession, fitted: Fitted, path: str) -> None:
    if fitted.algorithm in _TREES:
        fitted.model.write().save(path)
    elif fitted.algorithm == "isotonic":
        fitted.model.knots.write.parquet(path)
    else:
        spark.createDataFrame([([float(w) for w in fitted.model.weights],)], "weights array<double>").write.parquet(path)


def _scorer(spark: SparkSession, entry: Row) -> Callable[[DataFrame], DataFrame]:
    """Adds `prediction` to points, by the model that the entry names."""
    if entry["algorithm"] in _TREES:
        model = _TREES[entry["algorithm"]].load(entry["path"])
        return lambda points: trees.predict_trees(model, points)
    table = spark.read.parquet(entry["path"])
    if entry["algorithm"] == "isotonic":
        return lambda points: isotonic.interpolate(points, entry["feature"], table)
    weights = table.first()["weights"]
    return lambda points: linear.predict_linear(points, [F.col(f) for f in FEATURES], weights)


def store_models(train: DataFrame, specs: Iterable[Row], store: str) -> None:
    """Fit each setting (spec_id, tag, algorithm and its parameters) and put the model into the store under its spec_id."""
    spark, entries = train.sparkSession, []
    with trees.Summaries() as kept:
        for spec in specs:
            settings = {k: spec[k] for k in SPEC_SETTINGS if k != "zero_last" and spec[k] is not None}
            fitted = fit_model(spec["algorithm"], train, settings, kept)
            path = f"{store}/models/{uuid.uuid4().hex}"
            _save(spark, fitted, path)
            entries.append((spec["spec_id"], spec["tag"], spec["algorithm"], fitted.extra.get("feature"), path))
    (
        spark.createDataFrame(entries, _ENTRY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("spec_id").parquet(f"{store}/entries")
    )


def score_from_store(points: DataFrame, store: str, spec_ids: Iterable[int] | None = None) -> DataFrame:
    """Predictions of the stored models (all, or those named) for every point: spec_id, tag, line_id, label, prediction.

    Linear and tree models score a point in one pass together; each isotonic model has a pass of its own.
    """
    spark = points.sparkSession
    entries = spark.read.schema(_ENTRY).parquet(f"{store}/entries")
    if spec_ids is not None:
        entries = entries.where(F.col("spec_id").isin(list(spec_ids)))
    found = entries.orderBy("spec_id").collect()
    together, scores, apart = points, [], []
    for i, entry in enumerate(found):
        named = F.lit(entry["spec_id"]).alias("spec_id"), F.lit(entry["tag"]).alias("tag")
        score = _scorer(spark, entry)
        if entry["algorithm"] == "isotonic":
            apart.append(score(points).select(*named, *_SCORED))
        else:
            together = score(together).withColumnRenamed("prediction", f"by_{i}")
            scores.append(F.struct(*named, F.col(f"by_{i}").alias("prediction")))
    none = F.array().cast("array<struct<spec_id:bigint,tag:string,prediction:double>>")
    first = together.select("line_id", "label", F.inline(F.array(*scores) if scores else none)).select("spec_id", "tag", *_SCORED)
    return reduce(DataFrame.unionByName, apart, first)


def score_with_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored setting fitted once and kept; the holdout films scored from the kept models."""
    store = table_dir(spark, "models", folder)
    specs = resolve_model_specs(spark, folder).orderBy("spec_id").collect()
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_models(train, specs, store)
    finally:
        train.unpersist()
    return score_from_store(holdout_points(spark, folder), store, [s["spec_id"] for s in specs])
