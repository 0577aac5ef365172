"""Choosing regressors and putting them to use: cross-validation, tests month by month, ratings for unrated films."""

from __future__ import annotations

from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.config import table_dir
from reelfit.functions.metrics import METRIC_NAMES
from reelfit.operators.parsing import FEATURES
from reelfit.operators.reports import metrics_report, write_lines
from reelfit.operators.trees import Summaries
from reelfit.plans.evaluation import SPEC_SETTINGS, evaluate_holdout, evaluate_spec_grid, resolve_model_specs
from reelfit.plans.inputs import holdout_points, tree_points
from reelfit.plans.models import HOLDOUT_SETTINGS
from reelfit.sources.tables import read_table

# The standard regressors; the first of equally good ones is preferred.
PREFERENCE = ("linear_sgd", "decision_tree", "boosted_trees", "isotonic", "random_forest")
FOLDS = 3


def _complete(*columns: str) -> Column:
    """All columns hold numbers."""
    usable = F.lit(True)
    for c in columns:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    return usable


def evaluate_spec_grid_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics report per stored setting, each in its own ``spec_id=`` folder; a rerun replaces them."""
    report = metrics_report(evaluate_spec_grid(spark, folder), "tag", keys=("spec_id", "tag"))
    write_lines(report, table_dir(spark, "spec-reports", folder), by=["spec_id"], order=["position"])
    return report


def predict_unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Films without a rating, scored by the regressor with the least holdout error.

    A film with an unknown feature keeps its row, with a null prediction.
    """
    points = read_table(spark, folder, "movie_points")
    rated = points.where(_complete("label", *FEATURES)).select("point_id", "label", *FEATURES, "is_test")
    train = rated.where(~F.col("is_test")).persist(StorageLevel.MEMORY_AND_DISK)
    test = rated.where("is_test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        runs = [evaluate_holdout(train, test, a, HOLDOUT_SETTINGS[a], n_train=n_train) for a in PREFERENCE]
    finally:
        train.unpersist()
        test.unpersist()
    best = min(runs, key=lambda run: run.metrics["mse"])
    usable = F.col("_usable")
    unrated = points.where(F.col("label").isNull()).select("point_id", *FEATURES, _complete(*FEATURES).alias("_usable"))
    filled = unrated.withColumns({f: F.when(usable, F.col(f)).otherwise(0.0) for f in FEATURES})
    return best.fitted.score(filled).select(
        "point_id", F.lit(best.fitted.tag).alias("model"), F.lit(best.metrics["mse"]).alias("holdout_mse"),
        F.when(usable, F.col("prediction")).alias("prediction"),
    )


def backtest_by_crawl_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five regressors fitted on the films crawled before a UTC month, tested on those of the month."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("crawled_at") / 86_400_000_000).cast("int"))
    points = (
        read_table(spark, folder, "movie_points").where(_complete("label", *FEATURES))
        .select("point_id", "label", *FEATURES, F.trunc(day, "month").alias("month")).persist(StorageLevel.MEMORY_AND_DISK)
    )
    rows, n_train = [], 0
    try:
        for month, n_test in points.groupBy("month").count().orderBy("month").collect():
            if n_train:
                train = points.where(F.col("month") < F.lit(month)).persist(StorageLevel.MEMORY_AND_DISK)
                test = points.where(F.col("month") == F.lit(month))
                for a in PREFERENCE:
                    rows.append((month, *evaluate_holdout(train, test, a, HOLDOUT_SETTINGS[a], n_train=n_train).row()))
                train.unpersist()
            n_train += n_test
    finally:
        points.unpersist()
    metrics = ", ".join(f"{m} double" for m in METRIC_NAMES)
    return spark.createDataFrame(rows, f"month date, model string, n_train bigint, n_test bigint, {metrics}")


def cross_validated_errors(train: DataFrame, candidates: list[tuple[str, dict[str, Any]]], key: str = "line_id") -> list[float]:
    """Mean squared error of each (algorithm, settings), averaged over folds by remainder of ``key``."""
    totals = [0.0] * len(candidates)
    fold = F.pmod(F.col(key), F.lit(FOLDS))
    for k in range(FOLDS):
        rest = train.where(fold != k).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = rest.count()
            with Summaries(n) as kept:
                for i, (algorithm, settings) in enumerate(candidates):
                    totals[i] += evaluate_holdout(rest, train.where(fold == k), algorithm, settings, n_train=n, kept=kept).metrics["mse"]
        finally:
            rest.unpersist()
    return [total / FOLDS for total in totals]


def select_model_by_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored setting with its cross-validated error; the best is refitted and measured on the holdout."""
    specs = resolve_model_specs(spark, folder).orderBy("spec_id").collect()
    used = [name for name in SPEC_SETTINGS if name != "zero_last"]
    candidates = [(s["algorithm"], {k: s[k] for k in used if s[k] is not None}) for s in specs]
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        errors = cross_validated_errors(train, candidates)
        best = min(range(len(specs)), key=errors.__getitem__)
        final = evaluate_holdout(train, holdout_points(spark, folder), *candidates[best]).metrics
    finally:
        train.unpersist()
    rows = [
        (s["spec_id"], s["tag"], errors[i], i == best, *((final["mse"], final["r2"]) if i == best else (None, None)))
        for i, s in enumerate(specs)
    ]
    return spark.createDataFrame(rows, "spec_id bigint, tag string, cv_mse double, chosen boolean, holdout_mse double, holdout_r2 double")
