"""Holdout evaluation: fit on training points, score holdout points, measure, report.

``evaluate_holdout`` is the whole workflow of one model run. Training points
are persisted (memory, spilling to disk) for the multi-pass fits and released
afterwards; the scored holdout is persisted only if a prediction report reads it
after the metrics aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reelfit.config import new_output_dir, table_dir
from reelfit.functions.metrics import METRIC_NAMES, regression_metrics
from reelfit.operators.parsing import FEATURES, classify_rating_lines, distinct_by_key
from reelfit.operators.reports import metrics_report, prediction_report, write_lines
from reelfit.operators.trees import Summaries
from reelfit.plans.inputs import holdout_points, tree_points
from reelfit.plans.models import ALGORITHMS, DEFAULTS, HOLDOUT_SETTINGS, TAGS, TREE_ALGORITHMS, Fitted, fit_model
from reelfit.sources.tables import read_table

METRICS_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("n_train", LongType(), False),
        StructField("n_test", LongType(), False),
        *[StructField(m, DoubleType(), True) for m in METRIC_NAMES],
    ]
)


@dataclass
class HoldoutRun:
    """A fitted model, its training size and its holdout metrics (one driver-side row)."""

    fitted: Fitted
    n_train: int
    n_test: int
    metrics: dict[str, Any]

    def row(self, name: str | None = None) -> tuple:
        return (name or self.fitted.tag, self.n_train, self.n_test, *[self.metrics[m] for m in METRIC_NAMES])


def evaluate_holdout(
    train: DataFrame,
    test: DataFrame,
    algorithm: str,
    settings: dict[str, Any] | None = None,
    report_dir: str | None = None,
    report_keys: tuple[str, ...] = (),
    report_rows: bool = True,
    n_train: int | None = None,
    kept: Summaries | None = None,
) -> HoldoutRun:
    """Fit ``algorithm`` on ``train``, score ``test`` and measure the five metrics.

    With ``report_dir`` the metrics report is written there (``metrics/``) and,
    unless ``report_rows`` is false, one prediction line per holdout row
    (``predictions/``). ``n_train`` passes the number of training rows, if known,
    and ``kept`` what other tree fits on them have summed.
    """
    settings = settings or {}
    owned = not train.is_cached
    if owned:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count() if n_train is None else n_train
        fitted = fit_model(algorithm, train, settings, kept)
    finally:
        if owned:
            train.unpersist()
    read_twice = bool(report_dir and report_rows)
    if not read_twice:
        # Metrics need no more than this, and isotonic scoring shuffles all columns that it is given.
        test = test.select("label", *([fitted.extra["feature"]] if "feature" in fitted.extra else FEATURES))
    scored = fitted.score(test)
    if read_twice:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = regression_metrics(scored, count_name="n_test").first().asDict()
        if read_twice:
            order = [k for k in report_keys if k in scored.columns]
            write_lines(prediction_report(scored, keys=order), f"{report_dir}/predictions", order=order)
    finally:
        if read_twice:
            scored.unpersist()
    run = HoldoutRun(fitted, n_train, int(row["n_test"]), {m: row[m] for m in METRIC_NAMES})
    if report_dir:
        spark = test.sparkSession
        write_lines(metrics_report(metrics_frame(spark, [run]), "model"), f"{report_dir}/metrics", order=["position"])
    return run


def metrics_frame(spark: SparkSession, runs: list[HoldoutRun], names: list[str] | None = None) -> DataFrame:
    """One row per run: model, n_train, n_test and the five metrics."""
    names = names or [r.fitted.tag for r in runs]
    return spark.createDataFrame([r.row(n) for r, n in zip(runs, names)], METRICS_SCHEMA)


def _parsed_once(spark: SparkSession, folder: str, table: str, out: str, repeats: bool) -> DataFrame:
    """Classify a line table once, set its invalid lines aside, keep the result cached.

    The quarantine write and the later point extraction read the same
    persisted classification, so the table is scanned and parsed once.
    """
    keep = ("line_id", "path", "line_no")
    classified = classify_rating_lines(read_table(spark, folder, table).select(*keep, "value"))
    # Only rejected lines are wanted as text; the others go on as their numbers.
    classified = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    if repeats:
        classified = distinct_by_key(classified)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    classified.where(F.col("reason").isNotNull()).select(*keep, "value", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine/{table}")
    return classified


def holdout_job(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    """One holdout run of one algorithm, from text lines to reports."""
    out = new_output_dir(spark, f"holdout-{TAGS[algorithm]}")
    train_lines = _parsed_once(spark, folder, "train_lines", out, repeats=True)
    holdout_lines = _parsed_once(spark, folder, "holdout_lines", out, repeats=False)
    try:
        valid = F.col("reason").isNull()
        train = train_lines.where(valid).select("line_id", "label", *FEATURES)
        if algorithm in TREE_ALGORITHMS:
            train = train.sortWithinPartitions("line_id")
        test = holdout_lines.where(valid).select("line_id", "path", "line_no", "label", *FEATURES)
        run = evaluate_holdout(train, test, algorithm, HOLDOUT_SETTINGS[algorithm], out, ("path", "line_no"))
    finally:
        train_lines.unpersist()
        holdout_lines.unpersist()
    return metrics_frame(spark, [run])


def holdout_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-5 regression tree: holdout metrics, reports and quarantined lines."""
    return holdout_job(spark, folder, "decision_tree")


def holdout_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Ten boosted trees of depth 5: holdout metrics and reports."""
    return holdout_job(spark, folder, "boosted_trees")


def holdout_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-tree random forest: holdout metrics and reports."""
    return holdout_job(spark, folder, "random_forest")


def holdout_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Isotonic fit on the first feature: holdout metrics and reports."""
    return holdout_job(spark, folder, "isotonic")


def holdout_linear_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """Five gradient steps of size 1.0 (diverging): holdout metrics and reports."""
    return holdout_job(spark, folder, "linear_sgd")


def _table_points(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training (is_test false) and holdout (is_test true) points of movie_points."""
    points = read_table(spark, folder, "movie_points")
    complete = F.lit(True)
    for c in ("label", *FEATURES):
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    points = points.where(complete).select("point_id", "label", *FEATURES, "is_test")
    return points.where(F.col("is_test") == F.lit(False)), points.where(F.col("is_test") == F.lit(True))


def holdout_decision_tree_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """The decision-tree holdout evaluation over typed points from a table."""
    train, test = _table_points(spark, folder)
    return metrics_frame(spark, [evaluate_holdout(train, test, "decision_tree", HOLDOUT_SETTINGS["decision_tree"])])


def holdout_isotonic_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """The isotonic holdout evaluation over typed points from a table."""
    train, test = _table_points(spark, folder)
    return metrics_frame(spark, [evaluate_holdout(train, test, "isotonic", HOLDOUT_SETTINGS["isotonic"])])


def compare_models_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """The five regressors on typed points (movie_points split by is_test): one row per model.

    Rows with an unknown is_test or an incomplete label or feature are left
    out; the training and holdout points are persisted once for all five fits.
    """
    train, test = _table_points(spark, folder)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        runs = [
            evaluate_holdout(train, test, a, HOLDOUT_SETTINGS[a], n_train=n_train)
            for a in ("linear_sgd", "decision_tree", "boosted_trees", "isotonic", "random_forest")
        ]
    finally:
        train.unpersist()
        test.unpersist()
    return metrics_frame(spark, runs)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The five regressors on one shared holdout: one metrics row per model.

    Training points are persisted and counted once for all five fits; each run
    leaves its metrics report.
    """
    out = new_output_dir(spark, "compare-models")
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    test = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        runs = [
            evaluate_holdout(train, test, a, HOLDOUT_SETTINGS[a], f"{out}/{TAGS[a]}", report_rows=False, n_train=n_train)
            for a in ("linear_sgd", "decision_tree", "boosted_trees", "isotonic", "random_forest")
        ]
    finally:
        train.unpersist()
        test.unpersist()
    return metrics_frame(spark, runs)


def train_vs_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Training and holdout mean squared error of each regressor, and their gap."""
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    test = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for a in ("linear_sgd", "decision_tree", "boosted_trees", "isotonic", "random_forest"):
            fitted = fit_model(a, train, HOLDOUT_SETTINGS[a])
            d = F.col("prediction") - F.col("label")
            tr = fitted.score(train).agg(F.avg(d * d)).first()[0]
            ho = fitted.score(test).agg(F.avg(d * d)).first()[0]
            rows.append((fitted.tag, tr, ho, ho - tr))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "model string, training_mse double, holdout_mse double, gap double")


# --------------------------------------------------------------------------
# Stored settings
# --------------------------------------------------------------------------

SPEC_SETTINGS = (
    "iterations",
    "step_size",
    "tol",
    "max_depth",
    "max_bins",
    "num_trees",
    "learning_rate",
    "increasing",
    "feature_index",
    "zero_last",
    "seed",
)

SPEC_TYPES = {
    "iterations": "int",
    "step_size": "double",
    "tol": "double",
    "max_depth": "int",
    "max_bins": "int",
    "num_trees": "int",
    "learning_rate": "double",
    "increasing": "boolean",
    "feature_index": "int",
    "zero_last": "boolean",
    "seed": "bigint",
}


def resolve_specs(specs: DataFrame) -> DataFrame:
    """Fill unset settings with the algorithm's defaults; null the settings it does not use."""
    cols = []
    for name in SPEC_SETTINGS:
        expr = F.lit(None).cast(SPEC_TYPES[name])
        for algorithm, defaults in DEFAULTS.items():
            if name in defaults:
                filled = F.coalesce(F.col(name), F.lit(defaults[name])).cast(SPEC_TYPES[name])
                expr = F.when(F.col("algorithm") == algorithm, filled).otherwise(expr)
        cols.append(expr.alias(name))
    return specs.select("spec_id", "tag", "algorithm", *cols)


def resolve_model_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model setting resolved to the full parameter set of a run."""
    return resolve_specs(read_table(spark, folder, "model_specs"))


def evaluate_spec_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored setting on the training and holdout lines; holdout metrics per setting.

    The settings table is a fixed handful of rows, so it is read to the
    driver; each run is a distributed fit and scoring pass over the shared,
    persisted training points.
    """
    specs = resolve_model_specs(spark, folder).orderBy("spec_id").collect()
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    test = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        n_train = train.count()
        with Summaries(n_train) as kept:
            for spec in specs:
                settings = {k: spec[k] for k in SPEC_SETTINGS if spec[k] is not None}
                settings.pop("zero_last", None)
                run = evaluate_holdout(train, test, spec["algorithm"], settings, n_train=n_train, kept=kept)
                rows.append((spec["spec_id"], spec["tag"], *run.row()[1:]))
    finally:
        train.unpersist()
        test.unpersist()
    schema = StructType(
        [StructField("spec_id", LongType(), False), StructField("tag", StringType(), False), *METRICS_SCHEMA.fields[1:]]
    )
    return spark.createDataFrame(rows, schema)


def merge_predictions(scored: DataFrame, table: str) -> None:
    """Replace one model's rows of the scored table, keeping other models' rows.

    The table is partitioned by model; a dynamic partition overwrite swaps
    exactly the partitions present in ``scored``.
    """
    (
        scored.dropDuplicates(["model", "line_id"])
        .select("line_id", "label", "prediction", "model")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model")
        .parquet(table)
    )


def upsert_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each model's holdout predictions into one scored table keyed by (model, line_id)."""
    table = table_dir(spark, "scored", folder)
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    test = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for a in ALGORITHMS:
            fitted = fit_model(a, train, HOLDOUT_SETTINGS[a])
            scored = fitted.score(test).select("line_id", "label", "prediction", F.lit(fitted.tag).alias("model"))
            merge_predictions(scored, table)
    finally:
        train.unpersist()
        test.unpersist()
    return spark.read.parquet(table).select("model", "line_id", "label", "prediction")
