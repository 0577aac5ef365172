"""Jobs over the console logs of model runs.

Pairs and metric lines are recognised in one narrow projection; per-run and
per-tag figures are single aggregations with map-side partial results, so a
run or tag holding a large share of the lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir, new_output_dir
from reelfit.functions.metrics import metric_columns, regression_metrics
from reelfit.operators import logs
from reelfit.operators.reports import metrics_report as render_metrics
from reelfit.operators.reports import prediction_report as render_predictions
from reelfit.operators.reports import write_lines
from reelfit.sources.tables import read_table

TOP_ERRORS = 10
ERROR_QUANTILE_ACCURACY = 10_000


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_logs")


def parse_log_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pairs recovered from prediction lines."""
    return logs.parse_log_predictions(_logs(spark, folder))


def parse_log_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Printed metric values recovered from metric lines."""
    return logs.parse_log_metrics(_logs(spark, folder))


def _one_metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    pairs = logs.parse_log_predictions(_logs(spark, folder))
    return regression_metrics(pairs, by=["run_id"]).select("run_id", "n", name)


def mse_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error per logged run."""
    return _one_metric(spark, folder, "mse")


def rmse_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error per logged run."""
    return _one_metric(spark, folder, "rmse")


def r2_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination per logged run (null when labels do not vary)."""
    return _one_metric(spark, folder, "r2")


def mae_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error per logged run."""
    return _one_metric(spark, folder, "mae")


def explained_variance_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """mean((prediction - mean label)^2) per logged run."""
    return _one_metric(spark, folder, "explained_variance")


def regression_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """All five metrics of each logged run in one row."""
    pairs = logs.tagged_pairs(_logs(spark, folder))
    # A run is one log file, so its tag (taken from the path) is part of the key.
    return (
        pairs.groupBy("run_id", "tag")
        .agg(*regression_metrics_aggs())
        .select("run_id", "tag", "n", "mse", "rmse", "r2", "mae", "explained_variance")
    )


def regression_metrics_aggs() -> list:
    """Row count and the five metrics of prediction/label pairs."""
    return [F.count(F.lit(1)).alias("n"), *metric_columns("prediction", "label")]


def log_metric_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Each printed metric against the value recomputed from the same run's predictions."""
    raw = _logs(spark, folder)
    printed = logs.parse_log_metrics(raw)
    recomputed = regression_metrics_by_run(spark, folder)
    long = recomputed.select(
        "run_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("recomputed"))
                    for m in ("mse", "rmse", "r2", "mae", "explained_variance")
                ]
            )
        ),
    )
    joined = printed.join(long, ["run_id", "metric"], "left")
    usable = ~F.isnan("value") & F.col("recomputed").isNotNull() & ~F.isnan("recomputed")
    abs_diff = F.when(usable, F.abs(F.col("value") - F.col("recomputed")))
    agrees = F.coalesce(
        abs_diff <= F.lit(5e-7) * F.greatest(F.lit(1.0), F.abs(F.col("recomputed"))), F.lit(False)
    )
    return joined.select(
        "log_line_id",
        "run_id",
        "metric",
        F.col("value").alias("printed"),
        "recomputed",
        abs_diff.alias("abs_diff"),
        agrees.alias("agrees"),
    )


def metrics_by_model_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Five metrics per model tag over the pooled prediction lines of its runs."""
    pairs = logs.tagged_pairs(_logs(spark, folder))
    return pairs.groupBy("tag").agg(
        F.countDistinct("run_id").alias("n_runs"), *regression_metrics_aggs()
    ).select("tag", "n_runs", "n", "mse", "rmse", "r2", "mae", "explained_variance")


def top_errors_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst-predicted lines of each run.

    A run may hold a large share of all lines, so the top ten are first taken
    per (run, task) with a window over each task's slice, then merged: no
    window partition ever holds a whole large run.
    """
    pairs = logs.parse_log_predictions(_logs(spark, folder)).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("label"))
    )
    order = [F.desc("abs_error"), F.asc("log_line_id")]
    local = pairs.withColumn("_task", F.spark_partition_id())
    local = local.withColumn(
        "_r", F.row_number().over(Window.partitionBy("run_id", "_task").orderBy(*order))
    ).where(F.col("_r") <= TOP_ERRORS)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("run_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= TOP_ERRORS).select(
        "run_id", F.col("rank").cast("int"), "log_line_id", "line_no", "prediction", "label", "abs_error"
    )


def residual_by_rating_band(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and error of each model per whole-star rating band."""
    pairs = logs.tagged_pairs(_logs(spark, folder))
    d = F.col("prediction") - F.col("label")
    return pairs.groupBy("tag", F.floor("label").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_residual"), F.avg(F.abs(d)).alias("mae")
    )


def log_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts by kind and write times of each run."""
    classified = logs.classify_log_lines(_logs(spark, folder))
    return classified.groupBy("run_id").agg(
        F.max("spec_id").alias("spec_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("kind") == "metric", 1)).alias("n_metric_lines"),
        F.count(F.when(F.col("kind") == "prediction", 1)).alias("n_prediction_lines"),
        F.count(F.when(F.col("kind") == "other", 1)).alias("n_other_lines"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def approx_error_quantiles_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each run's absolute errors."""
    pairs = logs.parse_log_predictions(_logs(spark, folder))
    e = F.abs(F.col("prediction") - F.col("label"))
    q = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(e, [0.5, 0.9], ERROR_QUANTILE_ACCURACY).alias("q")
    )
    return q.select("run_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's recomputed metrics as five report lines, written one folder per run."""
    metrics = regression_metrics_by_run(spark, folder)
    lines = render_metrics(metrics, "tag", keys=("run_id",))
    return _write_and_keep(lines, "metrics-report", ("position",), ("run_id", "position", "value", "line"))


def _write_and_keep(lines: DataFrame, purpose: str, order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Write report lines one folder per run and return them, computing them once.

    The rendered lines are persisted for the two consumers and the returned
    copy is checkpointed to the shared folder, so the caller's reads neither
    re-render nor depend on the cache.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    lines = lines.persist()
    try:
        write_lines(lines, new_output_dir(spark, purpose), by=("run_id",), order=order)
        result = lines.select(*columns).checkpoint(eager=True)
    finally:
        lines.unpersist()
    return result


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored pair as a prediction line, written one folder per run."""
    pairs = logs.parse_log_predictions(_logs(spark, folder))
    lines = render_predictions(pairs, keys=("log_line_id", "run_id", "line_no"))
    return _write_and_keep(lines, "prediction-report", ("line_no",), ("log_line_id", "run_id", "line"))
