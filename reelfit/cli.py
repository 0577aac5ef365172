"""Command line: run one batch job over a folder of tables and save or show its result.

    python -m reelfit.cli list
    python -m reelfit.cli run compare_models --tables /data/ratings --out /data/results/compare
    python -m reelfit.cli run parse_summary_by_path --tables /data/ratings --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
environment configures.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelfit.plans import combinations, drift, evaluation, fits, lines, linear, profiles, run_logs, stored_models

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "scan_text_lines": lines.scan_text_lines,
    "parse_rating_points": lines.parse_rating_points,
    "quarantine_rating_lines": lines.quarantine_rating_lines,
    "dedupe_repeated_lines": lines.dedupe_repeated_lines,
    "parse_summary_by_path": lines.parse_summary_by_path,
    "duplicate_text_report": lines.duplicate_text_report,
    "ingest_rating_lines": lines.ingest_rating_lines,
    "parse_labeled_vectors": lines.parse_labeled_vectors,
    "parse_labeled_vectors_zero_last": lines.parse_labeled_vectors_zero_last,
    "quarantine_vector_lines": lines.quarantine_vector_lines,
    "vector_width_profile": lines.vector_width_profile,
    "ingest_vector_lines": lines.ingest_vector_lines,
    "assemble_points": profiles.assemble_points,
    "project_isotonic_input": profiles.project_isotonic_input,
    "feature_summary": profiles.feature_summary,
    "label_histogram": profiles.label_histogram,
    "approx_label_quantiles": profiles.approx_label_quantiles,
    "approx_feature_split_candidates": profiles.approx_feature_split_candidates,
    "approx_distinct_feature_values": profiles.approx_distinct_feature_values,
    "fit_linear_gd": linear.fit_linear_gd,
    "fit_linear_gd_stable": linear.fit_linear_gd_stable,
    "fit_linear_gd_vectors": linear.fit_linear_gd_vectors,
    "linear_gd_loss_trace": linear.linear_gd_loss_trace,
    "linear_divergence_check": linear.linear_divergence_check,
    "fit_least_squares_exact": linear.fit_least_squares_exact,
    "predict_linear": linear.predict_linear,
    "training_mse_linear": linear.training_mse_linear,
    "training_error_linear_vectors": linear.training_error_linear_vectors,
    "fit_decision_tree": fits.fit_decision_tree,
    "fit_boosted_trees": fits.fit_boosted_trees,
    "fit_random_forest": fits.fit_random_forest,
    "predict_decision_tree": fits.predict_decision_tree,
    "predict_boosted_trees": fits.predict_boosted_trees,
    "predict_random_forest": fits.predict_random_forest,
    "boosting_learning_curve": fits.boosting_learning_curve,
    "fit_isotonic": fits.fit_isotonic,
    "fit_isotonic_decreasing": fits.fit_isotonic_decreasing,
    "predict_isotonic": fits.predict_isotonic,
    "isotonic_by_feature": fits.isotonic_by_feature,
    "holdout_error_by_path": fits.holdout_error_by_path,
    "holdout_decision_tree": evaluation.holdout_decision_tree,
    "holdout_boosted_trees": evaluation.holdout_boosted_trees,
    "holdout_random_forest": evaluation.holdout_random_forest,
    "holdout_isotonic": evaluation.holdout_isotonic,
    "holdout_linear_sgd": evaluation.holdout_linear_sgd,
    "holdout_decision_tree_from_table": evaluation.holdout_decision_tree_from_table,
    "holdout_isotonic_from_table": evaluation.holdout_isotonic_from_table,
    "compare_models": evaluation.compare_models,
    "compare_models_from_table": evaluation.compare_models_from_table,
    "train_vs_holdout_error": evaluation.train_vs_holdout_error,
    "resolve_model_specs": evaluation.resolve_model_specs,
    "evaluate_spec_grid": evaluation.evaluate_spec_grid,
    "upsert_holdout_predictions": evaluation.upsert_holdout_predictions,
    "select_vector_features": combinations.select_vector_features,
    "blend_models": combinations.blend_models,
    "score_with_stored_models": stored_models.score_with_stored_models,
    "crawl_month_drift": drift.crawl_month_drift,
    "parse_log_predictions": run_logs.parse_log_predictions,
    "parse_log_metrics": run_logs.parse_log_metrics,
    "mse_by_run": run_logs.mse_by_run,
    "rmse_by_run": run_logs.rmse_by_run,
    "r2_by_run": run_logs.r2_by_run,
    "mae_by_run": run_logs.mae_by_run,
    "explained_variance_by_run": run_logs.explained_variance_by_run,
    "regression_metrics_by_run": run_logs.regression_metrics_by_run,
    "log_metric_recheck": run_logs.log_metric_recheck,
    "metrics_by_model_tag": run_logs.metrics_by_model_tag,
    "top_errors_by_run": run_logs.top_errors_by_run,
    "residual_by_rating_band": run_logs.residual_by_rating_band,
    "log_run_summary": run_logs.log_run_summary,
    "approx_error_quantiles_by_run": run_logs.approx_error_quantiles_by_run,
    "metrics_report": run_logs.metrics_report,
    "prediction_report": run_logs.prediction_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelfit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = SparkSession.builder.appName(f"reelfit-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
