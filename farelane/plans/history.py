"""Training history derived from metric reports and tracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import training_history
from farelane.sources.tables import table


def read_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested metric reports into one table of candidate models and metrics."""
    return training_history.report_metrics(table(spark, data_dir, "metric_reports"))


def price_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result for each retraining and the model being served after it."""
    return training_history.gate_history(table(spark, data_dir, "metric_reports")).drop(
        "written_at"
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model currently served for each experiment, with its offline metrics."""
    return training_history.models_in_service(table(spark, data_dir, "metric_reports"))


def near_baseline_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag classifier reports whose best model is at most marginally better than the majority-class baseline."""
    return training_history.near_baseline_winners(
        table(spark, data_dir, "metric_reports")
    )


def best_run_per_invocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best tracked run for each training invocation."""
    return training_history.best_runs(table(spark, data_dir, "tracked_runs"))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's model and hyperparameter combinations by their best run."""
    return training_history.settings_leaderboard(table(spark, data_dir, "tracked_runs"))
