"""Model evaluation metrics, computed as plain aggregations over any table of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum R2 required to serve a fare model.
MIN_R2 = 0.90
# A classifier is near the baseline if its accuracy beats the majority-class rate by no more than this.
BASELINE_MARGIN = 0.03

# Decimal places used to report metrics and to compare them during model selection.
REGRESSION_DECIMALS = {"mae": 3, "rmse": 3, "r2": 4}
CLASSIFICATION_DECIMALS = 4

_CLASS_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_errors(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "price",
    prediction_col: str = "predicted_price",
) -> DataFrame:
    """Compute `scored_rows`, `mean_error` (label minus prediction), `mae`, `rmse` and `r2` per group, unrounded.

    R2 is null for fewer than two rows. If all labels are equal, it is 1 for a perfect fit and 0 otherwise.
    """
    error, actual = F.col("error"), F.col("truth")
    errors = scored_df.select(
        *by,
        (F.col(label_col) - F.col(prediction_col)).alias("error"),
        F.col(label_col).alias("truth"),
    )
    r2 = (
        F.when(F.count(error) < 2, None)
        .when(F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - F.try_divide(F.avg(error * error), F.var_pop(actual)))
    )
    # Null out unscored rows instead of filtering them: predicate pushdown would compute each prediction twice.
    metrics_df = (
        errors.withColumn("truth", F.when(error.isNotNull(), actual))
        .groupBy(*by)
        .agg(
            F.count(error).alias("scored_rows"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            r2.alias("r2"),
        )
    )
    return metrics_df.filter(F.col("scored_rows") > 0) if by else metrics_df


def rounded_errors() -> list[Column]:
    """Return `mae`, `rmse` and `r2` rounded for reporting."""
    return [
        F.round(name, decimals).alias(name)
        for name, decimals in REGRESSION_DECIMALS.items()
    ]


def meets_r2_threshold(r2: Column, min_r2: float = MIN_R2) -> Column:
    """Check that R2 meets the threshold. False for null and for NaN, which Spark orders above all numbers."""
    return F.coalesce(~F.isnan(r2) & (r2 >= min_r2), F.lit(False))


def confusion_counts(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count labelled rows (`row_count`) for each observed pair of `actual` and `predicted` classes."""
    pairs = scored_df.select(
        F.col(label_col).alias("actual"), F.col(prediction_col).alias("predicted")
    )
    return (
        pairs.dropna(subset=["actual"])
        .groupBy("actual", "predicted")
        .agg(F.count("*").alias("row_count"))
    )


def class_scores(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each actual or predicted class. 0/0 is treated as 0."""
    row_count = F.col("row_count")
    class_name = F.col("class_name")
    is_actual = class_name == F.col("actual")
    is_predicted = class_name == F.col("predicted")
    true_positives, support, predicted_positives = (
        F.sum(F.when(condition, row_count).otherwise(0))
        for condition in (is_actual & is_predicted, is_actual, is_predicted)
    )
    return (
        confusion_df.withColumn(
            "class_name", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy("class_name")
        .agg(
            _safe_divide(true_positives, predicted_positives).alias("precision_score"),
            _safe_divide(true_positives, support).alias("recall_score"),
            _safe_divide(2 * true_positives, support + predicted_positives).alias(
                "f1_score"
            ),
            support.alias("support_rows"),
            true_positives.alias("correct_rows"),
        )
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Return per-class scores with their `macro` (unweighted) and `weighted` (by support) averages."""
    row_kind = F.col("row_kind")
    weight = F.when(row_kind == "weighted", F.col("support_rows")).otherwise(1)
    return (
        class_scores(confusion_df)
        .withColumn("row_kind", F.explode(F.lit(["class", "macro", "weighted"])))
        .groupBy(
            row_kind,
            F.when(row_kind == "class", F.col("class_name")).alias("class_name"),
        )
        .agg(
            *[
                (F.sum(weight * F.col(score)) / F.sum(weight)).alias(score)
                for score in _CLASS_SCORE_COLUMNS
            ],
            F.sum("support_rows").alias("support_rows"),
        )
    )


def classification_summary(confusion_df: DataFrame) -> DataFrame:
    """Return one row with accuracy, macro averages, the majority-class baseline and a `near_baseline` flag."""
    labelled_count = F.sum("support_rows")
    summary = class_scores(confusion_df).agg(
        F.coalesce(labelled_count, F.lit(0)).alias("labelled_rows"),
        (F.sum("correct_rows") / labelled_count).alias("accuracy"),
        F.avg("precision_score").alias("macro_precision"),
        F.avg("recall_score").alias("macro_recall"),
        F.avg("f1_score").alias("macro_f1"),
        (F.max("support_rows") / labelled_count).alias("baseline"),
    )
    is_near_baseline = (
        F.round("accuracy", CLASSIFICATION_DECIMALS)
        <= F.col("baseline") + BASELINE_MARGIN
    )
    return summary.withColumn("near_baseline", is_near_baseline)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
