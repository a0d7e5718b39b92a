"""Regression and classification metrics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc

from ridgebeam.functions import measures, sql
from ridgebeam.operators.ranking import grouped_median, top_per_group

_QUANTILE_ACCURACY = 5_000


def compute_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    metric_names: Sequence[str],
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute the requested metrics per group. Labels and predictions must be finite.

    Metrics from :func:`ridgebeam.functions.measures.regression_metrics` are computed in one pass.
    Requesting the exact 'median_abs_error' adds a few more scans of ``predictions_df``.
    """
    label_col = sql.quoted(label_col)
    prediction_col = sql.quoted(prediction_col)
    metric_exprs = measures.regression_metrics(label_col, prediction_col)
    aggregates = {
        name: metric_exprs[name] for name in metric_names if name != "median_abs_error"
    }
    if "median_abs_error" in metric_names:
        abs_error_expr = f"abs({label_col} - {prediction_col})"
        return grouped_median(
            predictions_df, group_cols, abs_error_expr, "median_abs_error", aggregates
        ).select(*group_cols, *metric_names)
    return predictions_df.groupBy(*group_cols).agg(
        *(F.expr(expr).alias(name) for name, expr in aggregates.items())
    )


def approx_error_quantiles(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    label_col: str = "label",
) -> DataFrame:
    """Approximate absolute error quantiles in one pass, with a rank error of at most 0.02%."""
    probabilities_expr = sql.array(
        (sql.double(pct / 100) for pct in percentiles), "double"
    )
    abs_error_expr = f"abs({sql.quoted(label_col)} - prediction)"
    quantiles_expr = f"approx_percentile({abs_error_expr}, {probabilities_expr}, {_QUANTILE_ACCURACY})"
    return (
        predictions_df.groupBy(*group_cols)
        .agg(count("*").alias("n"), F.expr(quantiles_expr).alias("errors"))
        .selectExpr(*group_cols, "n", "posexplode(errors) AS (place, abs_error)")
        .selectExpr(
            *group_cols,
            f"{sql.array(map(str, percentiles), 'int')}[place] AS pct",
            "n",
            "abs_error",
        )
    )


def largest_errors(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    top_n: int,
    label_col: str = "label",
) -> DataFrame:
    """Return the ``top_n`` rows with the largest ``abs_error`` per group, with ``rank_no``."""
    errors_df = predictions_df.withColumn(
        "abs_error", F.expr(f"abs({sql.quoted(label_col)} - prediction)")
    )
    return top_per_group(
        errors_df, group_cols, [desc("abs_error"), asc(key_col)], top_n
    )


def classification_metrics(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Compute per-class precision and overall accuracy from ``true_class`` and ``predicted_class``.

    Rows where either is null are excluded. All metrics are derived from the confusion matrix.
    """
    confusion_df = (
        predictions_df.groupBy(group_col, "true_class", "predicted_class")
        .agg(count("*").alias("n"))
        .selectExpr(
            group_col,
            """inline(IF(true_class IS NULL OR predicted_class IS NULL, array(), array(
                (true_class AS class_no, n AS actual, 0L AS predicted, 0L AS correct),
                (predicted_class AS class_no, 0L AS actual, n AS predicted,
                    IF(true_class = predicted_class, n, 0L) AS correct))))""",
        )
    )
    class_counts_df = confusion_df.groupBy(group_col, "class_no").agg(
        F.sum("actual").alias("true_count"),
        F.sum("predicted").alias("predicted_count"),
        F.sum("correct").alias("correct_count"),
    )
    group_window = f"OVER (PARTITION BY {group_col})"
    return class_counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct_count, predicted_count), 0D) AS class_precision",
        f"sum(correct_count) {group_window} / sum(true_count) {group_window} AS accuracy",
    )
