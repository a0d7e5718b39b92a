"""Evaluation metrics for logged predictions and class scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridgebeam.functions import scores, values
from ridgebeam.operators import correlation, metrics, pairing
from ridgebeam.operators.splitting import IS_TEST
from ridgebeam.runtime import checkpoint
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table

_RUN_AND_SPLIT = ["run_id", "split_name"]


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to sale prices, write the pairs and count unmatched predictions."""
    store = Store.for_job(spark, "pair_predictions")
    estimates = read_table(spark, data_dir, "estimates")
    homes = read_table(spark, data_dir, "homes")
    joined = checkpoint(pairing.priced_estimates(estimates, homes))
    store.write("pairing_report", pairing.pairing_report(joined))
    pairs = joined.filter(pairing.IS_VALID_PAIR).selectExpr(
        "run_id",
        "home_id",
        "attempt",
        "split_name",
        "sale_price",
        "prediction",
        "sale_price - prediction AS residual",
    )
    return store.write("pairs", pairs)


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between sale price and prediction per run and split."""
    metric_names = ["n", "pearson_r"]
    return metrics.compute_metrics(
        _pairs(spark, data_dir), _RUN_AND_SPLIT, metric_names, "sale_price"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max error, MAE, MSE, RMSE, explained variance and R-squared per run and split."""
    variance_metrics = ["explained_variance", "r2"]
    metric_names = ["n", "max_error", "mae", "mse", "rmse", *variance_metrics]
    metrics_df = metrics.compute_metrics(
        _pairs(spark, data_dir), _RUN_AND_SPLIT, metric_names, "sale_price"
    )
    return metrics_df.withColumns({name: F.round(name, 9) for name in variance_metrics})


def median_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median absolute error, which is robust to outliers, per run and split."""
    pairs = _pairs(spark, data_dir).select(*_RUN_AND_SPLIT, "sale_price", "prediction")
    metric_names = ["n", "median_abs_error"]
    return metrics.compute_metrics(
        checkpoint(pairs), _RUN_AND_SPLIT, metric_names, "sale_price"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error of each run in a single pass."""
    pairs = _pairs(spark, data_dir)
    return metrics.approx_error_quantiles(pairs, ["run_id"], [50, 90, 99], "sale_price")


def mean_squared_log_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSLE and RMSLE per run and split, so low- and high-priced homes count equally."""
    metric_names = ["n_used", "n_negative", "msle", "rmsle"]
    return metrics.compute_metrics(
        _pairs(spark, data_dir), _RUN_AND_SPLIT, metric_names, "sale_price"
    )


def metrics_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set errors per run and neighborhood to show where homes are mispriced."""
    test_pairs = _pairs(spark, data_dir, "neighborhood").filter(IS_TEST)
    pairs = test_pairs.selectExpr(
        "run_id",
        f"{values.level('neighborhood')} AS neighborhood",
        "sale_price",
        "prediction",
    )
    metric_names = ["n", "mean_error", "mae", "rmse", "median_abs_error"]
    return metrics.compute_metrics(
        checkpoint(pairs), ["run_id", "neighborhood"], metric_names, "sale_price"
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 test set homes with the largest absolute error for each run."""
    test_pairs = _pairs(spark, data_dir, "neighborhood").filter(IS_TEST)
    return metrics.largest_errors(
        test_pairs, ["run_id"], "home_id", 20, "sale_price"
    ).select(
        "run_id",
        "rank_no",
        "home_id",
        "neighborhood",
        "sale_price",
        "prediction",
        "abs_error",
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the homes that both scored."""
    return correlation.compare_runs(
        _pairs(spark, data_dir), "run_id", "home_id", "sale_price"
    )


def top_score_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least likely class (argmax and argmin) for each row."""
    return read_table(spark, data_dir, "class_scores").selectExpr(
        "score_id",
        f"{scores.top_index('scores')} AS top_index",
        f"{scores.top_score('scores')} AS top_score",
        f"{scores.bottom_index('scores')} AS bottom_index",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class precision for each classifier."""
    class_scores = read_table(spark, data_dir, "class_scores")
    predictions = class_scores.withColumn(
        "predicted_class", expr(scores.top_index("scores"))
    )
    return metrics.classification_metrics(predictions, "classifier")


def _pairs(spark: SparkSession, data_dir: str, *home_columns: str) -> DataFrame:
    estimates = read_table(spark, data_dir, "estimates")
    homes = read_table(spark, data_dir, "homes")
    return pairing.build_prediction_pairs(estimates, homes, *home_columns)
