"""Batch scoring queries that use saved models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridgebeam.functions import values
from ridgebeam.operators import importance, scoring
from ridgebeam.operators.columns import filter_labelled
from ridgebeam.operators.metrics import compute_metrics
from ridgebeam.operators.pairing import (
    combine_listings_and_closings,
    get_latest_listings,
)
from ridgebeam.plans import modelling
from ridgebeam.runtime import repartition_if_small
from ridgebeam.sources.models import ModelTables
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current listing with the latest saved model and write the predictions."""
    listings = get_latest_listings(read_table(spark, data_dir, "listings"))
    tables = ModelTables.read(spark, data_dir)
    store = Store.for_job(spark, "score_listings")
    return modelling.load_and_score(listings, tables, store, "listing_id", "revision")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by RMSE on the labelled homes."""
    homes = repartition_if_small(
        filter_labelled(read_table(spark, data_dir, "homes"), "sale_price")
    )
    tables = ModelTables.read(spark, data_dir)
    scored_batches = (
        scoring.predict_with_each_model(homes, tables.load(batch), "sale_price")
        for batch in tables.in_loadable_groups()
    )
    metric_names = ["n", "rmse", "mae", "r2"]
    metrics_df = compute_metrics(
        reduce(DataFrame.union, scored_batches),
        ["model_id"],
        metric_names,
        "sale_price",
    )
    return metrics_df.withColumn("rank_no", _rank_by_error("model_id"))


def error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's error after each boosting round and flag the best tree count."""
    homes = repartition_if_small(
        filter_labelled(read_table(spark, data_dir, "homes"), "sale_price")
    )
    model = ModelTables.read(spark, data_dir).newest()
    staged_errors = scoring.compute_staged_errors(homes, model, "sale_price")
    return staged_errors.withColumn("is_best", _rank_by_error("tree_count") == 1)


def closed_listing_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's error against listings' actual sale prices, by closing month."""
    closed_listings = combine_listings_and_closings(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "closings"),
        "inner",
    )
    closed_listings = filter_labelled(closed_listings, "sale_price").filter(
        "closed_at IS NOT NULL"
    )
    scored = scoring.predict(
        closed_listings, ModelTables.read(spark, data_dir).newest()
    )
    scored_with_month = scored.withColumn(
        "month_start", expr(values.month_start("closed_at"))
    )
    metric_names = ["n", "mean_label", "mean_prediction", "mae", "rmse"]
    metrics_df = compute_metrics(
        scored_with_month, ["month_start"], metric_names, "sale_price"
    )
    return metrics_df.withColumnRenamed("mean_label", "mean_price")


def recount_node_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes that reach each node of the latest model, alongside its training cover."""
    homes = repartition_if_small(read_table(spark, data_dir, "homes"))
    node_stats = scoring.compute_node_statistics(
        homes, ModelTables.read(spark, data_dir).newest(), "sale_price"
    )
    return node_stats.withColumnsRenamed(
        {"row_count": "home_count", "mean_label": "mean_price"}
    )


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and write the latest model's important features, and return their values per home."""
    model = ModelTables.read(spark, data_dir).newest()
    selected_features = importance.select_important_features(
        model.feature_table(), model.node_table()
    )
    selected_features = Store.for_job(spark, "select_by_importance").write(
        "kept_features", selected_features
    )
    homes = read_table(spark, data_dir, "homes")
    vectors = scoring.with_slot_values(homes, selected_features, "feature_values")
    return vectors.selectExpr(
        "home_id", "feature_values", f"{values.finite_or_null('sale_price')} AS label"
    )


def _rank_by_error(tie_breaker: str) -> Column:
    """Rank pre-aggregated rows by ``rmse``, rounded to the cent to ignore floating-point noise."""
    return expr(f"row_number() OVER (ORDER BY round(rmse, 2), {tie_breaker})")
