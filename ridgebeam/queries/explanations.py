"""Explainability queries for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.operators import importance, scoring
from ridgebeam.operators.pairing import get_latest_listings
from ridgebeam.plans.history import ImportanceHistory
from ridgebeam.sources.models import ModelTables, get_latest_record
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table


def saved_tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved tree node with its path, split feature and unscaled threshold."""
    features, nodes = _read_features_and_nodes(spark, data_dir)
    return importance.with_feature_metadata(
        features, importance.with_paths(nodes)
    ).select(
        "model_id",
        "tree_no",
        "node_no",
        "parent_no",
        "depth",
        "branch_path",
        "source_column",
        "category",
        "raw_threshold",
        "leaf_value",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's normalised mean split gain in the latest saved model."""
    tables = ModelTables.read(spark, data_dir)
    importances = importance.compute_gain_importance(tables.features, tables.nodes)
    latest_importances = importances.filter(
        f"model_id = {get_latest_record(tables.models).model_id}"
    )
    return latest_importances.select("model_id", "slot", "feature_name", "importance")


def importance_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split count and the mean and total gain and cover per model and used feature."""
    return importance.compute_importance_by_type(
        *_read_features_and_nodes(spark, data_dir)
    )


def importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's source columns by the total importance of their encoded features."""
    return importance.rank_source_columns(*_read_features_and_nodes(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by split count, for use in a feature importance chart."""
    ranked = importance.rank_by_split_count(*_read_features_and_nodes(spark, data_dir))
    return ranked.select("model_id", "rank_no", "slot", "feature_name", "split_count")


def importance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every saved model's importances to a new history, oldest first, and return it."""
    history = ImportanceHistory(Store.for_job(spark, "importance_history"))
    history.append_saved(ModelTables.read(spark, data_dir))
    return history.read()


def importance_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stability of each source column's importance across all saved models."""
    tables = ModelTables.read(spark, data_dir)
    return importance.summarise_across_models(
        tables.features, tables.nodes, tables.models.count()
    )


def explain_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source column's contribution to the latest model's prediction per listing."""
    listings = get_latest_listings(read_table(spark, data_dir, "listings"))
    return scoring.explain(
        listings, ModelTables.read(spark, data_dir).newest(), "listing_id"
    )


def _read_features_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_features"), read_table(
        spark, data_dir, "model_nodes"
    )
