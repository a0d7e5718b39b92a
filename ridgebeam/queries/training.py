"""Queries for model training, validation and hyperparameter tuning."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridgebeam.boosting.settings import QUICK_SETTINGS, TUNED_SETTINGS
from ridgebeam.housing import HOMES, SPARSE_WIDTH
from ridgebeam.operators import importance
from ridgebeam.operators.metrics import compute_metrics
from ridgebeam.operators.pairing import get_latest_listings
from ridgebeam.operators.scoring import predict
from ridgebeam.plans import modelling, promotion, training, tuning, workflow
from ridgebeam.plans.history import ImportanceHistory
from ridgebeam.sources.models import ModelRegistry, ModelTables
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table

_PREDICTION_COLUMNS = ("home_id", "split_name", "sale_price", "prediction")


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with the quick settings on 80% of the labelled homes and predict prices for all of them."""
    _, scored = modelling.fit_and_predict(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS
    )
    return scored.select(*_PREDICTION_COLUMNS)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for :func:`boosted_fit` on the training and holdout splits."""
    metrics = ["n", "pearson_r", "r2", "rmse", "mae"]
    return compute_metrics(
        boosted_fit(spark, data_dir), ["split_name"], metrics, "sale_price"
    )


def regularized_boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`boosted_fit`, but with tuned settings and leaf regularization. Writes the trees."""
    model, scored = modelling.fit_and_predict(
        read_table(spark, data_dir, "homes"), HOMES, TUNED_SETTINGS
    )
    modelling.write_nodes(model, Store.for_job(spark, "regularized_boosted_fit"))
    return scored.select(*_PREDICTION_COLUMNS)


def exact_split_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with exact split finding, write its trees and return the learning curve."""
    homes = read_table(spark, data_dir, "homes")
    store = Store.for_job(spark, "exact_split_boosting")
    return modelling.compute_exact_learning_curve(homes, HOMES, QUICK_SETTINGS, store)


def sparse_text_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train directly on the sparse text files, save the model and score the test split."""
    lines = read_table(spark, data_dir, "sparse_lines")
    scored = training.fit_sparse_text(
        lines, SPARSE_WIDTH, Store.for_job(spark, "sparse_text_fit")
    )
    return scored.select("line_id", "label", "prediction")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the tuned settings on three contiguous folds and return per-fold metrics."""
    homes = read_table(spark, data_dir, "homes")
    fold_metrics = tuning.cross_validate(
        homes, HOMES, TUNED_SETTINGS, Store.for_job(spark, "cross_validate")
    )
    return fold_metrics.withColumnRenamed("label_variance", "price_variance")


def cv_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CV error per boosting round, stopping at 50 rounds or after 10 without improvement."""
    homes = read_table(spark, data_dir, "homes")
    return tuning.early_stopping_curve(
        homes, HOMES, replace(QUICK_SETTINGS, n_trees=50)
    )


def fitted_tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return its split and leaf nodes in the source columns' original units."""
    nodes = modelling.fit_standalone_trees(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS
    )
    return nodes.selectExpr(
        "tree_no",
        "node_no",
        "bigint(cover) AS cover",
        "source_column",
        "category",
        "threshold",
        "left_no",
        "right_no",
        "gain",
        "leaf_value",
    )


def fitted_source_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and rank the source columns by gain-based importance."""
    model = modelling.fit_labelled(
        read_table(spark, data_dir, "homes"), HOMES, TUNED_SETTINGS
    )
    ranked = importance.rank_source_columns(model.feature_table(), model.node_table())
    return ranked.select("source_column", "importance", "rank_no")


def select_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model fitted on all features with one refitted on features selected by importance."""
    homes = read_table(spark, data_dir, "homes")
    return modelling.select_and_refit(
        homes, HOMES, QUICK_SETTINGS, Store.for_job(spark, "select_and_refit")
    )


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled home's probability of selling above the median price."""
    scored = modelling.classify_quantile_bins(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS, 2
    )
    return scored.selectExpr(
        "home_id",
        "split_name",
        "true_class",
        "probabilities[1] AS probability",
        "int(probabilities[1] > 0.5) AS predicted_class",
    )


def boosted_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled home's price quartile and the four class probabilities."""
    scored = modelling.classify_quantile_bins(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS, 4
    )
    return scored.select(
        "home_id", "split_name", "true_class", "probabilities", "predicted_class"
    )


def save_reload_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then score the latest listings with the in-memory and reloaded models."""
    store = Store.for_job(spark, "save_reload_and_score")
    model = modelling.fit_and_save(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS, store
    )
    listings = get_latest_listings(read_table(spark, data_dir, "listings"))
    pre_save_df = predict(listings, model, "prediction_before_save")
    passthrough_columns = ("listing_id", "revision", "prediction_before_save")
    scored = modelling.load_and_score(
        pre_save_df, ModelRegistry(store).tables(), store, *passthrough_columns
    )
    return scored.select(
        "listing_id", "revision", "prediction", "prediction_before_save"
    )


def refit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the current homes with the latest saved settings and rank features by split count."""
    homes = read_table(spark, data_dir, "homes")
    saved_models = read_table(spark, data_dir, "saved_models")
    store = Store.for_job(spark, "refit_saved_model")
    model, source_model_id = modelling.refit_latest(homes, HOMES, saved_models, store)
    ranked = importance.rank_by_split_count(
        model.feature_table(), model.node_table(), ties=("source_column", "category")
    )
    return ranked.selectExpr(
        "rank_no",
        "source_column",
        "category",
        "split_count",
        f"{source_model_id}L AS from_model_id",
    )


def train_inspect_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models on the feature files and on their sparse export; evaluate, explain and save both."""
    lines = read_table(spark, data_dir, "feature_lines")
    return training.train_inspect_export(
        lines, Store.for_job(spark, "train_inspect_export")
    )


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all 216 candidates on the feature files, then refit and evaluate the best."""
    store = Store.for_job(spark, "tune_and_evaluate")
    history = ImportanceHistory(store.child("history"))
    return tuning.tune_and_evaluate(
        read_table(spark, data_dir, "feature_lines"), store, history
    )


def raw_csv_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and save a model from the raw sales files; return its train and test metrics."""
    lines = read_table(spark, data_dir, "csv_lines")
    return workflow.train_from_lines(lines, Store.for_job(spark, "raw_csv_to_model"))


def score_encoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the feature files, then reload it to score them and the sparse files."""
    store = Store.for_job(spark, "score_encoded_files")
    fit_predictions = training.fit_feature_files(
        read_table(spark, data_dir, "feature_lines"), store
    )
    model = ModelRegistry(store).tables().newest()

    def score_table(table_name: str, file_format: str) -> DataFrame:
        lines = read_table(spark, data_dir, table_name)
        scored = training.score_lines(
            lines, file_format, model, store.child(table_name)
        )
        return scored.select(
            lit(table_name).alias("source_table"), "line_id", "label", "prediction"
        )

    pre_save_df = fit_predictions.selectExpr(
        "line_id", "prediction AS prediction_before_save"
    )
    dense_df = score_table("feature_lines", training.FEATURE_FILES)
    dense_df = dense_df.join(pre_save_df, "line_id", "left").select(
        *dense_df.columns, "prediction_before_save"
    )
    return dense_df.unionByName(
        score_table("sparse_lines", training.SPARSE_TEXT), allowMissingColumns=True
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on sales and closed listings; promote the model if it does better on recent closings."""
    tables = (
        read_table(spark, data_dir, name) for name in ("homes", "listings", "closings")
    )
    store = Store.for_job(spark, "retrain_and_promote")
    return promotion.retrain_and_promote(
        *tables, ModelTables.read(spark, data_dir), store
    )


def box_cox_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model with its fitted Box-Cox transforms, then reload it to score the latest listings."""
    store = Store.for_job(spark, "box_cox_model")
    modelling.fit_powered_and_save(
        read_table(spark, data_dir, "homes"), HOMES, QUICK_SETTINGS, store
    )
    listings = get_latest_listings(read_table(spark, data_dir, "listings"))
    tables = ModelRegistry(store).tables()
    return modelling.score_with_inputs(
        listings, tables, store, "listing_id", "revision"
    )


def subsampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate per-tree row subsampling rates of 1.0 and 0.5 with two seeds."""
    fixed_params = {
        name: [getattr(QUICK_SETTINGS, name)]
        for name in ("n_trees", "max_depth", "learning_rate")
    }
    param_grid = {"subsample": [1.0, 0.5], "seed": [42, 123]} | fixed_params
    return tuning.compare_subsamples(
        read_table(spark, data_dir, "homes"), HOMES, param_grid
    ).drop(*fixed_params)
