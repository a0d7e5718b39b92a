"""End-to-end pipeline that tunes, saves and evaluates a model from raw sales files."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.boosting.settings import LEARNING_RATE_GRID, Grid
from ridgebeam.functions import sql
from ridgebeam.operators import importance
from ridgebeam.operators.metrics import compute_metrics
from ridgebeam.operators.splitting import Validation
from ridgebeam.plans.preparation import write_feature_table
from ridgebeam.plans.tuning import tune_with_holdout
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources import feature_csv, sales_csv
from ridgebeam.sources.lines import fingerprint, read_lines
from ridgebeam.sources.sales_csv import SALES_LAYOUT, Layout
from ridgebeam.sources.store import Store


def train_from_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    layout: Layout = SALES_LAYOUT,
    grid: Grid = LEARNING_RATE_GRID,
    validation: Validation = Validation(),
) -> DataFrame:
    """Run :func:`train_from_lines` on a folder of CSV files."""
    lines = read_lines(spark, input_folder)
    return train_from_lines(
        lines, Store(spark, output_folder), layout, grid, validation
    )


def train_from_lines(
    lines: DataFrame,
    store: Store,
    layout: Layout = SALES_LAYOUT,
    grid: Grid = LEARNING_RATE_GRID,
    validation: Validation = Validation(),
) -> DataFrame:
    """Validate, encode, tune, refit and evaluate; return the train and test metrics.

    The stages write 'quarantine', 'line_counts', 'missing_values', 'feature_map', 'feature_table',
    'fold_scores', 'models', 'predictions', 'importances' and 'evaluation'. Rerunning on the same
    store skips completed stages, and fails if the input or settings have changed.
    """
    store.pin("input", {"lines": fingerprint(lines), "layout": asdict(layout)})
    sales = sales_csv.read_loaded(store)
    if sales is None:
        sales = sales_csv.load(lines, store, layout)
    encoder = write_feature_table(sales, store, layout)

    def read_labelled_vectors() -> DataFrame:
        vectors = feature_csv.read_back(
            store.spark, store.latest("feature_table"), encoder.width
        )
        return vectors.filter("has_label").select(
            "line_id", "label", "slots", "feature_values"
        )

    matrix = store.write_once("matrix", read_labelled_vectors)
    features = encoder.features()
    search, predictions = tune_with_holdout(
        matrix, "line_id", features, grid, store, validation
    )
    model = search.model
    store.write_once(
        "importances",
        lambda: importance.rank_source_columns(
            model.feature_table(), model.node_table()
        ),
    )

    metrics_df = compute_metrics(
        predictions, ["split_name"], ["n", "pearson_r", "r2", "rmse"]
    )
    evaluation = (
        create_small_dataframe(
            store.spark, [("train",), ("test",)], "split_name string"
        )
        .join(metrics_df, "split_name", "left")
        .selectExpr(
            "split_name",
            "coalesce(n, 0) AS n",
            f"{sql.double(model.settings.learning_rate)} AS learning_rate",
            "pearson_r",
            "r2",
            "rmse",
        )
    )
    return store.write_once("evaluation", lambda: evaluation)
