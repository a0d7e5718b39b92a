"""Run jobs and reports from the command line. Paths may be on any file system Spark supports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from ridgebeam.boosting.settings import (
    FULL_GRID,
    LEARNING_RATE_GRID,
    QUICK_SETTINGS,
    Grid,
    Settings,
    expand_grid,
)
from ridgebeam.functions import sql
from ridgebeam.housing import (
    CLOSINGS_SCHEMA,
    ESTIMATES_SCHEMA,
    LISTINGS_SCHEMA,
    SPARSE_WIDTH,
)
from ridgebeam.operators import scoring
from ridgebeam.operators.splitting import TEST_FRACTION, Validation
from ridgebeam.plans import modelling, preparation, promotion, training, tuning
from ridgebeam.plans.history import ImportanceHistory
from ridgebeam.plans.workflow import train_from_folder
from ridgebeam.queries.catalog import QUERIES
from ridgebeam.roles import Roles
from ridgebeam.runtime import session_builder
from ridgebeam.sources.feature_csv import FeatureFiles
from ridgebeam.sources.lines import read_lines_per_path, read_lines
from ridgebeam.sources.models import ModelRegistry
from ridgebeam.sources.sales_csv import SALES_LAYOUT, Layout
from ridgebeam.sources.store import OUTPUT_DIR_CONF, Store
from ridgebeam.sources.tables import stream_files
from ridgebeam.streaming import listings as feeds
from ridgebeam.streaming.ingest import SalesIngest
from ridgebeam.streaming.run_metrics import RunMetrics


def workflow(
    spark: SparkSession,
    sales_files: str,
    output: str,
    layout: Layout = SALES_LAYOUT,
    grid: Grid = LEARNING_RATE_GRID,
    validation: Validation = Validation(),
) -> DataFrame:
    """Train, tune and save a model from raw sales files. Rerun to resume."""
    return train_from_folder(spark, sales_files, output, layout, grid, validation)


def prepare(
    spark: SparkSession, sales_files: str, output: str, layout: Layout = SALES_LAYOUT
) -> DataFrame:
    """Convert raw sales files to a CSV feature table."""
    lines = read_lines(spark, sales_files)
    return preparation.prepare_feature_table(lines, Store(spark, output), layout)[
        1
    ].feature_map


def reload(spark: SparkSession, feature_files: str, output: str) -> DataFrame:
    """Store exported feature files as a matrix with finite values and sanitized feature names."""
    return FeatureFiles.of(read_lines(spark, feature_files)).load(Store(spark, output))


def tune(
    spark: SparkSession,
    feature_files: str,
    output: str,
    history: str,
    grid: Grid = FULL_GRID,
    validation: Validation = Validation(),
) -> DataFrame:
    """Run a grid search on exported feature files and refit the best model. Rerun to resume."""
    lines = read_lines(spark, feature_files)
    log = ImportanceHistory(Store(spark, history))
    report = tuning.tune_and_evaluate(
        lines, Store(spark, output), log, grid, validation
    )
    return report.orderBy(desc("mean_r2"), "candidate")


def train(
    spark: SparkSession,
    feature_files: str,
    output: str,
    settings: Settings = QUICK_SETTINGS,
    validation: Validation = Validation(),
) -> DataFrame:
    """Fit on exported feature files and on their sparse export; evaluate and save both models."""
    store = Store(spark, output)
    training.train_inspect_export(
        read_lines(spark, feature_files), store, settings, validation
    )
    return store.read("test_metrics")


def train_sparse(
    spark: SparkSession,
    train_files: str,
    test_files: str,
    output: str,
    width: int = SPARSE_WIDTH,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Fit on sparse text with zero-based indices, save the model and score the test files."""
    train_lines, test_lines = (
        lines.withColumn("split_name", lit(split))
        for split, lines in zip(
            ("train", "test"), read_lines_per_path(spark, train_files, test_files)
        )
    )
    store = Store(spark, output)
    scored = training.fit_sparse_text(
        train_lines.union(test_lines), width, store, settings
    )
    return store.write(
        "predictions", scored.select("file_name", "line_no", "label", "prediction")
    )


def fit(
    spark: SparkSession,
    table: str,
    models: str,
    layout: Layout = SALES_LAYOUT,
    settings: Settings = QUICK_SETTINGS,
    box_cox: bool = False,
) -> DataFrame:
    """Fit on a Parquet table and save the model and its encoders to the model registry."""
    store = Store(spark, models)
    job = modelling.fit_powered_and_save if box_cox else modelling.fit_and_save
    job(spark.read.parquet(table), layout.roles, settings, store)
    return ModelRegistry(store).tables().models.orderBy(desc("model_id"))


def refit(
    spark: SparkSession, table: str, models: str, layout: Layout = SALES_LAYOUT
) -> DataFrame:
    """Refit on a Parquet table with the latest model's settings and register the new model."""
    registry = ModelRegistry(Store(spark, models))
    df = spark.read.parquet(table)
    saved_models = registry.tables().models
    modelling.refit_latest(df, layout.roles, saved_models, registry.store)
    return registry.tables().models.orderBy(desc("model_id"))


def score(
    spark: SparkSession, table: str, models: str, output: str, keep: str = ""
) -> DataFrame:
    """Score a Parquet table with the latest model in the model registry."""
    df = spark.read.parquet(table)
    tables = ModelRegistry(Store(spark, models)).tables()
    keep_columns = keep.split(",") if keep else df.columns
    return modelling.load_and_score(df, tables, Store(spark, output), *keep_columns)


def score_files(
    spark: SparkSession,
    models: str,
    files: str,
    file_format: str,
    output: str,
    width: int | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Score feature files or sparse text with a model tuned or trained on either format."""
    return training.score_files(
        spark, models, files, file_format, output, width, model_id
    )


def explain(
    spark: SparkSession, table: str, models: str, output: str, key: str
) -> DataFrame:
    """Compute feature contributions to the latest model's prediction for each row of a table."""
    model = ModelRegistry(Store(spark, models)).tables().newest()
    contributions = scoring.explain(spark.read.parquet(table), model, sql.quoted(key))
    return Store(spark, output).write("contributions", contributions)


def retrain(
    spark: SparkSession,
    homes: str,
    listings: str,
    closings: str,
    models: str,
    output: str,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Refit on sales and closed listings; promote if it beats the latest model on recent ones."""
    registry = ModelRegistry(Store(spark, models))
    store = Store(spark, output)
    tables = map(spark.read.parquet, (homes, listings, closings))
    promotion.retrain_and_promote(
        *tables, registry.tables(), store, registry, test_share
    )
    return store.read("decision")


def merge(
    spark: SparkSession,
    table: str,
    sales_files: str,
    output: str,
    layout: Layout = SALES_LAYOUT,
) -> DataFrame:
    """Upsert raw sales files into a copy of a Parquet table in the output directory."""
    homes = spark.read.parquet(table)
    lines = read_lines(spark, sales_files)
    merged = preparation.merge_sales(homes, lines, Store(spark, output), layout)
    return (
        preparation.merge_outcomes(merged, homes, layout.roles.key)
        .groupBy("outcome")
        .count()
    )


def ingest(
    spark: SparkSession,
    sales_files: str,
    output: str,
    layout: Layout = SALES_LAYOUT,
    every: str | None = None,
) -> DataFrame:
    """Ingest the raw sales files that have landed in a directory since the last run."""
    job = SalesIngest(Store(spark, output), layout)
    job.start_on_folder(sales_files, every).awaitTermination()
    return job.quarantine()


def stream_prices(
    spark: SparkSession,
    listings: str,
    models: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update predicted prices for a listing stream, pinning the latest model on the first run."""
    job = feeds.ListingPrices(Store(spark, output))
    model = ModelRegistry(Store(spark, models)).tables().newest()
    job.start(
        stream_files(spark, listings, LISTINGS_SCHEMA), model, every
    ).awaitTermination()
    return job.read()


def stream_missing(
    spark: SparkSession, listings: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain missing value counts per column and month for a listing stream."""
    job = feeds.MissingValueMonitor(Store(spark, output))
    job.start(stream_files(spark, listings, LISTINGS_SCHEMA), every).awaitTermination()
    return job.read()


def stream_encoders(
    spark: SparkSession, listings: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the categorical levels and numeric ranges of a listing stream."""
    job = feeds.EncoderStatistics(Store(spark, output))
    job.start(stream_files(spark, listings, LISTINGS_SCHEMA), every).awaitTermination()
    return job.read()


def stream_closings(
    spark: SparkSession,
    listings: str,
    closings: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Join a listing stream with the stream of subsequent closing prices."""
    job = feeds.ClosedListings(Store(spark, output))
    features = stream_files(spark, listings, LISTINGS_SCHEMA)
    job.start(
        features, stream_files(spark, closings, CLOSINGS_SCHEMA), every
    ).awaitTermination()
    return job.read().select("listing_id", "revision", "closing_id", "sale_price")


def stream_metrics(
    spark: SparkSession,
    estimates: str,
    homes: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update each run's error metrics as its predictions are logged."""
    job = RunMetrics(Store(spark, output))
    stream = stream_files(spark, estimates, ESTIMATES_SCHEMA)
    job.start(stream, spark.read.parquet(homes), every).awaitTermination()
    return job.read()


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    save_to: str | None = None,
    outputs: str = "",
) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    previous_output_dir = spark.conf.get(OUTPUT_DIR_CONF, "")
    spark.conf.set(OUTPUT_DIR_CONF, outputs or previous_output_dir)
    try:
        result = QUERIES[name](spark, tables)
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, previous_output_dir)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return spark.read.parquet(save_to)


def _parse_json(argument: str) -> dict:
    return json.loads(
        argument if argument.lstrip().startswith("{") else Path(argument).read_text()
    )


def _layout(argument: str) -> Layout:
    spec = _parse_json(argument)
    columns = tuple(spec["columns"])
    label = spec.get("label", columns[-1])
    return Layout(
        columns, Roles(spec["key"], spec["numeric"], spec["categorical"], label)
    )


def _grid(argument: str) -> Grid:
    grid = _parse_json(argument)
    expand_grid(grid)
    return grid


def _with_argparse_errors(
    converter: Callable[[str], object],
) -> Callable[[str], object]:
    """Wrap a converter so that argparse reports why a value is invalid."""

    def wrapper(argument: str) -> object:
        try:
            return converter(argument)
        except (KeyError, OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"{type(error).__name__}: {error}"
            ) from error

    return wrapper


_COMMANDS = (
    workflow,
    prepare,
    reload,
    tune,
    train,
    train_sparse,
    fit,
    refit,
    retrain,
    score,
    score_files,
    explain,
    merge,
    ingest,
    stream_prices,
    stream_missing,
    stream_encoders,
    stream_closings,
    stream_metrics,
    query,
)
_OPTIONS = {
    "layout": {
        "type": _with_argparse_errors(_layout),
        "help": "JSON, or a JSON file, of columns, key, numeric, categorical and optionally label",
    },
    "grid": {
        "type": _with_argparse_errors(_grid),
        "help": 'JSON, or a JSON file, such as {"max_depth": [3, 5], "n_trees": [50, 100]}',
    },
    "settings": {
        "type": _with_argparse_errors(
            lambda argument: replace(QUICK_SETTINGS, **_parse_json(argument))
        ),
        "help": 'JSON, or a JSON file, such as {"n_trees": 100, "learning_rate": 0.1}',
    },
    "validation": {
        "type": _with_argparse_errors(
            lambda argument: Validation(**_parse_json(argument))
        ),
        "help": 'JSON, or a JSON file, such as {"test_share": 0.3, "seed": 7, "n_folds": 5}',
    },
    "test_share": {
        "type": _with_argparse_errors(
            lambda argument: Validation(float(argument)).test_share
        ),
        "help": "share of the closed listings on which the models are compared",
    },
    "box_cox": {
        "action": "store_true",
        "help": "apply fitted powers instead of min-max scaling",
    },
    "file_format": {"choices": training.FORMATS},
    "model_id": {"type": int, "help": "the model to use (default: the newest)"},
    "outputs": {
        "help": "folder for what the job writes, in which a later run resumes it"
    },
    "width": {"type": int, "help": "number of slots"},
    "keep": {
        "help": "comma-separated columns to keep beside the prediction (default: all)"
    },
    "every": {
        "help": "keep running, looking for files at this interval, such as '1 minute'"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "save_to": {"help": "new folder for the result, as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridgebeam", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            options = _OPTIONS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridgebeam").setLevel(logging.INFO)
    handler(session_builder().getOrCreate(), **options).show(truncate=40)
