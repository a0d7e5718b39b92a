"""Training and scoring jobs for pre-encoded vectors: exported feature files and sparse text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ridgebeam.boosting.booster import train
from ridgebeam.boosting.forest import Forest
from ridgebeam.boosting.settings import QUICK_SETTINGS, Settings
from ridgebeam.model import Model
from ridgebeam.operators import importance
from ridgebeam.operators.metrics import compute_metrics
from ridgebeam.operators.scoring import predict_vectors
from ridgebeam.operators.splitting import IS_TEST, IS_TRAIN, Validation
from ridgebeam.sources import sparse_text
from ridgebeam.sources.feature_csv import FeatureFiles
from ridgebeam.sources.lines import read_lines
from ridgebeam.sources.models import ModelRegistry
from ridgebeam.sources.store import Store

TEST_METRICS = (
    "n",
    "explained_variance",
    "r2",
    "max_error",
    "mae",
    "median_abs_error",
    "mse",
)
FORMATS = FEATURE_FILES, SPARSE_TEXT = "features", "sparse"
# Sparse text has no feature names, so models trained on it derive them from the slot index.
_DEFAULT_FEATURE_NAME_EXPR = "concat('f', string(slot))"


def train_inspect_export(
    lines: DataFrame,
    store: Store,
    settings: Settings = QUICK_SETTINGS,
    validation: Validation = Validation(),
) -> DataFrame:
    """Train on feature files and on their sparse text export; return both models' predictions.

    Matching predictions show that the export is lossless. Writes 'sparse_text', 'models' (with
    their node tables), 'predictions', 'test_metrics' and 'importances'.
    """
    files = FeatureFiles.of(lines)
    dense = validation.split(files.load(store).filter("has_label"), "line_id")
    # The format has no key field, so append the line ID as a trailing comment.
    line_with_id = expr("concat(line_text, ' # ', string(line_id))")
    exported = sparse_text.with_line_text(dense).withColumn("line_text", line_with_id)
    sparse_text.write(exported, files.features(), files.width, store)
    reloaded = sparse_text.read_back(store).withColumn(
        "line_id", col("comment").cast("bigint")
    )
    sparse = store.write("sparse_rows", reloaded)

    registry = ModelRegistry(store)
    scored = {}
    model_ids = []
    for model_name, vectors in (("dense", dense), ("sparse", sparse)):
        model = Model(
            settings, _train(vectors.filter(IS_TRAIN), settings), files.features()
        )
        model_ids.append(registry.save(model, model_name).model_id)
        scored[model_name] = predict_vectors(
            vectors, registry.load(model_ids[-1]).forest, f"{model_name}_prediction"
        )
    predictions = store.write(
        "predictions",
        scored["dense"]
        .select("line_id", "split_name", "label", "dense_prediction")
        .join(scored["sparse"].select("line_id", "sparse_prediction"), "line_id"),
    )

    test_predictions = predictions.filter(IS_TEST).selectExpr(
        "label",
        "stack(2, 'dense', dense_prediction, 'sparse', sparse_prediction) "
        "AS (model_name, prediction)",
    )
    store.write(
        "test_metrics", compute_metrics(test_predictions, ["model_name"], TEST_METRICS)
    )
    tables = registry.tables()
    importances = importance.compute_importance_by_type(tables.features, tables.nodes)
    store.write("importances", importances.filter(col("model_id").isin(model_ids)))
    return predictions


def fit_sparse_text(
    lines: DataFrame, width: int, store: Store, settings: Settings = QUICK_SETTINGS
) -> DataFrame:
    """Train on the sparse text lines whose ``split_name`` is 'train' and score the 'test' split.

    Writes 'quarantine' and 'models'.
    """
    vectors = sparse_text.load(lines, width, store)
    forest = _train(vectors.filter(IS_TRAIN), settings)
    slots = store.spark.range(width, numPartitions=1).selectExpr("int(id) AS slot")
    features = slots.withColumn("feature_name", expr(_DEFAULT_FEATURE_NAME_EXPR))
    ModelRegistry(store).save(Model(settings, forest, features), "sparse")
    return predict_vectors(vectors.filter(IS_TEST), forest)


def fit_feature_files(
    lines: DataFrame, store: Store, settings: Settings = QUICK_SETTINGS
) -> DataFrame:
    """Train on all labelled lines of the feature files and return the in-sample predictions.

    Saves the model to 'models', with its vector width and ordered feature names.
    """
    files = FeatureFiles.of(lines)
    vectors = files.load(store).filter("has_label")
    forest = _train(vectors, settings)
    ModelRegistry(store).save(Model(settings, forest, files.features()), "dense")
    return predict_vectors(vectors, forest)


def score_files(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    file_format: str,
    output_folder: str,
    width: int | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Run :func:`score_lines` on a folder of files, using the latest saved model by default."""
    tables = ModelRegistry(Store(spark, model_folder)).tables()
    model = tables.newest() if model_id is None else tables.model(model_id)
    if width is None and file_format == SPARSE_TEXT:
        width = sparse_text.stated_width(spark, input_folder)
    lines = read_lines(spark, input_folder)
    return score_lines(lines, file_format, model, Store(spark, output_folder), width)


def score_lines(
    lines: DataFrame,
    file_format: str,
    model: Model,
    store: Store,
    width: int | None = None,
) -> DataFrame:
    """Score lines from feature files or sparse text with a saved model.

    Feature files must match the model's vector width and its ordered feature names, if it has any.
    Sparse text has no header, so only its declared ``width``, if given, is checked. Incompatible
    input raises ``ValueError``. Writes predictions to 'scored' and malformed lines to 'quarantine'.
    """
    expected_width = model.features.count()
    if file_format == FEATURE_FILES:
        files = FeatureFiles.of(lines)
        if files.header:
            _require_width(files.width, expected_width)
            _require_feature_names(files.features(), model.features)
        vectors = files.load(store).withColumn(
            "label", expr("IF(has_label, label, NULL)")
        )
    elif file_format == SPARSE_TEXT:
        _require_width(expected_width if width is None else width, expected_width)
        vectors = sparse_text.load(lines, expected_width, store)
    else:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    output_columns = ("line_id", "file_name", "line_no", "label", "prediction")
    return store.write(
        "scored", predict_vectors(vectors, model.forest).select(*output_columns)
    )


def _train(vectors: DataFrame, settings: Settings) -> Forest:
    return train(vectors.withColumn("row_key", col("line_id")), settings)


def _require_width(width: int, expected_width: int) -> None:
    if width != expected_width:
        raise ValueError(
            f"the input has {width} features, but the model has {expected_width}"
        )


def _require_feature_names(
    input_features: DataFrame, model_features: DataFrame
) -> None:
    if model_features.filter(f"feature_name != {_DEFAULT_FEATURE_NAME_EXPR}").isEmpty():
        return
    joined = input_features.withColumnRenamed("feature_name", "found").join(
        model_features, "slot"
    )
    if mismatch := joined.filter("found != feature_name").orderBy("slot").first():
        raise ValueError(
            f"the header has {mismatch.found!r} in slot {mismatch.slot}, but the model {mismatch.feature_name!r}"
        )
