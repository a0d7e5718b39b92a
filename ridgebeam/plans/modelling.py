"""Jobs that fit models on tables of raw columns, save them and score other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ridgebeam.boosting.blocks import TrainingSet
from ridgebeam.boosting.booster import Booster, train
from ridgebeam.boosting.objectives import SQUARED_ERROR, CrossEntropy, Objective
from ridgebeam.boosting.settings import FitSpec, Settings
from ridgebeam.functions import scores, sql
from ridgebeam.model import Model
from ridgebeam.operators import importance
from ridgebeam.operators.columns import filter_labelled
from ridgebeam.operators.encoding import Encoder
from ridgebeam.operators.metrics import compute_metrics
from ridgebeam.operators.scoring import predict, with_slot_values
from ridgebeam.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    Validation,
    assign_quantile_bins,
)
from ridgebeam.operators.vectors import keep_slots
from ridgebeam.plans.preparation import fit_powers
from ridgebeam.roles import Roles
from ridgebeam.runtime import create_small_dataframe, repartition_if_small
from ridgebeam.sources.models import (
    ModelRegistry,
    ModelTables,
    get_latest_record,
    settings_from_record,
)
from ridgebeam.sources.store import Store


def build_training_examples(
    rows: DataFrame, encoder: Encoder, label: str | None = None
) -> DataFrame:
    """Add the feature vector, ``label`` and ``row_key`` columns that the trainer expects."""
    label = col(sql.quoted(label or encoder.roles.label))
    key = col(sql.quoted(encoder.roles.key))
    return encoder.encode(repartition_if_small(rows)).withColumns(
        {"label": label, "row_key": key}
    )


def fit_model(
    rows: DataFrame,
    encoder: Encoder,
    settings: Settings,
    objective: Objective = SQUARED_ERROR,
    label: str | None = None,
) -> Model:
    """Fit on all ``rows``, whose labels must be finite."""
    forest = train(build_training_examples(rows, encoder, label), settings, objective)
    return Model(settings, forest, encoder.features())


def fit_labelled(rows: DataFrame, roles: Roles, settings: Settings) -> Model:
    """Fit encoders and a regression model on all rows that have a finite label."""
    rows = filter_labelled(rows, roles.label)
    return fit_model(rows, Encoder.fit(rows, roles), settings)


def fit_and_predict(
    rows: DataFrame,
    roles: Roles,
    settings: Settings,
    validation: Validation = Validation(),
) -> tuple[Model, DataFrame]:
    """Split labelled rows into training and test sets, fit on the training set, and score both."""
    split_df = validation.split(filter_labelled(rows, roles.label), roles.key)
    model = fit_labelled(split_df.filter(IS_TRAIN), roles, settings)
    return model, predict(split_df, model)


def classify_quantile_bins(
    rows: DataFrame,
    roles: Roles,
    settings: Settings,
    n_bins: int,
    validation: Validation = Validation(),
) -> DataFrame:
    """Fit a classifier on ``n_bins`` quantile bins of the label, holding out a test set.

    Adds ``split_name``, ``true_class``, ``probabilities`` and ``predicted_class``.
    """
    binned_df = assign_quantile_bins(
        filter_labelled(rows, roles.label), roles.label, n_bins, "true_class"
    )
    split_df = validation.split(binned_df, roles.key)
    train_df = split_df.filter(IS_TRAIN)
    encoder = Encoder.fit(train_df, roles)
    model = fit_model(train_df, encoder, settings, CrossEntropy(n_bins), "true_class")
    scored_df = predict(split_df, model, "probabilities")
    return scored_df.withColumn(
        "predicted_class", expr(scores.top_index("probabilities"))
    )


def fit_standalone_trees(
    rows: DataFrame, roles: Roles, settings: Settings
) -> DataFrame:
    """Fit a regression model and return a self-contained node table for scoring.

    Thresholds are in the columns' original units; the first tree's leaves include the base score.
    """
    rows = filter_labelled(rows, roles.label)
    model = fit_model(rows, Encoder.fit(rows, roles).unscaled(), settings)
    nodes = importance.with_feature_metadata(model.feature_table(), model.node_table())
    base_score_expr = f"IF(tree_no = 0, {sql.double(settings.base_score)}, 0D)"
    return nodes.withColumn("leaf_value", expr(f"leaf_value + {base_score_expr}"))


def compute_exact_learning_curve(
    rows: DataFrame, roles: Roles, settings: Settings, store: Store
) -> DataFrame:
    """Fit with exact split finding; return each tree's ``n_leaves`` and the ``rmse`` after it.

    Writes the trees to 'nodes'.
    """
    rows = filter_labelled(rows, roles.label)
    encoder = Encoder.fit(rows, roles).unscaled()
    examples = build_training_examples(rows, encoder)
    with TrainingSet(examples, max_bins=None) as data, Booster(
        data, [FitSpec(settings)]
    ) as booster:
        booster.boost(settings.n_trees)
        model = Model(settings, booster.forest(0), encoder.features())
        rmse = booster.mean_losses()[0][:, 0] ** 0.5
    curve_df = create_small_dataframe(
        store.spark, enumerate(rmse), "tree_no int, rmse double"
    )
    leaf_count = count("leaf_value").cast("int").alias("n_leaves")
    tree_stats = write_nodes(model, store).groupBy("tree_no").agg(leaf_count)
    return tree_stats.join(curve_df, "tree_no").withColumn(
        "rmse", expr("nanvl(rmse, NULL)")
    )


def write_nodes(model: Model, store: Store) -> DataFrame:
    """Write a model's trees, with the column and level of each split, to 'nodes'."""
    return store.write(
        "nodes",
        importance.with_feature_metadata(model.feature_table(), model.node_table()),
    )


def select_and_refit(
    rows: DataFrame,
    roles: Roles,
    settings: Settings,
    store: Store,
    validation: Validation = Validation(),
) -> DataFrame:
    """Compare a model fitted on all features with one refitted on those with at least average gain.

    Writes the selected features to 'kept_features'.
    """
    split_df = validation.split(filter_labelled(rows, roles.label), roles.key)
    encoder = Encoder.fit(split_df, roles)
    vectors = build_training_examples(split_df.filter(IS_TRAIN), encoder).select(
        "label", "slots", "feature_values"
    )
    examples = Store.scratch(store.spark, "examples").write("examples", vectors)

    full_model = Model(settings, train(examples, settings), encoder.features())
    selected_df = importance.select_important_features(
        full_model.feature_table(), full_model.node_table()
    )
    selected_df = store.write("kept_features", selected_df)
    # Without splits every feature is selected; otherwise only used ones are, few enough to collect.
    slots = [
        feature.slot
        for feature in selected_df.filter("mean_gain > 0").select("slot").collect()
    ]
    forest = (
        train(keep_slots(examples, slots), settings) if slots else full_model.forest
    )
    reduced_model = Model(settings, forest, full_model.features)

    test_df = split_df.filter(IS_TEST)
    n_train = examples.count()
    results = []
    for variant, model, width in (
        ("all", full_model, 0),
        ("selected", reduced_model, len(slots)),
    ):
        n_test, r2 = compute_metrics(
            predict(test_df, model), [], ["n", "r2"], roles.label
        ).first()
        results.append(
            (variant, n_train, n_test, encoder.width, width or encoder.width, r2)
        )
    schema = (
        "variant string, n_train bigint, n_test bigint, n_candidates int, n_features int, "
        "test_r2 double"
    )
    return create_small_dataframe(store.spark, results, schema)


def fit_and_save(
    rows: DataFrame,
    roles: Roles,
    settings: Settings,
    store: Store,
    name: str = "fitted",
) -> Model:
    """Fit on all labelled rows and save the model with its settings and encoders."""
    return ModelRegistry(store).save(fit_labelled(rows, roles, settings), name)


def fit_powered_and_save(
    rows: DataFrame,
    roles: Roles,
    settings: Settings,
    store: Store,
    name: str = "powered",
) -> Model:
    """Like :func:`fit_and_save`, but save Box-Cox lambdas in the model instead of scaling ranges.

    Columns that can't be transformed keep their original units, and are logged and listed in
    'lambdas'.
    """
    rows = filter_labelled(rows, roles.label)
    encoder = Encoder.fit(rows, roles).with_powers(fit_powers(rows, roles, store))
    return ModelRegistry(store).save(fit_model(rows, encoder, settings), name)


def score_with_inputs(
    rows: DataFrame, tables: ModelTables, store: Store, *keep: str
) -> DataFrame:
    """Like :func:`load_and_score`, but include the model's numeric inputs as ``numeric_values``.

    The inputs and the prediction are null for rows outside the domain of a power transform.
    """
    model = tables.newest()
    numeric_features = model.feature_table().filter("category IS NULL")
    scored_df = with_slot_values(
        predict(rows, model), numeric_features, "numeric_values"
    )
    inputs = "IF(prediction IS NULL, NULL, numeric_values) AS numeric_values"
    return store.write(
        "scored", scored_df.selectExpr(*map(sql.quoted, keep), inputs, "prediction")
    )


def load_and_score(
    rows: DataFrame, tables: ModelTables, store: Store, *keep: str
) -> DataFrame:
    """Score with the latest saved model; write the predictions and ``keep`` columns to 'scored'."""
    model = tables.newest()
    scored_df = predict(rows, model).withColumn(
        "model_id", lit(model.model_id).cast("bigint")
    )
    return store.write(
        "scored", scored_df.select(*map(sql.quoted, keep), "model_id", "prediction")
    )


def refit_latest(
    rows: DataFrame, roles: Roles, saved_models: DataFrame, store: Store
) -> tuple[Model, int]:
    """Refit with the latest saved settings; return the new model and the source model's ID.

    The new model is saved with an ID greater than any in ``saved_models``, which is left unchanged.
    """
    record = get_latest_record(saved_models)
    model = fit_labelled(rows, roles, settings_from_record(record))
    max_id = saved_models.agg(F.max("model_id")).first()[0]
    return (
        ModelRegistry(store).save(model, record.model_name, after=max_id),
        record.model_id,
    )
