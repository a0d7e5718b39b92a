"""Score DataFrames and sparse vectors with tree models.

Scoring is a projection: it needs no shuffle, supports streaming, and reads only the columns that
the trees split on. It runs on Arrow batches, because thousands of nodes expressed as SQL would
exceed the JVM's compilation limits.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, from_json, lit, transform, when

from ridgebeam.boosting import shapley
from ridgebeam.boosting.forest import Forest
from ridgebeam.boosting.objectives import SquaredError
from ridgebeam.functions import sql, values
from ridgebeam.model import Model
from ridgebeam.operators.encoding import is_box_cox_feature
from ridgebeam.operators.vectors import collect_dense_features
from ridgebeam.roles import require_columns
from ridgebeam.runtime import broadcast_if_small, ship_library, create_small_dataframe

# Takes a forest and its input matrix; returns one row per result and one column per input row.
EvaluationFn = Callable[[Forest, np.ndarray], np.ndarray]
# Also takes the labels; returns named columns aggregated over all input rows.
SummaryFn = Callable[[Forest, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def predict(df: DataFrame, model: Model, output_col: str = "prediction") -> DataFrame:
    """Add a regression prediction, or an array of class probabilities, to raw rows.

    The result is null for rows outside the domain of any of the model's power transforms.
    """
    prediction = _unwrap_results(_evaluate(df, [model], Forest.predict), model.forest)
    if box_cox_cols := model.powered_columns():
        require_columns(df, box_cox_cols)
        in_domain = " AND ".join(
            values.in_box_cox_domain(sql.quoted(col)) for col in box_cox_cols
        )
        prediction = when(F.expr(in_domain), prediction)
    return df.withColumn(output_col, prediction)


def predict_with_assigned_model(
    df: DataFrame, models: Sequence[Model], index_col: str
) -> DataFrame:
    """Add a ``prediction`` from the regression model selected by each row's ``index_col``."""
    forests, model_features, builder = _prepare_scoring(df, models)

    @arrow_udf("double")
    def score(*batch: pa.Array) -> pa.Array:
        *columns, model_indices = batch
        predictions = np.full(len(model_indices), np.nan)
        for model_index, (forest, features) in enumerate(zip(forests, model_features)):
            row_indices = np.flatnonzero(model_indices.to_numpy() == model_index)
            [matrix] = builder.matrices(
                [col.take(row_indices) for col in columns], [features]
            )
            predictions[row_indices] = forest.predict(matrix)[0]
        return pa.array(predictions)

    return df.withColumn("prediction", score(*builder.columns(), index_col))


def explain(df: DataFrame, model: Model, *keep: str) -> DataFrame:
    """Return a ``contribution`` per input row and ``source_column`` a regression model splits on.

    The contribution is the column's exact Shapley value, with all its slots treated as one player.
    A row's contributions sum to its ``prediction`` minus the ``baseline``, the cover-weighted mean.
    """
    source_cols = [feature.source_column for feature in model.split_features()]
    distinct_cols = sorted(set(source_cols))
    players = [distinct_cols.index(col) for col in source_cols]

    def predict_and_explain(forest: Forest, matrix: np.ndarray) -> np.ndarray:
        return np.vstack(
            (
                forest.predict(matrix),
                shapley.compute_shapley_values(forest, players, matrix),
            )
        )

    return (
        df.select(*keep, _evaluate(df, [model], predict_and_explain).alias("_results"))
        .selectExpr(
            *keep,
            "_results[0] AS prediction",
            "posexplode_outer(_results) AS (_no, _own)",
        )
        .filter("_no > 0")
        .selectExpr(
            *keep,
            f"{sql.name_at(distinct_cols, '_no - 1')} AS source_column",
            "_own AS contribution",
            f"{sql.double(shapley.compute_base_value(model.forest))} AS baseline",
            "prediction",
        )
    )


def predict_vectors(
    vectors: DataFrame, forest: Forest, output_col: str = "prediction"
) -> DataFrame:
    """Like :func:`predict`, for ``slots`` and ``feature_values`` vectors. Absent entries are 0."""
    ship_library(vectors.sparkSession)

    @arrow_udf("array<double>")
    def score(slots: pa.Array, feature_values: pa.Array) -> pa.Array:
        # Slots that the forest doesn't use are written to an extra dummy row.
        matrix = np.zeros((len(forest.slots) + 1, len(slots)))
        slot_indices = pc.index_in(slots.flatten(), pa.array(forest.slots)).fill_null(
            len(forest.slots)
        )
        row_indices = np.arange(len(slots)).repeat(
            slots.value_lengths().fill_null(0).to_numpy()
        )
        matrix[slot_indices.to_numpy(), row_indices] = (
            feature_values.flatten().to_numpy()
        )
        return _to_list_array(forest.predict(matrix))

    return vectors.withColumn(
        output_col, _unwrap_results(score("slots", "feature_values"), forest)
    )


def predict_with_each_model(
    df: DataFrame, models: Sequence[Model], *keep: str
) -> DataFrame:
    """Return ``model_id`` and ``prediction`` per input row and regression model, in one scan."""
    model_ids = sql.array((f"{model.model_id}L" for model in models), "bigint")
    scored_df = _explode_results(df, _evaluate(df, models, Forest.predict), keep)
    return scored_df.selectExpr(
        *keep, f"{model_ids}[place] AS model_id", "result AS prediction"
    )


def predict_staged(df: DataFrame, model: Model, *keep: str) -> DataFrame:
    """Return a regression model's cumulative ``prediction`` per input row and ``tree_count``."""
    scored_df = _explode_results(
        df, _evaluate(df, [model], _cumulative_predictions), keep
    )
    return scored_df.selectExpr(
        *keep, "place + 1 AS tree_count", "result AS prediction"
    )


def compute_staged_errors(df: DataFrame, model: Model, label: str) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` of a regression model at each ``tree_count``.

    Labels must be finite. Each batch is pre-aggregated in Python to one row of sums per tree.
    """

    def sum_errors(
        forest: Forest, matrix: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        errors = np.abs(_cumulative_predictions(forest, matrix) - labels)
        return {
            "tree_count": np.arange(1, len(errors) + 1, dtype=np.int32),
            "n": np.full(len(errors), len(labels)),
            "absolute": errors.sum(axis=1),
            "squared": np.square(errors).sum(axis=1),
        }

    schema = "tree_count int, n long, absolute double, squared double"
    return (
        _summarise_batches(df, model, label, sum_errors, schema)
        .groupBy("tree_count")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            F.expr("sum(absolute) / sum(n) AS mae"),
        )
    )


def compute_node_statistics(df: DataFrame, model: Model, label: str) -> DataFrame:
    """Return each node's training ``cover``, and the ``row_count`` and ``mean_label`` of its rows.

    Each batch is aggregated at the leaves only; the results are then rolled up to their ancestors.
    """

    def aggregate_leaves(
        forest: Forest, matrix: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        leaf_ids = np.array(list(forest.paths_end(matrix)), np.intp)
        has_label = np.isfinite(labels)
        labelled_leaf_ids = leaf_ids.reshape(-1, len(labels))[:, has_label].ravel()
        counts = np.bincount(leaf_ids.ravel())
        reached_leaves = np.flatnonzero(counts).astype(np.int32)
        label_sums = np.bincount(
            labelled_leaf_ids, np.tile(labels[has_label], len(leaf_ids)), len(counts)
        )
        return {
            "leaf": reached_leaves,
            "n": counts[reached_leaves],
            "labels": np.bincount(labelled_leaf_ids, minlength=len(counts))[
                reached_leaves
            ],
            "total": label_sums[reached_leaves].astype(float),
        }

    spark, nodes = df.sparkSession, model.forest.nodes
    batch_stats = _summarise_batches(
        df,
        model,
        label,
        aggregate_leaves,
        "leaf int, n long, labels long, total double",
    )
    leaf_stats = (
        batch_stats.groupBy("leaf")
        .sum("n", "labels", "total")
        .toDF(*batch_stats.columns)
    )
    lineage = list(model.forest.lineage())
    ancestors = broadcast_if_small(
        create_small_dataframe(spark, lineage, "leaf int, node int"), len(lineage)
    )
    node_stats = (
        leaf_stats.join(ancestors, "leaf")
        .groupBy("node")
        .agg(
            F.sum("n").alias("n"),
            F.expr("try_divide(sum(total), sum(labels)) AS mean_label"),
        )
    )
    indexed_nodes = nodes.append_column(
        "node", pa.array(np.arange(nodes.num_rows, dtype=np.int32))
    )
    return (
        spark.createDataFrame(indexed_nodes)
        .join(node_stats, "node", "left")
        .selectExpr(
            "tree_no", "node_no", "cover", "coalesce(n, 0) AS row_count", "mean_label"
        )
    )


def with_slot_values(df: DataFrame, features: DataFrame, output_col: str) -> DataFrame:
    """Add a dense array with the values of the given model ``features``, in ascending slot order.

    Each numeric column has its own expression, while indicators share one literal array, so the
    query plan doesn't grow with the number of levels. A slot without a level or a range is 0.
    """
    feature_rows = collect_dense_features(features)
    require_columns(df, {feature.source_column for feature in feature_rows})
    numeric_exprs = []
    categorical_cols = {}
    slot_specs = []
    for feature in feature_rows:
        if feature.category is None:
            slot_specs.append({"place": len(numeric_exprs)})
            numeric_exprs.append(_number(feature))
        else:
            index = categorical_cols.setdefault(
                feature.source_column, len(categorical_cols)
            )
            slot_specs.append({"place": index, "level": feature.category})
    levels = sql.array(
        (values.level(sql.quoted(col)) for col in categorical_cols), "string"
    )
    inputs = F.expr(
        f"array(struct({sql.array(numeric_exprs, 'double')} AS numbers, {levels} AS levels))"
    )
    specs_col = from_json(
        lit(json.dumps(slot_specs)), "array<struct<place: int, level: string>>"
    )

    def encode_slot(row: Column, spec: Column) -> Column:
        indicator = (row.levels[spec.place] == spec.level).cast("double")
        return when(spec.level.isNull(), row.numbers[spec.place]).otherwise(indicator)

    dense = transform(
        inputs, lambda row: transform(specs_col, lambda spec: encode_slot(row, spec))
    )
    return df.withColumn(output_col, dense[0])


def _number(feature: Row) -> str:
    col = sql.quoted(feature.source_column)
    if is_box_cox_feature(feature):
        return values.box_cox(col, feature.power)
    if not _has_range(feature):
        return "0D"
    return values.scaled(col, feature.min_value, feature.max_value)


def _unscaled_expr(feature: Row) -> str:
    if is_box_cox_feature(feature):
        return f"coalesce({_number(feature)}, 0D)"
    return values.finite_or_zero(sql.quoted(feature.source_column))


class _InputMatrixBuilder:
    """Builds model input matrices from the raw columns that the trees use.

    Each column is transferred to Python once, regardless of how many slots and models read it.
    """

    def __init__(self, features: Iterable[Row]) -> None:
        self.levels: dict[str, dict[str, int]] = {}
        self.numbers: dict[str, str] = {}
        for feature in features:
            if feature.category is not None:
                codes = self.levels.setdefault(feature.source_column, {})
                codes.setdefault(feature.category, len(codes))
            elif _has_range(feature):
                self.numbers[_unscaled_expr(feature)] = feature.source_column

    def columns(self) -> list[Column]:
        """Return the UDF input columns. Models without splits still need one for the row count."""
        level_exprs = [values.level(sql.quoted(name)) for name in self.levels]
        return [F.expr(expr) for expr in [*self.numbers, *level_exprs] or ["0"]]

    def matrices(
        self, batch: Sequence[pa.Array], model_features: list[list[Row]]
    ) -> Iterator[np.ndarray]:
        """Yield one input matrix per feature list from a batch of the UDF input columns."""
        numeric_values = {
            name: col.to_numpy() for name, col in zip(self.numbers, batch)
        }
        codes = {
            name: pc.index_in(col, pa.array(list(vocabulary), col.type))
            .fill_null(-1)
            .to_numpy()
            for (name, vocabulary), col in zip(
                self.levels.items(), batch[len(numeric_values) :]
            )
        }
        for features in model_features:
            matrix = np.empty((len(features), len(batch[0])))
            for row, feature in zip(matrix, features):
                name = feature.source_column
                if feature.category is not None:
                    row[:] = codes[name] == self.levels[name][feature.category]
                elif _has_range(feature):
                    factor, offset, span = values.get_scaling_params(
                        feature.min_value, feature.max_value
                    )
                    row[:] = (
                        numeric_values[_unscaled_expr(feature)] * factor - offset
                    ) / span
                else:
                    row[:] = np.nan
            yield matrix


def _has_range(feature: Row) -> bool:
    return feature.min_value is not None and feature.max_value is not None


def _prepare_scoring(
    df: DataFrame, models: Sequence[Model]
) -> tuple[list[Forest], list[list[Row]], _InputMatrixBuilder]:
    """Prepare for scoring; return each model's forest and split features, and a shared builder."""
    ship_library(df.sparkSession)
    model_features = [model.split_features() for model in models]
    builder = _InputMatrixBuilder(chain.from_iterable(model_features))
    require_columns(df, [*builder.numbers.values(), *builder.levels])
    return [model.forest for model in models], model_features, builder


def _evaluate(
    df: DataFrame,
    models: Sequence[Model],
    evaluation_fn: EvaluationFn,
    result_type: str = "double",
) -> Column:
    """Build an array column with all models' results for each raw row."""
    forests, model_features, builder = _prepare_scoring(df, models)

    @arrow_udf(f"array<{result_type}>")
    def score(*batch: pa.Array) -> pa.Array:
        results = map(evaluation_fn, forests, builder.matrices(batch, model_features))
        return _to_list_array(np.concatenate(list(results)))

    return score(*builder.columns())


def _summarise_batches(
    df: DataFrame, model: Model, label: str, summary_fn: SummaryFn, schema: str
) -> DataFrame:
    """Aggregate each Arrow batch with ``summary_fn``, passing null labels as NaN."""
    [forest], model_features, builder = _prepare_scoring(df, [model])

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *columns, labels = batch.columns
            [matrix] = builder.matrices(columns, model_features)
            yield pa.record_batch(
                summary_fn(forest, matrix, labels.fill_null(np.nan).to_numpy())
            )

    columns = [*builder.columns(), F.col(sql.quoted(label)).cast("double")]
    aliased_cols = (col.alias(f"_{i}") for i, col in enumerate(columns))
    return df.select(*aliased_cols).mapInArrow(summarise_partition, schema)


def _cumulative_predictions(forest: Forest, matrix: np.ndarray) -> np.ndarray:
    contributions = np.array(list(forest.contributions(matrix))).reshape(
        -1, matrix.shape[1]
    )
    return forest.base_score + contributions.cumsum(axis=0)


def _to_list_array(results: np.ndarray) -> pa.Array:
    offsets = np.arange(results.shape[1] + 1, dtype=np.int32) * len(results)
    return pa.ListArray.from_arrays(offsets, results.T.ravel())


def _unwrap_results(results: Column, forest: Forest) -> Column:
    return results[0] if isinstance(forest.objective, SquaredError) else results


def _explode_results(df: DataFrame, results: Column, keep: Sequence[str]) -> DataFrame:
    results_df = df.select(*keep, results.alias("_results"))
    return results_df.selectExpr(*keep, "posexplode_outer(_results) AS (place, result)")
