"""Pairwise correlations between many series, using pairwise-complete observations.

Rows are never exploded into pairs. Each task aggregates its rows to one set of moments per pair,
and only those partial aggregates are shuffled and merged (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ridgebeam.functions import measures, sql, values
from ridgebeam.operators.columns import unpivot_categorical, unpivot_numeric
from ridgebeam.operators.encoding import with_slots
from ridgebeam.roles import Roles
from ridgebeam.runtime import ship_library, create_small_dataframe

_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)
_RUN_COMPARISON_SCHEMA = f"{_MOMENTS_SCHEMA}, error_a double, error_b double, a_closer bigint, b_closer bigint"
_CANCELLATION_THRESHOLD = 1e-4
_MAX_TABLE_CELLS = 2**20
_PEARSON_EXPR = measures.clamp_correlation(
    "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
)


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered column pair, over the rows where both are finite."""
    ship_library(df.sparkSession)
    numeric_df = df.selectExpr(*(f"double({sql.quoted(name)})" for name in columns))
    moments_df = _merge_moments_across_partitions(
        numeric_df.mapInArrow(_compute_column_moments, _MOMENTS_SCHEMA)
    )
    column_pairs_df = create_small_dataframe(
        df.sparkSession,
        [
            (col_a, col_b, *sorted((a, b)))
            for a, col_a in enumerate(columns)
            for b, col_b in enumerate(columns)
        ],
        "column_a string, column_b string, a bigint, b bigint",
    )
    return column_pairs_df.join(moments_df, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        f"IF(a = b, sign({_PEARSON_EXPR}), {_PEARSON_EXPR}) AS pearson_r",
    )


def compare_runs(
    predictions_df: DataFrame, run_col: str, key_col: str, label_col: str
) -> DataFrame:
    """Compute errors and prediction correlation for each pair of runs, over keys both predicted.

    ``predictions_df`` must be unique on run and key, which bounds each key's collected list by the
    number of runs.
    """
    ship_library(predictions_df.sparkSession)
    entry_expr = f"(bigint({run_col}) AS run, prediction, abs({label_col} - prediction) AS error)"
    per_key_df = predictions_df.groupBy(key_col).agg(
        expr(f"collect_list({entry_expr}) AS entries")
    )
    moments_df = _merge_moments_across_partitions(
        per_key_df.select("entries").mapInArrow(
            _compute_run_moments, _RUN_COMPARISON_SCHEMA
        )
    )
    return moments_df.selectExpr(
        "a AS run_a",
        "b AS run_b",
        "n",
        "sqrt(error_a / n) AS rmse_a",
        "sqrt(error_b / n) AS rmse_b",
        "a_closer",
        "b_closer",
        f"{_PEARSON_EXPR} AS prediction_r",
    )


def label_correlations(df: DataFrame, roles: Roles) -> DataFrame:
    """Compute each encoded feature's correlation with the label, over rows with a finite label.

    A one-hot indicator's correlation is derived from its level's count and mean label, so the
    indicator columns are never materialised.
    """
    df = df.where(values.is_finite(sql.quoted(roles.label)))
    df = df.withColumn("_label", col(sql.quoted(roles.label)).cast("double"))
    n, label_mean, label_stddev = df.selectExpr(
        "count(*)",
        "avg(_label)",
        "IF(min(_label) < max(_label), stddev_pop(_label), 0D)",
    ).first()
    numeric_corr_df = (
        unpivot_numeric(df, roles, "_label")
        .groupBy("column_no")
        .agg(expr(measures.pearson("value", "_label")).alias("pearson_r"))
    )
    point_biserial_expr = f"""try_divide(sum(_label - {sql.double(label_mean or 0)}),
        sqrt(count(*) * ({n}D - count(*))) * {sql.double(label_stddev)})"""
    categorical_corr_df = (
        unpivot_categorical(df, roles, "_label")
        .groupBy("column_no", "category")
        .agg(expr(measures.clamp_correlation(point_biserial_expr)).alias("pearson_r"))
    )
    return with_slots(
        categorical_corr_df.unionByName(numeric_corr_df, allowMissingColumns=True),
        roles,
    )


def _compute_moments(
    reference: np.ndarray, others: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute moments of a complete series against each of ``others``, which may contain NaN.

    Values are shifted by the pair's first shared observation. This keeps sums of squares
    numerically stable, and exactly 0 for a constant series.
    """
    valid_mask = ~np.isnan(others)
    n = valid_mask.sum(axis=1)
    first_idx = valid_mask.argmax(axis=1)
    origin_a = reference[first_idx]
    origin_b = others[np.arange(len(others)), first_idx]
    a = np.where(valid_mask, reference - origin_a[:, None], 0)
    b = np.where(valid_mask, others - origin_b[:, None], 0)
    shift_a = a.sum(axis=1) / np.maximum(n, 1)
    shift_b = b.sum(axis=1) / np.maximum(n, 1)
    return {
        "n": n,
        "mean_a": origin_a + shift_a,
        "mean_b": origin_b + shift_b,
        "squares_a": np.einsum("ij,ij->i", a, a) - n * shift_a * shift_a,
        "squares_b": np.einsum("ij,ij->i", b, b) - n * shift_b * shift_b,
        "products": np.einsum("ij,ij->i", a, b) - n * shift_a * shift_b,
    }


def _compute_column_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_batch_moments(batch: pa.RecordBatch) -> pd.DataFrame:
        series = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        series[np.isinf(series)] = np.nan
        a, b = np.triu_indices(len(series))
        moments = {
            name: matrix[a, b]
            for name, matrix in _compute_pairwise_moments(series).items()
        }
        return pd.DataFrame({"a": a, "b": b, **moments})

    return _merge_partial_moments([compute_batch_moments(batch)] for batch in batches)


def _compute_pairwise_moments(series: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the same moments as :func:`_compute_moments` for all pairs, using matrix products.

    Matrix products require a single origin per series. An origin far from a pair's shared
    observations causes catastrophic cancellation, so those pairs are recomputed individually.
    """
    valid_mask = ~np.isnan(series)
    origin = series[np.arange(len(series)), valid_mask.argmax(axis=1), None]
    offsets = np.where(valid_mask, series - origin, 0)
    weights = valid_mask.astype(float)
    n = weights @ weights.T
    raw_squares = (offsets * offsets) @ weights.T
    shift = offsets @ weights.T / np.maximum(n, 1)
    means = origin + shift
    squares = raw_squares - n * shift * shift
    moments = {
        "n": n.astype(np.int64),
        "mean_a": means,
        "mean_b": means.T.copy(),
        "squares_a": squares,
        "squares_b": squares.T.copy(),
        "products": offsets @ offsets.T - n * shift * shift.T,
    }
    unstable_mask = squares < raw_squares * _CANCELLATION_THRESHOLD
    for a, b in np.argwhere(np.triu(unstable_mask | unstable_mask.T)):
        pair = series[[a, b]].compress(valid_mask[a], axis=1)
        for name, [value] in _compute_moments(pair[0], pair[1:]).items():
            moments[name][a, b] = value
    return moments


def _compute_run_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_partial_moments(
        list(_iter_run_comparisons(batch[0])) for batch in batches
    )


def _iter_run_comparisons(entries: pa.ListArray) -> Iterator[pd.DataFrame]:
    """Yield each run's moments and errors against every later run, using a run-by-key matrix."""
    run, prediction, error = (field.to_numpy() for field in entries.flatten().flatten())
    run_ids, run_indices = np.unique(run, return_inverse=True)
    if len(run_ids) * (len(entries) - 1) > _MAX_TABLE_CELLS:
        yield from _iter_run_comparisons(entries[: len(entries) // 2])
        yield from _iter_run_comparisons(entries[len(entries) // 2 :])
        return
    pivoted = np.full((2, len(run_ids), len(entries)), np.nan)
    pivoted[:, run_indices, entries.value_parent_indices().to_numpy()] = (
        prediction,
        error,
    )
    for a in range(len(run_ids) - 1):
        predictions, errors = pivoted[:, a:].compress(~np.isnan(pivoted[0, a]), axis=2)
        errors_a = np.where(np.isnan(errors[1:]), np.nan, errors[0])
        errors_b = errors[1:]
        yield pd.DataFrame(
            {
                "a": run_ids[a],
                "b": run_ids[a + 1 :],
                **_compute_moments(predictions[0], predictions[1:]),
                "error_a": np.nansum(errors_a * errors_a, axis=1),
                "error_b": np.nansum(errors_b * errors_b, axis=1),
                "a_closer": (errors_a < errors_b).sum(axis=1),
                "b_closer": (errors_b < errors_a).sum(axis=1),
            }
        )


def _merge_moments_across_partitions(moments_df: DataFrame) -> DataFrame:
    return moments_df.repartition("a", "b").mapInArrow(
        lambda batches: _merge_partial_moments(
            [batch.to_pandas()] for batch in batches
        ),
        moments_df.schema,
    )


def _merge_partial_moments(
    partial_batches: Iterable[list[pd.DataFrame]],
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge partial moments into one row per pair, dropping empty pairs."""
    merged = []
    for partials in partial_batches:
        if partials:
            merged = [_pool_moments(pd.concat([*merged, *partials], ignore_index=True))]
    return (pa.RecordBatch.from_pandas(pdf, preserve_index=False) for pdf in merged)


def _pool_moments(partials: pd.DataFrame) -> pd.DataFrame:
    """Recentre partial moments on each pair's pooled means, then sum them."""
    partials = partials[partials["n"] > 0].copy()
    pair_key = [partials["a"], partials["b"]]
    n = partials["n"]
    mean_deltas = {}
    for side in "ab":
        origin = partials[f"mean_{side}"].groupby(pair_key).transform("first")
        offset = partials[f"mean_{side}"] - origin
        shift = (n * offset).groupby(pair_key).transform("sum") / n.groupby(
            pair_key
        ).transform("sum")
        mean_deltas[side] = offset - shift
        partials[f"mean_{side}"] = origin + shift
        partials[f"squares_{side}"] += n * mean_deltas[side] ** 2
    partials["products"] += n * mean_deltas["a"] * mean_deltas["b"]
    agg_funcs = {
        name: "first" if name.startswith("mean_") else "sum"
        for name in partials.columns[2:]
    }
    return partials.groupby(["a", "b"], as_index=False).agg(agg_funcs)
