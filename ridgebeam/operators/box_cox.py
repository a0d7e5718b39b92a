"""Box-Cox power transforms of ``z = value + 1``, with each power fitted by maximum likelihood.

The table is scanned once and aggregated to counts per distinct value. The log-likelihood is concave
in the power, so a coarse-to-fine grid search finds the maximum in a few aggregations over those
counts, each covering all columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, log1p

from ridgebeam.functions import sql, values
from ridgebeam.operators.columns import replace_columns, unpivot_numeric
from ridgebeam.roles import Roles
from ridgebeam.runtime import broadcast_if_small, checkpoint, create_small_dataframe

FIT_SCHEMA = (
    "source_column string, status string, fitted_lambda double, log_likelihood double"
)

# Grid points are evenly spaced in asinh(power * range of ln z). This gives fine resolution near 0
# while the initial grid still covers the very large negative powers of mostly-zero columns.
_GRID = np.arange(-16, 17)
_INITIAL_STEP = 2.0
_FINAL_STEP = 1e-3


@dataclass(frozen=True)
class _GridSearchState:
    """The min, max and mean of one column's ln z, and the next grid to evaluate."""

    low: float
    high: float
    mean: float
    centre: float = 0.0
    step: float = _INITIAL_STEP

    def power(self, offset: float) -> float:
        return math.sinh(self.centre + offset * self.step) / (self.high - self.low)

    def around(self, offset: int, step: float) -> _GridSearchState:
        return _GridSearchState(
            self.low, self.high, self.mean, self.centre + offset * self.step, step
        )


def fit(df: DataFrame, roles: Roles) -> DataFrame:
    """Fit each numeric column, returning its ``status`` and, if 'ok', power and log-likelihood."""
    unpivoted_df = unpivot_numeric(df, roles)
    value_counts_df = unpivoted_df.groupBy("column_no", "value").agg(
        count("*").alias("n")
    )
    counts_df = checkpoint(value_counts_df.withColumn("log", log1p("value")))

    results = dict.fromkeys(range(len(roles.numeric)), ("constant", None, None))
    searches = {}
    for stats in _collect_column_stats(counts_df):
        if stats.least <= -1:
            results[stats.column_no] = ("not_positive", None, None)
        elif stats.low < stats.high:
            searches[stats.column_no] = _GridSearchState(
                stats.low, stats.high, stats.mean
            )

    while searches:
        for column_no, scores in _compute_log_likelihoods(counts_df, searches).items():
            search = searches.pop(column_no)
            # Break ties towards the grid centre so that the search cannot drift along a plateau.
            best_idx = max(
                range(len(_GRID)), key=lambda idx: (scores[idx], -abs(_GRID[idx]))
            )
            if not np.isfinite(scores[best_idx]):
                # The values are so close that their variance is 0 in double precision.
                continue
            if best_idx in (0, len(_GRID) - 1):
                searches[column_no] = search.around(_GRID[best_idx], search.step)
            elif search.step > _FINAL_STEP:
                searches[column_no] = search.around(
                    _GRID[best_idx], search.step / _GRID[-1]
                )
            else:
                shift, peak = _find_parabola_vertex(
                    *scores[best_idx - 1 : best_idx + 2]
                )
                results[column_no] = ("ok", search.power(_GRID[best_idx] + shift), peak)
    fit_rows = [
        (name, *results[column_no]) for column_no, name in enumerate(roles.numeric)
    ]
    return create_small_dataframe(df.sparkSession, fit_rows, FIT_SCHEMA)


def transform(df: DataFrame, fit_df: DataFrame) -> DataFrame:
    """Apply the fitted powers without standardising. Columns that failed to fit become null."""
    expressions = {}
    for name, power in fit_df.select("source_column", "fitted_lambda").collect():
        log_expr = f"log1p({values.finite_or_zero(sql.quoted(name))})"
        expressions[name] = (
            "double(NULL)"
            if power is None
            else _box_cox_expr(log_expr, sql.double(power))
        )
    return replace_columns(df, expressions)


def _box_cox_expr(log_expr: str, power_expr: str) -> str:
    return f"IF({power_expr} = 0, {log_expr}, expm1({power_expr} * {log_expr}) / {power_expr})"


def _collect_column_stats(counts_df: DataFrame) -> list[Row]:
    return (
        counts_df.groupBy("column_no")
        .agg(
            F.min("value").alias("least"),
            F.min("log").alias("low"),
            F.max("log").alias("high"),
            expr("sum(n * log) / sum(n) AS mean"),
        )
        .collect()
    )


def _compute_log_likelihoods(
    counts_df: DataFrame, searches: dict[int, _GridSearchState]
) -> dict[int, np.ndarray]:
    """Compute each column's log-likelihood at every point of its grid.

    To avoid overflow and underflow in powers of z, z is divided by a pivot: its max for positive
    powers, otherwise its min. The variance is computed around the transformed mean of ln z.
    """
    grid_rows = []
    for column_no, search in searches.items():
        for idx, offset in enumerate(_GRID):
            power = search.power(offset)
            pivot = search.high if power > 0 else search.low
            grid_rows.append((column_no, idx, power, pivot, search.mean))
    schema = "column_no int, point int, power double, pivot double, mean double"
    grid_df = create_small_dataframe(counts_df.sparkSession, grid_rows, schema)
    grid_df = grid_df.withColumn(
        "centre", expr(_box_cox_expr("(mean - pivot)", "power"))
    )

    variance_expr = "sum(n * t * t) / sum(n) - pow(sum(n * t) / sum(n), 2)"
    scores_df = (
        counts_df.join(broadcast_if_small(grid_df, len(grid_rows)), "column_no")
        .withColumn("t", expr(f"{_box_cox_expr('(log - pivot)', 'power')} - centre"))
        .groupBy("column_no", "point")
        .agg(
            expr(
                f"sum(n * (power * (log - pivot) - log)) - sum(n) / 2 * ln({variance_expr})"
            )
        )
    )
    scores = {column_no: np.full(len(_GRID), -np.inf) for column_no in searches}
    for column_no, idx, score in scores_df.dropna().collect():
        scores[column_no][idx] = score
    return scores


def _find_parabola_vertex(
    left: float, middle: float, right: float
) -> tuple[float, float]:
    """Return the vertex offset and height of the parabola through three evenly spaced scores."""
    curvature = left - 2 * middle + right
    shift = (left - right) / (2 * curvature) if curvature < 0 else 0.0
    return float(shift), float(middle - (left - right) * shift / 4)
