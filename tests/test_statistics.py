"""Tests for Box-Cox, correlations, sketches and metrics against reference calculations."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal, localcontext

import numpy as np
import pytest

from ridgebeam.functions import scores
from ridgebeam.operators import box_cox, correlation, metrics, profiling
from ridgebeam.roles import Roles
from ridgebeam.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_same_rows

RNG = np.random.default_rng(5)
BOX_COX_COLUMNS = {
    "skewed": np.round(RNG.lognormal(5, 1, 2000), -1).tolist(),
    "mostly_zero": [0.0] * 1995 + [None, NAN, INF, 480.0, 650.0],
    "nearly_one": [1.0] * 1990 + [2.0] * 10,
    "left_tailed": [1000.0] * 1990 + [999.0] * 7 + [990.0] * 3,
    "fractions": np.round(RNG.uniform(-0.9, 0.9, 2000), 1).tolist(),
    "flat": [None] + [0.0] * 1999,
    "too_low": [-1.0] + [4.0] * 1999,
}


def compute_precise_log_likelihood(values, lmbda):
    """Compute the Box-Cox log-likelihood directly, using high precision to limit rounding error."""
    with localcontext(prec=400, Emax=10**9, Emin=-(10**9)):
        counts = Counter(
            value if value and math.isfinite(value) else 0 for value in values
        )
        log_counts = {(Decimal(value) + 1).ln(): n for value, n in counts.items()}
        lmbda = Decimal(lmbda)
        transformed = [
            (((lmbda * log).exp() - 1) / lmbda, n) for log, n in log_counts.items()
        ]
        mean = sum(t * n for t, n in transformed) / len(values)
        variance = sum((t - mean) ** 2 * n for t, n in transformed) / len(values)
        log_sum = sum(log * n for log, n in log_counts.items())
        return (lmbda - 1) * log_sum - len(values) * variance.ln() / 2


@pytest.fixture(scope="module")
def powers(spark):
    schema = ", ".join(["id int", *(f"{name} double" for name in BOX_COX_COLUMNS)])
    df = create_small_dataframe(
        spark, zip(range(2000), *BOX_COX_COLUMNS.values()), schema
    )
    return df, box_cox.fit(df, Roles("id", tuple(BOX_COX_COLUMNS), (), "price"))


def test_box_cox_maximizes_likelihood_even_at_extreme_lambdas(powers):
    fitted = {row.source_column: row for row in powers[1].collect()}
    assert fitted.pop("flat")[1:] == ("constant", None, None)
    assert fitted.pop("too_low")[1:] == ("not_positive", None, None)
    assert fitted["nearly_one"].fitted_lambda < -400
    assert fitted["left_tailed"].fitted_lambda > 10_000
    for name, (_, status, lmbda, log_likelihood) in fitted.items():
        step = 1e-5 * max(1, abs(lmbda))
        candidates = lmbda - step, lmbda, lmbda + step
        ll_below, ll_fitted, ll_above = (
            compute_precise_log_likelihood(BOX_COX_COLUMNS[name], candidate)
            for candidate in candidates
        )
        assert status == "ok"
        assert ll_below < ll_fitted > ll_above
        assert log_likelihood == pytest.approx(float(ll_fitted), rel=1e-9)


def test_box_cox_transform_applies_fitted_lambdas(spark):
    df = create_small_dataframe(
        spark, [(x,) * 3 for x in (None, 3.0, 8.0)], "a double, b double, c double"
    )
    fitted = [
        ("a", "ok", 0.5, 0.0),
        ("b", "ok", 0.0, 0.0),
        ("c", "constant", None, None),
    ]
    transformed_df = box_cox.transform(
        df, create_small_dataframe(spark, fitted, box_cox.FIT_SCHEMA)
    )
    expected = [(0.0, 0.0, None), (2.0, math.log(4), None), (4.0, math.log(9), None)]
    assert_same_rows(transformed_df, expected)


def test_pearson_matrix_uses_pairwise_complete_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    base = RNG.normal(size=200)
    series = {
        "far": 1e9 + np.round(base * 64),
        "gappy": np.where(np.arange(200) % 3, base + RNG.normal(size=200), NAN),
        "flat_where_gappy": np.where(np.arange(200) % 3, 0.1, base),
        "never": np.full(200, INF),
    }
    df = create_small_dataframe(
        spark, zip(*series.values()), ", ".join(f"{name} double" for name in series)
    )
    expected = []
    for name_a, a in series.items():
        for name_b, b in series.items():
            mask = np.isfinite(a) & np.isfinite(b)
            is_defined = mask.any() and np.ptp(a[mask]) > 0 and np.ptp(b[mask]) > 0
            r = float(np.corrcoef(a[mask], b[mask])[0, 1]) if is_defined else None
            expected.append((name_a, name_b, int(mask.sum()), r))
    assert_same_rows(
        correlation.pearson_matrix(df.repartition(3), list(series)), expected
    )


def test_runs_are_compared_only_on_common_keys(spark):
    rows = [
        (1, 1, 9.0),
        (1, 2, 22.0),
        (1, 3, 0.0),
        (2, 1, 11.0),
        (2, 2, 21.0),
        (3, 4, 5.0),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "run int, key int, prediction double"
    )
    scored_df = scored_df.selectExpr("*", "10D * key AS price")
    comparison_df = correlation.compare_runs(scored_df, "run", "key", "price")
    assert_same_rows(comparison_df, [(1, 2, 2, math.sqrt(2.5), 1.0, 0, 1, 1.0)])
    assert correlation.compare_runs(
        scored_df.filter("run != 2"), "run", "key", "price"
    ).isEmpty()


def test_hundreds_of_runs_are_compared_in_chunks(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    scored_df = spark.range(9000).selectExpr(
        "id AS key",
        "0D AS price",
        "stack(2, id % 300, 1D, id % 300 + 1, 2D) AS (run, prediction)",
    )
    expected = [(run, run + 1, 30, 1.0, 2.0, 30, 0, None) for run in range(300)]
    assert_same_rows(
        correlation.compare_runs(scored_df, "run", "key", "price"), expected
    )


def test_regression_metrics_for_biased_predictions(spark):
    rows = [(10.0, 12.0), (20.0, 21.0), (30.0, 29.0), (40.0, 46.0)]
    expected = {
        "pearson_r": 0.983084,
        "explained_variance": 0.948,
        "max_error": 6,
        "mae": 2.5,
        "mse": 10.5,
        "median_abs_error": 1.5,
        "r2": 0.916,
        "msle": 0.012450,
    }
    scored_df = create_small_dataframe(spark, rows, "label double, prediction double")
    metrics_row = metrics.compute_metrics(scored_df, [], list(expected)).first()
    assert metrics_row.asDict() == pytest.approx(expected, abs=1e-6)


def test_undefined_metrics_are_null(spark):
    rows = [
        ("flat", 0.1, -1.0),
        ("flat", 0.1, -2.0),
        ("flat", 0.1, -4.0),
        ("one", 1.0, -1.0),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "run string, label double, prediction double"
    )
    metrics_df = metrics.compute_metrics(
        scored_df, ["run"], ["pearson_r", "r2", "explained_variance", "msle"]
    )
    assert_same_rows(
        metrics_df, [(run, None, None, None, None) for run in ("flat", "one")]
    )


def test_error_quantiles_stay_within_rank_error_bound(spark):
    errors_df = spark.range(1, 200_001, 1, 8)
    scored_df = errors_df.selectExpr("1 AS run", "0D AS label", "-id AS prediction")
    for row in metrics.approx_error_quantiles(
        scored_df, ["run"], [50, 90, 99]
    ).collect():
        assert row.n == 200_000
        assert abs(row.abs_error - 2000 * row.pct) <= 40


def test_approx_level_counts_are_accurate_and_sensitive_to_case_and_whitespace(spark):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id",
        "element_at(array('', ' ', 'a', 'A', NULL), int(id % 5) + 1) AS word",
        "element_at(array(0D, -0D, double('nan'), double('inf')), int(id % 4) + 1) AS number",
        "int(NULL) AS nothing",
    )
    counts = {
        name: tuple(rest) for name, *rest in profiling.approx_level_counts(df).collect()
    }
    assert counts.pop("id") == (60_000, pytest.approx(60_000, rel=0.03))
    assert counts == {"word": (48_000, 4), "number": (45_000, 2), "nothing": (0, 0)}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.2, 0.4, 0.4], (1, 0.4, 0)),
        ([NAN, None, -INF, INF, INF], (3, INF, 2)),
        ([-0.0, 0.0], (0, 0.0, 0)),
        ([NAN, None], (None, None, None)),
        ([], (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_top_and_bottom_scores_use_first_occurrence(spark, values, expected):
    df = create_small_dataframe(spark, [(values,)], "s array<double>")
    exprs = (
        build_expr("s")
        for build_expr in (scores.top_index, scores.top_score, scores.bottom_index)
    )
    assert tuple(df.selectExpr(*exprs).first()) == expected
