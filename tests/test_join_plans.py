"""Test that tables that scale with the input are never broadcast, whatever their estimated size."""

from __future__ import annotations

from datetime import datetime

import pytest

from ridgebeam.housing import ESTIMATES_SCHEMA
from ridgebeam.operators import pairing
from ridgebeam.queries.catalog import QUERIES
from ridgebeam.runtime import create_small_dataframe
from tests.support import plan_of

PAIR_METRIC_QUERIES = [
    "approx_error_quantiles",
    "compare_runs",
    "mean_squared_log_error",
    "median_absolute_error",
    "pair_predictions",
    "prediction_correlation",
    "regression_metrics",
]


@pytest.fixture(scope="module")
def logged_runs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("runs")
    homes_df = spark.range(4).selectExpr("id AS home_id", "100D + id AS sale_price")
    homes_df.write.parquet(f"{folder}/homes.parquet")
    timestamp = datetime(2024, 1, 1)
    rows = [
        (home_id, run_id, 0, "test", 99.0 + home_id * run_id, timestamp)
        for home_id in range(5)
        for run_id in (1, 2)
    ]
    create_small_dataframe(spark, rows, ESTIMATES_SCHEMA).write.parquet(
        f"{folder}/estimates.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("name", PAIR_METRIC_QUERIES)
def test_prices_are_joined_without_a_broadcast(spark, logged_runs, monkeypatch, name):
    plans = []
    original_priced_estimates = pairing.priced_estimates

    def priced_estimates_spy(*dfs):
        priced_df = original_priced_estimates(*dfs)
        plans.extend(map(plan_of, (priced_df, priced_df.filter(pairing.IS_VALID_PAIR))))
        return priced_df

    monkeypatch.setattr(pairing, "priced_estimates", priced_estimates_spy)
    assert QUERIES[name](spark, logged_runs).collect()
    assert plans and not any("Broadcast" in plan for plan in plans)
