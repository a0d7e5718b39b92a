"""Test that exact split search aggregates rows for only one node of each sibling pair."""

from __future__ import annotations

import numpy as np
import pytest

from ridgebeam.boosting import exact
from ridgebeam.boosting.booster import train
from ridgebeam.boosting.settings import Settings
from tests.test_boosting import (
    brute_force_regression,
    create_examples_df,
    predict_matrix,
)


def test_non_root_levels_aggregate_at_most_half_the_rows(spark, monkeypatch):
    entry_count = spark.sparkContext.accumulator(0)
    original_block_cells = exact._block_cells

    def block_cells_spy(*args):
        cells = original_block_cells(*args)
        entry_count.add(int(cells.sums[-1].sum()))
        return cells

    monkeypatch.setattr(exact, "_block_cells", block_cells_spy)
    matrix = np.random.default_rng(4).normal(size=(200, 2))
    labels = np.sin(3 * matrix[:, 0]) + np.abs(matrix[:, 1])
    settings = Settings(n_trees=1, max_depth=5)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    forest = train(create_examples_df(spark, matrix, labels), settings, max_bins=None)
    assert matrix.size < entry_count.value <= 3 * matrix.size
    expected = brute_force_regression(matrix, labels, settings)
    assert predict_matrix(forest, matrix)[0] == pytest.approx(expected, abs=1e-7)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
