"""Test that feature bundling reduces block size without changing the trained trees."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from ridgebeam.boosting import branches, histograms
from ridgebeam.boosting.bins import Bins
from ridgebeam.boosting.blocks import BLOCK_ROWS, TrainingSet
from ridgebeam.boosting.booster import Booster
from ridgebeam.boosting.bundles import MAX_CODES, Bundles, bundle_cells, get_row_cells
from ridgebeam.boosting.settings import FitSpec, Settings


def generate_random_cells(bin_counts, density):
    rng = np.random.default_rng(3)
    n_bins = sum(bin_counts)
    values = np.concatenate([np.arange(1.0, count + 1) for count in bin_counts])
    end_offsets = np.cumsum(bin_counts)[:, None]
    cells = rng.integers(
        end_offsets - np.array(bin_counts)[:, None],
        end_offsets,
        (len(bin_counts), BLOCK_ROWS),
    )
    cells[rng.random(cells.shape) >= density] = n_bins
    cells = np.sort(cells, axis=0).astype(np.min_scalar_type(n_bins))
    bins = Bins(np.arange(len(bin_counts)).repeat(bin_counts), values, values)
    return cells[: max((cells < n_bins).sum(axis=0).max(), 1)], bins


@pytest.mark.parametrize("filled", [1, 0.9])
def test_bundling_compresses_3x_and_preserves_cells_and_sums(filled):
    cells, bins = generate_random_cells([MAX_CODES - 1, 64, 5, 3, *[1] * 40, 2], filled)
    bundles = bundle_cells(cells, bins)
    rows = np.arange(0, BLOCK_ROWS, 3)
    assert len(pickle.dumps(bundles)) < cells.nbytes / 3
    decoded = np.sort(get_row_cells(bundles, rows), axis=0)
    assert (decoded[: len(cells)] == cells[:, rows]).all()
    assert (decoded[len(cells) :] == len(bins)).all()

    weights = (
        np.random.default_rng(4).integers(-(2**37), 2**37, (2, len(rows))).astype(float)
    )
    histogram_args = weights, rows % 5, 5
    sums_by_code = histograms.sum_by_bin(
        bundles.codes_of(rows), *histogram_args, bundles.n_codes
    )
    expected = histograms.sum_by_bin(cells[:, rows], *histogram_args, len(bins))
    assert (bundles.by_bin(sums_by_code, len(bins)) == expected).all()


@pytest.mark.parametrize(
    ("sizes", "filled"),
    [([64] * 20, 1), ([*[1] * 20, MAX_CODES + 1], 1), ([1] * 20, 0)],
    ids=["no repeated combinations", "more bins than codes", "only zeros"],
)
def test_incompressible_cells_are_not_bundled(sizes, filled):
    cells, bins = generate_random_cells(sizes, filled)
    assert bundle_cells(cells, bins) is cells


def test_bundled_and_unbundled_blocks_produce_identical_trees(spark, monkeypatch):
    examples_df = spark.range(
        5_000 * max(spark.sparkContext.defaultParallelism, 2)
    ).selectExpr(
        "sin(id) + abs(id % 7 - 2) * (id % 3) + id % 101 / 40 + id % 2 AS label",
        "int(id % 11 % 2) AS fold_no",
        "sequence(0, 21) AS slots",
        """concat(array(id % 7 - 3D, id % 101 - 20D),
            transform(sequence(2, 21), n -> double(id % n > 0))) AS feature_values""",
    )
    fits = [FitSpec(Settings(n_trees=2, max_depth=4), holdout) for holdout in (0, 2)]

    def train_trees(data):
        with Booster(data, fits) as booster:
            booster.boost(2)
            return [booster.forest(i).nodes for i in range(len(fits))]

    def unbundle_block(block):
        cells = get_row_cells(block.cells, np.arange(len(block.label)))
        return type(block)(**vars(block) | {"cells": cells})

    with TrainingSet(examples_df) as data:
        assert all(
            data.blocks.map(lambda block: isinstance(block.cells, Bundles)).collect()
        )
        with monkeypatch.context() as patch:
            patch.setattr(data, "blocks", data.blocks.map(unbundle_block))
            expected = train_trees(data)
        assert train_trees(data) == expected
        monkeypatch.setattr(branches, "CELLS_WORTH_A_SHUFFLE", 0)
        assert train_trees(data) == expected
