"""Test histogram sums against exact integer arithmetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from ridgebeam.boosting import histograms
from ridgebeam.boosting.blocks import BLOCK_ROWS


@pytest.mark.parametrize("n_groups", [1, 5])
@pytest.mark.parametrize(
    ("rows", "digits", "passes"),
    [
        (0, (37, 20), 1),
        (3, (37, 37), 1),
        (BLOCK_ROWS, (37, 20), 1),
        (BLOCK_ROWS, (37,), 1),
        (BLOCK_ROWS, (37, 37), 2),
        (BLOCK_ROWS, (37, 37, 5), 2),
    ],
)
def test_limbs_and_counts_share_passes_and_stay_exact(
    monkeypatch, rows, digits, passes, n_groups
):
    monkeypatch.setattr(histograms, "_scattered", Mock(wraps=histograms._scattered))
    rng = np.random.default_rng(5)
    cells = rng.integers([[0], [1], [4]], [[1], [4], [10]], (3, rows)).astype(np.uint8)
    group_ids = rng.integers(0, n_groups, rows)
    magnitudes = np.array(
        [rng.integers(2 ** (bits - 1), 2**bits, rows) for bits in digits]
    )
    for sign in (1, -1, rng.choice([1, -1], rows)):
        histograms._scattered.reset_mock()
        terms = np.vstack([sign * magnitudes, np.ones(rows, np.int64)])
        bin_indicators = np.column_stack(
            [*((cells == i).any(axis=0) for i in range(9)), terms[-1]]
        )
        expected = np.stack(
            [(terms * (group_ids == i)) @ bin_indicators for i in range(n_groups)],
            axis=1,
        )
        actual = histograms.sum_by_bin(
            cells, terms[:-1].astype(float), group_ids, n_groups, 9
        )
        assert (actual == expected).all()
        assert histograms._scattered.call_count == passes
