"""Feature bundling: dictionary-encode a block's bins for adjacent slots as one byte per row.

Indicators and small counts have few distinct combinations. Encoding these lets a pass read, route
and sum one code per bundle instead of one cell per value. The encoding is lossless: each code maps
to an exact set of bins, and integer sums per code aggregate to the same sums per bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ridgebeam.boosting.bins import Bins
from ridgebeam.boosting.growth import mark_run_starts

MAX_CODES = 256
# Maximum number of bins that one code can represent.
_MAX_BUNDLE_WIDTH = 12
# Below this row count, the lookup table overhead outweighs the savings.
_MIN_ROWS_TO_BUNDLE = 16 * MAX_CODES


@dataclass(frozen=True)
class Bundles:
    """Encoded cells. ``patterns[b, :, codes[b, i]]`` holds row ``i``'s padded bins in bundle ``b``.

    Bundle ``b`` ends at bin ``ends[b]`` (exclusive), and its longest pattern has ``widths[b]`` bins.
    ``holders`` is an inverted index: from offset ``starts[k]``, it lists each
    ``b * MAX_CODES + code`` whose pattern contains bin ``occupied[k]``.
    """

    codes: np.ndarray
    patterns: np.ndarray
    ends: np.ndarray
    widths: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    occupied: np.ndarray

    @property
    def n_codes(self) -> int:
        return len(self.codes) * MAX_CODES

    def codes_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows' codes, offset to be unique across bundles."""
        offsets = np.arange(0, self.n_codes, MAX_CODES).astype(self.holders.dtype)
        return get_row_cells(self.codes, rows) + offsets[:, None]

    def by_bin(self, code_sums: np.ndarray, n_bins: int) -> np.ndarray:
        """Aggregate per-code sums into per-bin sums. The last column of both holds the totals."""
        sums = np.zeros((*code_sums.shape[:-1], n_bins + 1), code_sums.dtype)
        sums[..., self.occupied] = np.add.reduceat(
            code_sums.take(self.holders, -1), self.starts, -1
        )
        sums[..., -1] = code_sums[..., -1]
        return sums

    def holding(
        self, start: np.ndarray, span: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each single-slot bin range's bundle and a mask of codes with a bin in range."""
        bundle = np.searchsorted(self.ends[:-1], start, "right")
        return (
            bundle,
            (self.patterns[bundle] - start[:, None, None]).min(axis=1) < span[:, None],
        )


def get_row_cells(cells: np.ndarray | Bundles, rows: np.ndarray) -> np.ndarray:
    """Return the decoded cells for the given row indices, which must be strictly increasing."""
    if isinstance(cells, Bundles):
        parts = zip(cells.patterns, cells.widths, get_row_cells(cells.codes, rows))
        return np.concatenate(
            [patterns[:width].take(codes, axis=1) for patterns, width, codes in parts]
        )
    return cells if len(rows) == cells.shape[1] else cells.take(rows, axis=1)


def bundle_cells(cells: np.ndarray, bins: Bins) -> np.ndarray | Bundles:
    """Bundle cells if that reduces their count by at least a third, else return them unchanged."""
    if cells.shape[1] < _MIN_ROWS_TO_BUNDLE:
        return cells
    builders: list[_BundleBuilder] = []
    for rows, row_bins, bin_range in _group_by_slot(cells, bins):
        if not builders or not builders[-1].absorb(rows, row_bins, bin_range):
            builders.append(_BundleBuilder(cells, len(bins)))
            if 3 * len(builders) > 2 * len(cells) or not builders[-1].absorb(
                rows, row_bins, bin_range
            ):
                return cells
    widths = np.array([builder.lengths.max() for builder in builders])
    if not 0 < widths.sum() <= 2 * len(cells):
        return cells

    patterns = np.array([builder.patterns[: widths.max()] for builder in builders])
    in_use = np.array([builder.counts > 0 for builder in builders])
    bundle_idx, _, code = entry_idx = np.nonzero(
        (patterns < len(bins)) & in_use[:, None]
    )
    order = np.argsort(patterns[entry_idx], kind="stable")
    inverted_index = (bundle_idx * MAX_CODES + code).astype(
        np.min_scalar_type(len(builders) * MAX_CODES)
    )[order]
    occupied, starts = np.unique(patterns[entry_idx][order], return_index=True)
    codes = np.array([builder.codes for builder in builders])
    ends = np.array([builder.end for builder in builders])
    return Bundles(codes, patterns, ends, widths, inverted_index, starts, occupied)


def _group_by_slot(
    cells: np.ndarray, bins: Bins
) -> Iterator[tuple[np.ndarray, np.ndarray, range]]:
    """For each non-empty slot, yield its non-zero rows, their bins and the slot's bin range."""
    order = np.argsort(cells, axis=None, kind="stable")
    sorted_cells = cells.take(order)
    edges = np.append(np.flatnonzero(mark_run_starts(bins.slot)), len(bins)).astype(
        cells.dtype
    )
    offsets = np.searchsorted(sorted_cells, edges).tolist()
    for bin_bounds, (start, end) in zip(pairwise(edges.tolist()), pairwise(offsets)):
        if start < end:
            yield order[start:end] % cells.shape[1], sorted_cells[start:end], range(
                *bin_bounds
            )


class _BundleBuilder:
    """Builds a bundle one slot at a time, reusing codes that no row references any more."""

    def __init__(self, cells: np.ndarray, padding: int) -> None:
        self.end = 0
        self.codes = np.zeros(cells.shape[1], np.uint8)
        self.patterns = np.full((_MAX_BUNDLE_WIDTH, MAX_CODES), padding, cells.dtype)
        self.lengths, self.counts = np.zeros((2, MAX_CODES), np.intp)
        self.counts[0] = len(self.codes)

    def absorb(self, rows: np.ndarray, row_bins: np.ndarray, bin_range: range) -> bool:
        """Add the next slot if it fits the code and width limits. Return whether it was added."""
        old_codes = self.codes.take(rows).astype(np.intp)
        keys = old_codes * len(bin_range) + (row_bins - bin_range.start)
        key_counts = np.bincount(keys)
        new_keys = np.flatnonzero(key_counts)
        parent, bin_idx = np.divmod(new_keys, len(bin_range))
        counts = self.counts - np.bincount(
            parent, key_counts[new_keys], MAX_CODES
        ).astype(np.intp)
        free_codes = np.flatnonzero(counts == 0)[: len(new_keys)]
        lengths = self.lengths[parent]
        if len(free_codes) < len(new_keys) or lengths.max() == _MAX_BUNDLE_WIDTH:
            return False
        self.patterns[:, free_codes] = self.patterns[:, parent]
        self.patterns[lengths, free_codes] = bin_range.start + bin_idx
        self.lengths[free_codes], counts[free_codes] = lengths + 1, key_counts[new_keys]
        key_to_code = np.zeros(len(key_counts), np.uint8)
        key_to_code[new_keys] = free_codes
        self.codes[rows] = key_to_code.take(keys)
        self.counts, self.end = counts, bin_range.stop
        return True
