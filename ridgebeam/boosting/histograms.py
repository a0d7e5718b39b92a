"""Histogram-based split search over binned feature values.

Each partition aggregates its gradients by node and bin, and Spark merges the partial histograms.
Their size depends on the number of nodes and bins, never on the number of rows. Small histograms
are collected to the driver. Large ones are partitioned by slot range, then merged and searched on
the executors, which return only their best splits. Both strategies find the same splits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np

from ridgebeam.boosting.bins import Bins, pairs
from ridgebeam.boosting.bundles import MAX_CODES, Bundles, get_row_cells
from ridgebeam.boosting.growth import find_best_splits, select_best_candidates
from ridgebeam.boosting.limbs import LimbLayout
from ridgebeam.boosting.state import Predictions, ScoredBlock

MAX_COLLECTED_CELLS = 2**17
_CELLS_PER_PASS = 2**21
_SLICE_CELLS = 2**15
_MAX_EXACT_DOUBLE_INT = 2**53
# Maximum histogram copies to fill round-robin, and the minimum average terms per bin in each copy.
_MOST_COPIES, _TERMS_PER_COPY = 4, 16
# Below this average row count per leaf, aggregating by bin is faster than by bundle code.
_MIN_ROWS_FOR_CODES = 2 * MAX_CODES


class HistogramSearch:
    """Level-wise split search that derives the larger of two siblings by histogram subtraction.

    ``build_histograms(nodes, wanted)`` returns the histograms of the leaves at indices ``wanted``.
    """

    def __init__(
        self,
        bins: Bins,
        rules: np.ndarray,
        build_histograms: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        self._bins = bins
        self._rules = rules
        self._measure = build_histograms
        self._level = self._histograms = None

    def __call__(self, nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        if not len(level):
            return select_best_candidates(self._rules, [])
        if self._level is not None and nodes["parent"][level[0]] in self._level:
            histograms = self._from_parents(nodes, level)
        else:
            histograms = self._measure(nodes, level)
        self._level, self._histograms = level, histograms
        return _find_histogram_splits(
            self._bins, 0, self._rules, nodes, level, histograms
        )

    def _from_parents(self, nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        parents, parent_idx = np.unique(nodes["parent"][level], return_inverse=True)
        left = nodes["left"][parents]
        row_counts = nodes["sums"][:, -1]
        smaller_child = left + (row_counts[left + 1] < row_counts[left])
        histograms = self._measure(nodes, smaller_child).take(parent_idx, axis=1)
        parent_hist_idx = np.searchsorted(self._level, parents)[parent_idx]
        for larger_idx in np.flatnonzero(level != smaller_child[parent_idx]):
            histogram = histograms[:, larger_idx]
            np.subtract(
                self._histograms[:, parent_hist_idx[larger_idx]],
                histogram,
                out=histogram,
            )
        return histograms


def _find_histogram_splits(
    bins: Bins,
    first_bin: int,
    rules: np.ndarray,
    nodes: np.ndarray,
    level: np.ndarray,
    histograms: np.ndarray,
) -> np.ndarray:
    """Find the best splits over consecutive bins, and write the histogram totals to ``nodes``."""
    nodes["sums"][level] = histograms[:, :, -1].T
    # Skip the totals column and bins with none or all of a node's rows, as they can't split it.
    counts = histograms[-1]
    is_candidate = (counts > 0) & (counts < counts[:, -1:])
    cell_idx = np.flatnonzero(is_candidate)
    sizes = np.count_nonzero(is_candidate, axis=1)
    bin_idx = cell_idx - (np.arange(len(level)) * counts.shape[1] - first_bin).repeat(
        sizes
    )
    sums = histograms.reshape(len(histograms), -1).take(cell_idx, axis=1)
    slot = bins.slot.take(bin_idx)
    threshold = bins.thresholds.take(bin_idx)
    return find_best_splits(nodes, rules, level.repeat(sizes), slot, threshold, sums)


def sum_by_bin(
    cells: np.ndarray,
    weights: np.ndarray,
    group: np.ndarray,
    n_groups: int,
    n_bins: int,
) -> np.ndarray:
    """Return each weight's sums, then counts, by group and bin. The last column holds totals."""
    # The count can usually be packed into the last limb's high bits, which saves a pass.
    count_shift = int(np.abs(weights[-1]).sum()).bit_length() + 1
    can_pack = (len(group) + 1) << count_shift <= _MAX_EXACT_DOUBLE_INT
    last_terms = (
        [weights[-1] + 2.0**count_shift]
        if can_pack
        else [weights[-1], np.ones(len(group))]
    )
    terms = [*weights[:-1], *last_terms]
    sums = np.empty((len(weights) + 1, n_groups, n_bins + 1), np.int64)
    # Pack two terms into a complex number to sum both in one pass.
    for first in range(0, len(terms), 2):
        second = min(first + 1, len(terms) - 1)
        total = _scattered(
            cells, pairs(terms[first], terms[second]), group, n_groups, n_bins
        )
        sums[first], sums[second] = total.real, total.imag
    if can_pack:
        sums[-1] = (sums[-2] + (1 << count_shift - 1)) >> count_shift
        sums[-2] -= sums[-1] << count_shift
    return sums


def _scattered(
    cells: np.ndarray, terms: np.ndarray, group: np.ndarray, n_groups: int, n_bins: int
) -> np.ndarray:
    """Scatter-add one term per row by group and bin. The last column holds the group totals."""
    size = n_groups * (n_bins + 1)
    # Adjacent rows often share a bin. Writing to separate copies avoids data dependency stalls.
    n_copies = min(max(cells.size // (_TERMS_PER_COPY * size), 1), _MOST_COPIES)
    offsets = group * (n_bins + 1)
    for copy_idx in range(1, n_copies):
        offsets[copy_idx::n_copies] += copy_idx * size
    # Process the cells in slices small enough to fit in the CPU cache.
    step = min(len(cells), max(_SLICE_CELLS // max(len(group), 1), 1))
    tiled_terms = np.tile(terms, step)
    total = np.zeros(n_copies * size, complex)
    for start in range(0, len(cells), step):
        index = (cells[start : start + step] + offsets).ravel()
        np.add.at(total, index, tiled_terms[: len(index)])
    total = reduce(operator.add, total.reshape(n_copies, n_groups, n_bins + 1))
    total[:, -1] = pairs(
        *(np.bincount(group, part, n_groups) for part in (terms.real, terms.imag))
    )
    return total


def collect_histograms(
    predictions: Predictions, nodes: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Aggregate the histograms of a few leaves over all rows and collect them to the driver."""
    return predictions.total(partial(_compute_block_histograms, nodes, wanted))


def search_by_slot_range(
    predictions: Predictions, nodes: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Find the best splits for any number of leaves, batching them to limit per-task memory."""
    bins = predictions.data.shared_bins
    rules = predictions.problem.rules
    boundaries = bins.value.slot_ranges(
        predictions.data.spark.sparkContext.defaultParallelism
    )

    def build_range_histograms(
        wanted: np.ndarray, blocks: Iterator[ScoredBlock]
    ) -> Iterator[tuple]:
        total = reduce(
            operator.add,
            map(partial(_compute_block_histograms, nodes, wanted), blocks),
            0,
        )
        for partition_id, (start, end) in enumerate(
            pairwise(boundaries) if np.ndim(total) else ()
        ):
            yield partition_id, np.concatenate(
                (total[..., start:end], total[..., -1:]), axis=2
            )

    def find_range_splits(
        wanted: np.ndarray, records: Iterator[tuple]
    ) -> Iterator[tuple]:
        for partition_id, first in records:
            total = reduce(operator.add, (part for _, part in records), first)
            yield _find_histogram_splits(
                bins.value, boundaries[partition_id], rules, nodes, wanted, total
            ), total[..., -1].T

    candidates = []
    batch_size = max(1, _CELLS_PER_PASS // (len(bins.value) + 1))
    for wanted in np.split(level, range(batch_size, len(level), batch_size)):
        histograms_rdd = predictions.blocks().mapPartitions(
            partial(build_range_histograms, wanted)
        )
        splits_rdd = histograms_rdd.partitionBy(len(boundaries) - 1).mapPartitions(
            partial(find_range_splits, wanted)
        )
        for splits, sums in splits_rdd.collect():
            nodes["sums"][wanted] = sums
            candidates.append(splits)
        splits_rdd.cleanShuffleDependencies()
    return select_best_candidates(rules, candidates)


def _compute_block_histograms(
    nodes: np.ndarray, wanted: np.ndarray, scored: ScoredBlock
) -> np.ndarray:
    cells = scored.block.cells
    n_bins = len(scored.block.bins)
    n_sums = LimbLayout.of(scored.problem.rules).width
    histograms = np.empty((n_sums, len(wanted), n_bins + 1), np.int64)
    for positions, rows, group, weights in scored.rows_at(nodes, wanted):
        sum_args = weights, group, len(positions)
        if isinstance(cells, Bundles) and len(rows) >= _MIN_ROWS_FOR_CODES * len(
            positions
        ):
            code_sums = sum_by_bin(cells.codes_of(rows), *sum_args, cells.n_codes)
            histograms[:, positions] = cells.by_bin(code_sums, n_bins)
        else:
            histograms[:, positions] = sum_by_bin(
                get_row_cells(cells, rows), *sum_args, n_bins
            )
    return histograms
