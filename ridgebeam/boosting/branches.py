"""Grow trees on binned values, using distributed histograms for large nodes only.

Deep in a tree, a node's rows take less space than the histograms that all partitions would send for
it and its descendants. Those rows are shuffled to one task, which builds the subtree locally (Panda
et al., PLANET, 2009). Both strategies produce the same tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from ridgebeam.boosting import histograms
from ridgebeam.boosting.bins import Bins
from ridgebeam.boosting.blocks import BLOCK_ROWS, TreeRouter
from ridgebeam.boosting.bundles import get_row_cells
from ridgebeam.boosting.growth import find_best_splits, mark_run_starts, grow, new_nodes
from ridgebeam.boosting.histograms import HistogramSearch, sum_by_bin
from ridgebeam.boosting.state import Predictions, ScoredBlock

# Maximum row count for a non-root branch to be grown locally.
BRANCH_ROWS = BLOCK_ROWS // 2
# The shuffle adds a job, so it must save each task this many histogram cells to be worthwhile.
CELLS_WORTH_A_SHUFFLE = 2**18
# Branches are grown in batches of about _LOT_ROWS rows, assigned to tasks of at most _TASK_ROWS.
_LOT_ROWS = 2**12
_TASK_ROWS = 2**20


class _ShufflePayload(NamedTuple):
    """Data shuffled from one block to one task. A row's cells are sent once for all trees."""

    cells: np.ndarray
    row: np.ndarray
    branch: np.ndarray
    weights: np.ndarray


def grow_trees(predictions: Predictions) -> np.ndarray:
    """Grow the next tree of every model."""
    rules = predictions.problem.rules
    bins = predictions.data.bins
    search = HistogramSearch(
        bins, rules, partial(histograms.collect_histograms, predictions)
    )
    deferred = []

    def search_large_nodes(nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        depth = nodes["depth"][level]
        row_counts = nodes["sums"][level, -1]
        is_small = (depth > 0) & (row_counts <= BRANCH_ROWS)
        remaining_depth = rules["max_depth"][nodes["tree"][level]] - depth
        cells_saved = (
            np.minimum(2.0**remaining_depth, row_counts)[is_small].sum() / 2 * len(bins)
        )
        if deferred or cells_saved > CELLS_WORTH_A_SHUFFLE:
            deferred.append(level[is_small])
            level = level[~is_small]
        if len(level) * len(bins) > histograms.MAX_COLLECTED_CELLS:
            return histograms.search_by_slot_range(predictions, nodes, level)
        return search(nodes, level)

    nodes = grow(new_nodes(np.arange(len(rules)), rules), rules, search_large_nodes)
    return (
        _finish_branches(predictions, nodes, np.concatenate(deferred))
        if deferred
        else nodes
    )


def _finish_branches(
    predictions: Predictions, nodes: np.ndarray, branches: np.ndarray
) -> np.ndarray:
    """Shuffle rows in the leaves ``branches`` to balanced tasks and attach the grown subtrees."""
    blocks = predictions.blocks()
    branches = branches[np.argsort(nodes["tree"][branches], kind="stable")]
    row_counts = nodes["sums"][branches, -1]
    lot_of = (
        np.cumsum(mark_run_starts((np.cumsum(row_counts) - row_counts) // _LOT_ROWS))
        - 1
    )
    cores = blocks.context.defaultParallelism
    n_tasks = min(int(lot_of[-1]) + 1, max(cores, ceil(row_counts.sum() / _TASK_ROWS)))
    rules = predictions.problem.rules
    bins = predictions.data.shared_bins
    subtrees_rdd = (
        blocks.flatMap(partial(_build_payloads, nodes, branches, lot_of % n_tasks))
        .partitionBy(n_tasks)
        .values()
        .mapPartitions(
            partial(_grow_branch_batches, nodes[branches], lot_of, rules, bins)
        )
    )
    descendants, n_nodes = [], len(nodes)
    for root_idx, subtrees in subtrees_rdd.collect():
        n_roots = len(root_idx)
        # The last entry maps the no-child sentinel (-1) to itself.
        index_map = np.concatenate(
            [branches[root_idx], n_nodes + np.arange(len(subtrees) - n_roots), [-1]]
        )
        subtrees["left"] = index_map[subtrees["left"]]
        subtrees["parent"][n_roots:] = index_map[subtrees["parent"][n_roots:]]
        nodes[branches[root_idx]] = subtrees[:n_roots]
        descendants.append(subtrees[n_roots:])
        n_nodes += len(subtrees) - n_roots
    subtrees_rdd.cleanShuffleDependencies()
    return np.concatenate([nodes, *descendants])


def _build_payloads(
    nodes: np.ndarray, branches: np.ndarray, task_of: np.ndarray, scored: ScoredBlock
) -> Iterator[tuple[int, _ShufflePayload]]:
    rows_by_tree = list(scored.rows_at(nodes, branches))
    row_idx = np.concatenate([part.rows for part in rows_by_tree])
    branch_idx = np.concatenate(
        [part.places[part.group] for part in rows_by_tree], dtype=np.int32
    )
    weights = np.concatenate([part.weights for part in rows_by_tree], axis=1)
    for task, indices in _group_indices(task_of[branch_idx]):
        row_mask = np.bincount(row_idx[indices]) > 0
        cells = get_row_cells(scored.block.cells, np.flatnonzero(row_mask))
        local_idx = (np.cumsum(row_mask, dtype=np.int32) - 1)[row_idx[indices]]
        yield task, _ShufflePayload(
            cells, local_idx, branch_idx[indices], weights.take(indices, axis=1)
        )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (key, indices) pair for each distinct key."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def _merge_payloads(parcels: list[_ShufflePayload], padding: int) -> _ShufflePayload:
    ends = np.cumsum([payload.cells.shape[1] for payload in parcels])
    max_len = max(len(payload.cells) for payload in parcels)
    cells = np.full((max_len, ends[-1]), padding, parcels[0].cells.dtype)
    rows = []
    for payload, start, end in zip(parcels, [0, *ends], ends):
        cells[: len(payload.cells), start:end] = payload.cells
        rows.append(payload.row + start)
    branch_idx = np.concatenate([payload.branch for payload in parcels])
    weights = np.concatenate([payload.weights for payload in parcels], axis=1)
    return _ShufflePayload(cells, np.concatenate(rows), branch_idx, weights)


def _grow_branch_batches(
    roots: np.ndarray,
    lot_of: np.ndarray,
    rules: np.ndarray,
    shared_bins: Broadcast[Bins],
    parcels: Iterable[_ShufflePayload],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grow each batch of branches and yield its indices into ``roots`` and its subtree nodes."""
    bins = shared_bins.value
    cells, row_idx, branch_idx, weights = _merge_payloads(list(parcels), len(bins))
    for _, indices in _group_indices(lot_of[branch_idx]):
        node_idx = branch_idx[indices].astype(np.intp)
        root_idx = np.arange(node_idx.min(), node_idx.max() + 1)
        batch_data = (
            cells.take(row_idx[indices], axis=1),
            weights.take(indices, axis=1),
            node_idx - root_idx[0],
        )
        yield root_idx, _BranchBatch(bins, rules, *batch_data).grown(roots[root_idx])


@dataclass(frozen=True)
class _BranchBatch:
    """The rows of some branches. ``at`` holds each row's node and follows it down."""

    bins: Bins
    rules: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    at: np.ndarray

    def grown(self, roots: np.ndarray) -> np.ndarray:
        """Grow the subtrees. To bound memory, dense histograms are capped at twice the data size."""
        histogram_search = HistogramSearch(self.bins, self.rules, self._histograms)

        def search(nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
            use_dense = len(level) * len(self.bins) <= 2 * self.cells.size
            return (histogram_search if use_dense else self._by_occupied_bins)(
                nodes, level
            )

        return grow(roots, self.rules, search)

    def _histograms(self, nodes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        return sum_by_bin(*self._rows_at(nodes, leaves), len(leaves), len(self.bins))

    def _by_occupied_bins(self, nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        cells, weights, group = self._rows_at(nodes, level)
        stride = len(self.bins) + 1
        keys, inverse = np.unique((cells + group * stride).ravel(), return_inverse=True)
        sums = [
            np.bincount(inverse, component)
            for component in (*np.tile(weights, len(cells)), None)
        ]
        pos, bin_idx = np.divmod(keys, stride)
        is_candidate = (bin_idx < len(self.bins)) & (
            sums[-1] < nodes["sums"][level, -1][pos]
        )
        node_idx = level[pos[is_candidate]]
        bin_idx = bin_idx[is_candidate]
        sums = np.array(sums, np.int64)
        slot = self.bins.slot[bin_idx]
        threshold = self.bins.thresholds[bin_idx]
        return find_best_splits(
            nodes,
            self.rules,
            node_idx,
            slot,
            threshold,
            sums.compress(is_candidate, axis=1),
        )

    def _rows_at(self, nodes: np.ndarray, leaves: np.ndarray) -> list[np.ndarray]:
        """Return cells, weights and indices into ``leaves`` for the rows in those leaves."""
        self.at[:] = TreeRouter(nodes, self.bins).descend(self.cells, self.at)
        node_to_group = np.full(len(nodes), -1)
        node_to_group[leaves] = np.arange(len(leaves))
        arrays = [self.cells, self.weights, node_to_group.take(self.at)]
        rows = np.flatnonzero(arrays[-1] >= 0)
        return (
            arrays
            if len(rows) == len(self.at)
            else [arr.take(rows, axis=-1) for arr in arrays]
        )
