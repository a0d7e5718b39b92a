"""Exact split search over every distinct feature value.

For each level, tasks aggregate gradients by node, slot and value, and range-partition these cells
by (slot, value). Each partition also receives the totals of the cells farther from zero, so that it
can score its thresholds independently. No task holds a whole column, and only each partition's best
splits are collected.

Only the smaller of two siblings is computed from the rows. Each partition caches its cells until
the next level, where the larger sibling is derived by subtracting the smaller one from the parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from ridgebeam.boosting.bins import pairs
from ridgebeam.boosting.blocks import kept
from ridgebeam.boosting.growth import (
    find_best_splits,
    mark_run_starts,
    select_best_candidates,
    grow,
    new_nodes,
)
from ridgebeam.boosting.histograms import sum_by_bin
from ridgebeam.boosting.state import Predictions, ScoredBlock

# Both the map and reduce sides of the shuffle aggregate by key once this many cells are buffered.
_BUFFERED_CELLS = 2**22


class _CellSums(NamedTuple):
    """Gradient statistics aggregated by (node, slot, value), with one cell per key."""

    node: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    sums: np.ndarray

    def at(self, index: np.ndarray | slice) -> _CellSums:
        if isinstance(index, slice):
            return _CellSums(*(column[..., index] for column in self))
        return _CellSums(*(column.take(index, axis=-1) for column in self))


def grow_trees(predictions: Predictions, boundaries: np.ndarray) -> np.ndarray:
    """Grow the next tree of every model."""
    rules = predictions.problem.rules
    parent_cells: RDD[_CellSums] | None = None

    def search_level(nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
        nonlocal parent_cells
        measured = (
            level if parent_cells is None else _get_smaller_siblings(nodes, level)
        )
        cells = kept(
            predictions.blocks()
            .map(partial(_block_cells, nodes, measured))
            .mapPartitions(partial(_partition_by_range, boundaries, len(nodes)))
            .partitionBy(len(boundaries) + 1)
            .values()
            .mapPartitions(partial(_merge_range_cells, nodes["sums"].shape[1]))
        )
        cleanup.callback(cells.cleanShuffleDependencies)
        stale_rdds = []
        if parent_cells is not None:
            stale_rdds = [parent_cells, cells]
            cells = kept(
                parent_cells.zip(cells).map(
                    partial(_derive_sibling_cells, nodes, measured, level)
                )
            )
        cleanup.callback(cells.unpersist)
        parent_cells = cells
        try:
            return select_best_candidates(
                rules,
                cells.map(partial(_find_best_splits_in_range, nodes, rules)).collect(),
            )
        finally:
            for rdd in stale_rdds:
                rdd.unpersist()

    roots = new_nodes(np.arange(len(rules)), rules)
    roots["sums"] = predictions.total(partial(_compute_root_sums, roots))
    with ExitStack() as cleanup:
        return grow(roots, rules, search_level)


def _get_smaller_siblings(nodes: np.ndarray, level: np.ndarray) -> np.ndarray:
    left = nodes["left"][np.unique(nodes["parent"][level])]
    row_counts = nodes["sums"][:, -1]
    return left + (row_counts[left + 1] < row_counts[left])


def _compute_root_sums(roots: np.ndarray, scored: ScoredBlock) -> np.ndarray:
    tree_batches = scored.rows_at(roots, np.arange(len(roots)))
    sums = [[*batch.weights.sum(axis=1), len(batch.rows)] for batch in tree_batches]
    return np.array(sums, np.int64)


def _block_cells(
    nodes: np.ndarray, level: np.ndarray, scored: ScoredBlock
) -> _CellSums:
    """Return a block's non-empty cells for the nodes of a level, sorted by slot and value."""
    bins = scored.block.bins
    cells = scored.block.cells
    parts = []
    for batch in scored.rows_at(nodes, level):
        for group, node in enumerate(level[batch.places]):
            row_idx = np.flatnonzero(batch.group == group)
            node_cells = (
                cells
                if len(row_idx) == cells.shape[1]
                else cells.take(batch.rows[row_idx], axis=1)
            )
            weights = batch.weights.take(row_idx, axis=1)
            sums = sum_by_bin(
                node_cells, weights, np.zeros_like(row_idx), 1, len(bins)
            )[:, 0]
            used_bins = np.flatnonzero(sums[-1, :-1]).astype(cells.dtype)
            parts.append(
                (
                    np.full(len(used_bins), node, np.int32),
                    used_bins,
                    sums.take(used_bins, axis=1),
                )
            )
    node, bin_idx, sums = (np.concatenate(part, axis=-1) for part in zip(*parts))
    unsorted = _CellSums(node, bins.slot[bin_idx], bins.low[bin_idx], sums)
    return unsorted.at(np.argsort(bin_idx, kind="stable"))


def _buffer_cells(arrivals: Iterable[_CellSums]) -> Iterator[list[_CellSums]]:
    buffer, size = [], 0
    for cells in arrivals:
        buffer.append(cells)
        size += len(cells.node)
        if size >= _BUFFERED_CELLS:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _aggregate_cells(parts: list[_CellSums]) -> _CellSums:
    """Sum cells by (node, slot, value). Each input and the result are sorted by slot and value."""
    if len(parts) == 1:
        return parts[0]
    cells = _CellSums(*(np.concatenate(column, axis=-1) for column in zip(*parts)))
    # Stable sorts take advantage of already sorted runs by merging them.
    values = pairs(cells.slot, cells.value)
    order = np.argsort(values, kind="stable")
    keys = np.cumsum(mark_run_starts(values[order])) << 32 | cells.node[order]
    key_order = np.argsort(keys, kind="stable")
    order, starts = order[key_order], np.flatnonzero(mark_run_starts(keys[key_order]))
    sums = np.add.reduceat(cells.sums.take(order, axis=1), starts, axis=1)
    return _CellSums(*(column[order[starts]] for column in cells[:-1]), sums)


def _partition_by_range(
    boundaries: np.ndarray, n_nodes: int, per_block: Iterable[_CellSums]
) -> Iterator[tuple[int, _CellSums]]:
    for cells in map(_aggregate_cells, _buffer_cells(per_block)):
        offsets = np.searchsorted(pairs(cells.slot, cells.value), boundaries)
        for partition_id, (start, end) in enumerate(
            zip([0, *offsets], [*offsets, len(cells.node)])
        ):
            if start < end:
                yield partition_id, cells.at(slice(start, end))
        for sign in (1, -1):
            yield from _emit_boundary_totals(cells, boundaries, offsets, sign, n_nodes)


def _emit_boundary_totals(
    cells: _CellSums,
    boundaries: np.ndarray,
    offsets: np.ndarray,
    sign: int,
    n_nodes: int,
) -> Iterator[tuple[int, _CellSums]]:
    """Emit tail sums for each partition boundary within a slot's values of the given sign.

    The partition nearer zero receives each node's totals beyond the boundary, encoded as cells
    with an infinite value. Boundaries are visited towards zero so the totals can be accumulated.
    """
    boundary_indices = np.flatnonzero(boundaries.imag * sign > 0)[::-sign].tolist()
    for slot, slot_boundaries in groupby(
        boundary_indices, key=lambda i: int(boundaries[i].real)
    ):
        totals = np.zeros((len(cells.sums), n_nodes), np.int64)
        prev_offset = np.searchsorted(cells.slot, slot, "right" if sign > 0 else "left")
        for i in slot_boundaries:
            segment = cells.at(slice(*sorted((prev_offset, offsets[i]))))
            prev_offset = offsets[i]
            for total, sums in zip(totals, segment.sums):
                np.add.at(total, segment.node, sums)
            node = np.flatnonzero(totals[-1]).astype(np.int32)
            sentinel_keys = np.full_like(node, slot), np.full(len(node), sign * np.inf)
            yield i if sign > 0 else i + 1, _CellSums(
                node, *sentinel_keys, totals[:, node]
            )


def _merge_range_cells(
    width: int, arrivals: Iterable[_CellSums]
) -> Iterator[_CellSums]:
    """Merge a partition's cells into exactly one item, even if the partition is empty."""
    merged = _CellSums(
        *np.zeros((2, 0), np.int32), np.zeros(0), np.zeros((width, 0), np.int64)
    )
    for parts in _buffer_cells(arrivals):
        merged = _aggregate_cells([merged, *parts])
    yield merged


def _derive_sibling_cells(
    nodes: np.ndarray,
    measured: np.ndarray,
    level: np.ndarray,
    known: tuple[_CellSums, _CellSums],
) -> _CellSums:
    """Return a level's cells, deriving each larger sibling as its parent minus the smaller one."""
    parent_cells, smaller_cells = known
    parents = nodes["parent"][measured]
    larger_child = np.full(len(nodes), -1, np.int32)
    larger_child[parents] = larger_child[measured] = (
        2 * nodes["left"][parents] + 1 - measured
    )
    inherited = parent_cells._replace(node=larger_child[parent_cells.node])
    negated = smaller_cells._replace(
        node=larger_child[smaller_cells.node], sums=-smaller_cells.sums
    )
    parts = [
        part.at(np.flatnonzero(np.isin(part.node, level)))
        for part in (smaller_cells, inherited, negated)
    ]
    cells = _aggregate_cells(parts)
    return cells.at(np.flatnonzero(cells.sums[-1]))


def _find_best_splits_in_range(
    nodes: np.ndarray, rules: np.ndarray, cells: _CellSums
) -> np.ndarray:
    node, slot, value, sums = cells.at(np.argsort(cells.node, kind="stable"))
    # Rows go left if value < threshold, so a negative value needs the next double towards zero.
    threshold = np.where(
        (value < 0) & np.isfinite(value), np.nextafter(value, 0), value
    )
    return find_best_splits(nodes, rules, node, slot, threshold, sums)
