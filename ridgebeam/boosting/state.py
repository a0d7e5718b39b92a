"""Running predictions for the training rows, cached on executors separately from the features."""

from __future__ import annotations

import gc
import hashlib
import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from ridgebeam.boosting.blocks import BLOCK_ROWS, Block, TreeRouter, TrainingSet, kept
from ridgebeam.boosting.growth import RULE_DTYPE, compute_leaf_values
from ridgebeam.boosting.limbs import MAX_DIGITS, LimbLayout
from ridgebeam.boosting.objectives import Objective
from ridgebeam.boosting.settings import FitSpec

_FAN_IN = 16
_MIN_EXPONENT = -1022
_CACHES_PER_CHECKPOINT = 20
# Cost model for caching predictions. One unit is routing one row through one tree level.
_CACHE_COST_PER_TASK = 1_000_000
_CACHE_COST_PER_ROW = 10
_LEVEL_COST_PER_TASK = 2_000

_ROUTING_FIELDS = [("left", np.int32), ("slot", np.int32), ("threshold", np.float64)]


@dataclass(frozen=True)
class TrainingProblem:
    """Models trained together. Tree ``t`` of a boosting step belongs to fit ``t // outputs``."""

    objective: Objective
    holdouts: np.ndarray
    starts: np.ndarray
    rules: np.ndarray

    @classmethod
    def of(
        cls, data: TrainingSet, fits: Sequence[FitSpec], objective: Objective
    ) -> TrainingProblem:
        bit_ranges = [_get_gradient_bit_range(data, fit, objective) for fit in fits]
        bit_widths = max(map(len, bit_ranges)), objective.curvature_digits
        limbs = LimbLayout.needed(*bit_widths, BLOCK_ROWS, data.count)
        rules = np.zeros(len(fits), RULE_DTYPE)
        rules["limbs"] = limbs
        rules["gradient_unit"] = [
            math.ldexp(1, bits.start + limbs.shift) for bits in bit_ranges
        ]
        rules["curvature_unit"] = math.ldexp(1, -objective.curvature_digits)
        for name in vars(fits[0].settings).keys() & RULE_DTYPE.names:
            rules[name] = [getattr(fit.settings, name) for fit in fits]
        return cls(
            objective,
            np.array([fit.holdout for fit in fits]),
            np.array([objective.start(fit.settings.base_score) for fit in fits], float),
            rules.repeat(objective.outputs),
        )


def _get_gradient_bit_range(
    data: TrainingSet, fit: FitSpec, objective: Objective
) -> range:
    """Return the bit positions retained in a fit's gradients, ignoring holdout labels."""
    train_folds = data.folds_outside(fit.holdout)
    required_bits = objective.gradient_digits(
        min((fold.low for fold in train_folds), default=0.0),
        max((fold.high for fold in train_folds), default=0.0),
        min((fold.finest for fold in train_folds if fold.finest), default=0.0),
        fit.settings.base_score,
    )
    lowest_bit = max(
        required_bits.start, required_bits.stop - MAX_DIGITS, _MIN_EXPONENT
    )
    return range(lowest_bit, max(required_bits.stop, lowest_bit + 1))


def compute_subsample_mask(
    keys: np.ndarray, subsample: float, seed: int, step: int
) -> np.ndarray:
    """Return the row mask for a boosting step, sampling each row independently by key hash."""
    hashes = keys.view(np.uint64)
    for salt in np.frombuffer(
        hashlib.sha256(f"{seed}:{step}".encode()).digest(), "<u8", 2
    ):
        hashes = (hashes ^ (hashes >> 32) ^ salt) * (salt | 1)
    return (hashes >> 11) < subsample * 2**53


class LeafRows(NamedTuple):
    """Rows in the requested leaves of one tree. Row ``rows[i]`` is in leaf ``places[group[i]]``.

    ``weights`` holds their gradient limbs, plus their Hessian limbs unless the Hessians are 1.
    """

    places: np.ndarray
    rows: np.ndarray
    group: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ScoredBlock:
    """A block with its margins per fit, output and row after ``steps`` boosting steps.

    ``losses`` holds loss sums per step, fit and split (train, holdout) for steps that tracked loss.
    """

    problem: TrainingProblem
    block: Block
    steps: int
    margins: np.ndarray
    losses: np.ndarray

    @classmethod
    def start(cls, problem: TrainingProblem, block: Block) -> ScoredBlock:
        shape = len(problem.starts), problem.objective.outputs, len(block.label)
        margins = np.broadcast_to(problem.starts[:, None, None], shape)
        return cls(problem, block, 0, margins, np.zeros((0, len(problem.starts), 2)))

    def rows_at(
        self, nodes: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator[LeafRows]:
        """Yield each tree's training rows that fall in the leaves at ``leaf_indices``."""
        router = TreeRouter(nodes, self.block.bins)
        trees = nodes["tree"][leaf_indices]
        holdouts = self.problem.holdouts.repeat(self.problem.objective.outputs)
        node_to_group = np.full(len(nodes), -1)
        for tree in np.unique(trees).tolist():
            positions = np.flatnonzero(trees == tree)
            node_to_group[leaf_indices[positions]] = np.arange(len(positions))
            group = node_to_group.take(router.descend(self.block.cells, tree))
            mask = (group >= 0) & (self.block.fold != holdouts[tree])
            if (rule := self.problem.rules[tree])["subsample"] < 1:
                mask &= compute_subsample_mask(
                    self.block.key, rule["subsample"], rule["seed"], self.steps
                )
            rows = np.flatnonzero(mask)
            yield LeafRows(positions, rows, group.take(rows), self._weights(tree, rows))

    def after(self, steps: Sequence[np.ndarray], with_losses: bool) -> ScoredBlock:
        """Return the block with the trees from ``steps`` applied to its margins."""
        if not steps:
            return self
        margins = self.margins.copy()
        losses = [self.losses]
        for nodes in steps:
            router = TreeRouter(nodes, self.block.bins)
            leaf_values = nodes["value"].copy()
            for tree, margin in enumerate(margins.reshape(-1, margins.shape[-1])):
                margin += leaf_values.take(router.descend(self.block.cells, tree))
            if with_losses:
                losses.append(self._loss_sums(margins)[None])
        total_steps = self.steps + len(steps)
        return ScoredBlock(
            self.problem, self.block, total_steps, margins, np.concatenate(losses)
        )

    def _weights(self, tree: int, rows: np.ndarray) -> np.ndarray:
        objective = self.problem.objective
        rule = self.problem.rules[tree]
        fit, output = divmod(tree, objective.outputs)
        margins = self.margins[fit].take(rows, axis=1)
        derivatives = objective.derivatives(
            margins, self.block.label.take(rows), output
        )
        units = rule["gradient_unit"], rule["curvature_unit"]
        scaled_derivatives = [
            derivative / unit for derivative, unit in zip(derivatives, units)
        ]
        return LimbLayout.of(self.problem.rules).split(scaled_derivatives)

    def _loss_sums(self, margins: np.ndarray) -> np.ndarray:
        loss = np.array(
            [self.problem.objective.loss(fit, self.block.label) for fit in margins]
        )
        held_out = self.block.fold == self.problem.holdouts[:, None]
        return np.stack(
            [np.where(mask, loss, 0).sum(axis=1) for mask in (~held_out, held_out)], 1
        )


class Predictions:
    """The margins of a training run, zipped with the immutable blocks on each pass.

    Each pass reapplies new trees until the cumulative cost exceeds that of caching the result.
    Margins are also checkpointed periodically to bound recomputation after an executor is lost.
    """

    def __init__(self, data: TrainingSet, problem: TrainingProblem) -> None:
        self.problem, self.data = problem, data
        self._margins: RDD | None = None
        self._paired: RDD | None = None
        self._pending: list[np.ndarray] = []
        num_partitions = max(data.blocks.getNumPartitions(), 2)
        self._task_rows = data.count / num_partitions
        self._merge_depth = math.ceil(math.log(num_partitions, _FAN_IN))
        self._superseded: RDD | None = None
        self._replayed_levels = 0
        self._caches = 0

    def blocks(self) -> RDD[ScoredBlock]:
        """Return the blocks scored with all trees added so far."""
        levels = int(self.problem.rules["max_depth"].sum() + 1)
        self._replayed_levels += len(self._pending) * levels
        pending = list(self._pending)
        return self._as_cached().map(
            lambda scored: scored.after(pending, with_losses=False)
        )

    def total(self, map_func: Callable[[ScoredBlock], np.ndarray]) -> np.ndarray:
        """Apply ``map_func`` to each block and sum the resulting arrays with ``treeReduce``."""
        return self._sum(self.blocks().map(map_func))

    def loss_sums(self) -> np.ndarray:
        """Return the total training loss and holdout loss for each step and fit."""
        pending = list(self._pending)
        return self._sum(
            self._as_cached().map(lambda scored: scored.after(pending, True).losses)
        )

    def add(self, nodes: np.ndarray) -> None:
        """Add the completed trees of one boosting step."""
        self._drop_superseded()
        step = np.empty(len(nodes), [*_ROUTING_FIELDS, ("value", np.float64)])
        for field, _ in _ROUTING_FIELDS:
            step[field] = nodes[field]
        step["value"] = compute_leaf_values(nodes, self.problem.rules)
        self._pending.append(step)

        depths = self.problem.rules["max_depth"]
        upcoming = len(self._pending) * int(depths.sum() * min(depths.max(), 3))
        replay_cost = (self._replayed_levels + upcoming) * (
            self._task_rows + _LEVEL_COST_PER_TASK
        )
        if replay_cost > _CACHE_COST_PER_TASK + _CACHE_COST_PER_ROW * self._task_rows:
            self._cache()

    def release(self) -> None:
        self._drop_superseded()
        if self._margins is not None:
            self._margins.unpersist()

    def _as_cached(self) -> RDD[ScoredBlock]:
        """Return the blocks with their cached margins, which exclude pending trees."""
        problem = self.problem
        bins = self.data.shared_bins

        def to_scored_block(
            block: Block, cached_state: tuple | None = None
        ) -> ScoredBlock:
            _freeze_gc()
            if block.bins is None:
                block = replace(block, bins=bins.value)
            if cached_state is None:
                return ScoredBlock.start(problem, block)
            return ScoredBlock(problem, block, *cached_state)

        if self._margins is None:
            return self.data.blocks.map(to_scored_block)
        return self._paired.map(lambda pair: to_scored_block(*pair))

    def _cache(self) -> None:
        # The broadcast holds at most 2 ** (max_depth + 1) nodes per tree, regardless of row count.
        pending = self.data.blocks.context.broadcast(self._pending)
        scored = self._as_cached().map(
            lambda block: block.after(pending.value, with_losses=True)
        )
        margins = kept(
            scored.map(lambda block: (block.steps, block.margins, block.losses))
        )
        self._caches += 1
        if self._caches % _CACHES_PER_CHECKPOINT == 0:
            margins.checkpoint()
        # Keep the old cache until the next pass has materialized the new one from it.
        self._superseded, self._margins = self._margins, margins
        self._paired = self.data.blocks.zip(margins)
        self._pending, self._replayed_levels = [], 0

    def _drop_superseded(self) -> None:
        if self._superseded is not None:
            self._superseded.unpersist()
            self._superseded = None

    def _sum(self, arrays: RDD[np.ndarray]) -> np.ndarray:
        return arrays.treeReduce(operator.add, self._merge_depth)


@cache
def _freeze_gc() -> None:
    """Exempt existing objects from PySpark's per-task GC, which can be slower than a short pass."""
    gc.freeze()
