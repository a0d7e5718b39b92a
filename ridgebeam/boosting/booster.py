"""Train one or more boosted models in shared passes over the data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgebeam.boosting import branches, exact
from ridgebeam.boosting.bins import MAX_BINS
from ridgebeam.boosting.blocks import TrainingSet
from ridgebeam.boosting.forest import NODE_SCHEMA, Forest
from ridgebeam.boosting.growth import compute_leaf_values, new_nodes
from ridgebeam.boosting.objectives import SQUARED_ERROR, Objective
from ridgebeam.boosting.settings import FitSpec, Settings
from ridgebeam.boosting.state import (
    Predictions,
    TrainingProblem,
    ScoredBlock,
    compute_subsample_mask,
)

logger = logging.getLogger(__name__)

_STEPS_PER_LOG_LINE = 10


def train(
    examples: DataFrame,
    settings: Settings,
    objective: Objective = SQUARED_ERROR,
    max_bins: int | None = MAX_BINS,
) -> Forest:
    """Fit one model on rows with ``label``, ``slots`` and ``feature_values``."""
    with TrainingSet(examples, max_bins) as data, Booster(
        data, [FitSpec(settings)], objective
    ) as booster:
        booster.boost(settings.n_trees)
        return booster.forest(0)


class Booster:
    """Trains all ``fits`` together, so folds and hyperparameter candidates share each Spark job.

    Set ``keep_trees=False`` when tuning only needs the losses. Use as a context manager.
    """

    def __init__(
        self,
        data: TrainingSet,
        fits: Sequence[FitSpec],
        objective: Objective = SQUARED_ERROR,
        keep_trees: bool = True,
    ) -> None:
        self.steps = 0
        self._data, self._fits = data, fits
        self._problem = TrainingProblem.of(data, fits, objective)
        self._predictions = Predictions(data, self._problem)
        self._grown: list[np.ndarray] | None = [] if keep_trees else None
        rules = self._problem.rules
        if not data.count:
            self._grow = partial(new_nodes, np.arange(len(rules)), rules)
        elif data.bins is None:
            self._grow = partial(exact.grow_trees, self._predictions, data.boundaries)
        else:
            self._grow = partial(branches.grow_trees, self._predictions)

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._predictions.release()

    def boost(self, steps: int) -> None:
        """Run ``steps`` boosting rounds, each adding one tree per fit and output."""
        for _ in range(steps):
            nodes = self._grow()
            self._predictions.add(nodes)
            self.steps += 1
            if self._grown is not None:
                self._grown.append(nodes)
            if self.steps % _STEPS_PER_LOG_LINE == 0:
                logger.info(
                    "boosted %d model(s) for %d steps", len(self._fits), self.steps
                )

    def mean_losses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return mean training and holdout loss per step and fit; NaN where there are no rows."""
        train_folds = (self._data.folds_outside(fit.holdout) for fit in self._fits)
        n_train = np.array([sum(fold.count for fold in folds) for folds in train_folds])
        loss_sums = np.zeros((self.steps, len(self._fits), 2))
        if self._data.count:
            loss_sums = self._predictions.loss_sums()
        with np.errstate(invalid="ignore"):
            return loss_sums[..., 0] / n_train, loss_sums[..., 1] / (
                self._data.count - n_train
            )

    def rows_ever_drawn(self) -> list[int]:
        """Count each fit's training rows that have been sampled by at least one tree."""
        fits, steps = self._fits, self.steps

        def count_sampled_rows(scored: ScoredBlock) -> np.ndarray:
            block, counts = scored.block, []
            for fit in fits:
                fraction, seed = fit.settings.subsample, fit.settings.seed
                sampled = np.any(
                    [
                        compute_subsample_mask(block.key, fraction, seed, step)
                        for step in range(steps)
                    ],
                    0,
                )
                counts.append(np.count_nonzero(sampled & (block.fold != fit.holdout)))
            return np.array(counts)

        return (
            self._predictions.total(count_sampled_rows).tolist()
            if self._data.count
            else [0] * len(fits)
        )

    def forest(self, fit_idx: int) -> Forest:
        """Return the trees trained so far for one fit."""
        if self._grown is None:
            raise ValueError("this booster was told not to keep its trees")
        objective = self._problem.objective
        rules = self._problem.rules
        roots = range(fit_idx * objective.outputs, (fit_idx + 1) * objective.outputs)
        trees = [(nodes, root) for nodes in self._grown for root in roots]
        batches = [
            _build_node_rows(i, nodes, root, rules)
            for i, (nodes, root) in enumerate(trees)
        ]
        table = pa.Table.from_batches(batches, NODE_SCHEMA).combine_chunks()
        return Forest(table, self._fits[fit_idx].settings.base_score, objective)


def _build_node_rows(
    tree_idx: int, nodes: np.ndarray, root: int, rules: np.ndarray
) -> pa.RecordBatch:
    """Build one tree's node table rows, numbered breadth-first from left to right."""
    levels = [np.array([root])]
    while len(levels[-1]):
        left = nodes["left"][levels[-1]]
        levels.append((left[left >= 0, None] + [0, 1]).ravel())
    tree = nodes[np.concatenate(levels)]
    is_leaf = tree["left"] < 0
    left_idx = 2 * np.cumsum(~is_leaf) - 1
    gradient_unit = rules["gradient_unit"][root]
    columns = [
        pa.array(np.full(len(tree), tree_idx)),
        pa.array(np.arange(len(tree))),
        pa.array(tree["slot"], mask=is_leaf),
        pa.array(tree["threshold"], mask=is_leaf),
        pa.array(left_idx, mask=is_leaf),
        pa.array(left_idx + 1, mask=is_leaf),
        pa.array(compute_leaf_values(tree, rules), mask=~is_leaf),
        pa.array(tree["gain"] * gradient_unit * gradient_unit, mask=is_leaf),
        pa.array(tree["sums"][:, -1]),
    ]
    return pa.record_batch(columns, NODE_SCHEMA.names).cast(NODE_SCHEMA)
