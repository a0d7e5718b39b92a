"""A fitted tree ensemble and its node table representation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgebeam.boosting.objectives import SQUARED_ERROR, Objective

# In a tree's top levels, evaluating every split on all rows is faster than per-row traversal.
_DENSE_EVAL_LEVELS = 4

NODE_SCHEMA = pa.schema(
    [
        ("tree_no", pa.int32()),
        ("node_no", pa.int32()),
        ("slot", pa.int32()),
        ("threshold", pa.float64()),
        ("left_no", pa.int32()),
        ("right_no", pa.int32()),
        ("leaf_value", pa.float64()),
        ("gain", pa.float64()),
        ("cover", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Forest:
    """An additive tree ensemble with sorted ``nodes``. Tree ``t`` adds to output ``t % outputs``.

    A row goes left if its value in the node's slot is below the threshold. Otherwise it goes right,
    including when the slot, threshold or value is null. Traversal stops when the selected child is
    null, and the current node's leaf value, if any, is added to the margin.
    """

    nodes: pa.Table
    base_score: float
    objective: Objective = SQUARED_ERROR

    @classmethod
    def of(
        cls, nodes: pa.Table, base_score: float, objective: Objective = SQUARED_ERROR
    ) -> Forest:
        """Build a forest from a node table in any row order."""
        sorted_nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        return cls(
            sorted_nodes.select(NODE_SCHEMA.names).combine_chunks(),
            base_score,
            objective,
        )

    @cached_property
    def slots(self) -> np.ndarray:
        """Feature slots used in splits, in ascending order. Input matrices have a row for each."""
        return np.unique(self.nodes["slot"].drop_null().to_numpy())

    def count_damaged_nodes(self) -> int:
        """Count the nodes that are neither a complete split nor a leaf with a value."""
        splits = self.nodes.select(
            ["slot", "threshold", "left_no", "right_no"]
        ).drop_null()
        return self.nodes["leaf_value"].null_count - splits.num_rows

    def paths_end(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the index in ``nodes`` of each input row's terminal node."""
        feature, threshold, transitions = self._steps
        flat_matrix = matrix.ravel()
        columns = np.arange(matrix.shape[1])
        offsets = np.maximum(feature, 0) * matrix.shape[1]
        for root, depth in zip(self.roots, self._depths):
            node = np.broadcast_to(
                self._reached(root, matrix, _DENSE_EVAL_LEVELS), len(columns)
            )
            for _ in range(_DENSE_EVAL_LEVELS, depth):
                value = (
                    flat_matrix.take(offsets.take(node) + columns)
                    if len(flat_matrix)
                    else np.nan
                )
                node = transitions.ravel().take(
                    node + len(feature) * (value < threshold.take(node))
                )
            yield node

    def contributions(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield its contribution to each input row's margin."""
        leaf_value = self.nodes["leaf_value"].fill_null(0).to_numpy()
        return (leaf_value.take(leaf_idx) for leaf_idx in self.paths_end(matrix))

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return one row of predictions, or one row of probabilities per class."""
        base_margin = self.objective.start(self.base_score)
        margins = np.full((self.objective.outputs, matrix.shape[1]), base_margin, float)
        for tree_no, contribution in enumerate(self.contributions(matrix)):
            margins[tree_no % len(margins)] += contribution
        return self.objective.predict(margins)

    def lineage(self) -> Iterator[tuple[int, int]]:
        """Yield (node, ancestor) index pairs for each reachable node, including (node, node)."""
        stack = [[root] for root in self.roots]
        while stack:
            path = stack.pop()
            yield from ((path[-1], ancestor) for ancestor in path)
            children = self.children[path[-1]].tolist()
            stack.extend([*path, child] for child in children if child >= 0)

    @cached_property
    def roots(self) -> list[int]:
        return np.flatnonzero(self.nodes["node_no"].to_numpy() == 0).tolist()

    @cached_property
    def children(self) -> np.ndarray:
        """Left and right child indices of each node, with -1 for a missing child."""
        tree_key = pc.shift_left(self.nodes["tree_no"].cast(pa.int64()), 32)
        node_key, *child_keys = (
            pc.add(tree_key, self.nodes[name])
            for name in ("node_no", "left_no", "right_no")
        )
        children = np.column_stack(
            [pc.index_in(key, node_key).fill_null(-1) for key in child_keys]
        )
        referenced = np.append(children[children >= 0], self.roots)
        if len(np.unique(referenced)) < len(referenced):
            raise ValueError(
                "a tree of the model has a cycle or a node with two parents"
            )
        return children

    @cached_property
    def tests(self) -> tuple[np.ndarray, np.ndarray]:
        """Split condition of each node: its input matrix row (or -1) and threshold (or NaN)."""
        feature = (
            pc.index_in(self.nodes["slot"], pa.array(self.slots))
            .fill_null(-1)
            .to_numpy()
        )
        threshold = self.nodes["threshold"].fill_null(np.nan).to_numpy()
        return feature.astype(np.intp), np.where(feature < 0, np.nan, threshold)

    def _reached(self, node: int, matrix: np.ndarray, levels: int) -> np.ndarray:
        """Return the node each row reaches after descending ``levels`` levels from ``node``.

        Each split selects between its children's results using unsigned wraparound arithmetic.
        """
        feature, threshold, transitions = self._steps
        if not levels or transitions[0, node] == transitions[1, node]:
            return np.array(node, np.min_scalar_type(len(feature)))
        right, left = (
            self._reached(child, matrix, (levels - 1) * (child != node))
            for child in transitions[:, node].tolist()
        )
        if feature[node] < 0:
            return right
        return right + (left - right) * (matrix[feature[node]] < threshold[node])

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split conditions and (right, left) transitions. A missing child becomes a self-loop."""
        node_idx = np.arange(len(self.children))
        return *self.tests, np.array(
            [np.where(c < 0, node_idx, c) for c in self.children.T[::-1]]
        )

    @cached_property
    def _depths(self) -> list[int]:
        depths = np.zeros(len(self.roots), int)
        level = np.array(self.roots, int)
        tree = np.arange(len(self.roots))
        depth = 0
        while len(level):
            depths[tree], children = depth, self.children[level].ravel()
            level = children[children >= 0]
            tree = tree.repeat(2)[children >= 0]
            depth = depth + 1
        return depths.tolist()
