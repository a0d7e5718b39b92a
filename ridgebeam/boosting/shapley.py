"""Exact Shapley values of a forest's predictions, attributed to feature groups (sets of slots).

A split on an absent group follows both branches, weighted by their training cover. For one leaf,
let ``z`` be the product of a group's cover fractions along the path, and ``o`` indicate whether a
row satisfies all of that group's split conditions. The leaf's contribution to group ``i`` is then

    value * (o[i] - z[i]) * integral over t from 0 to 1 of prod(z[j] * (1 - t) + o[j] * t, j != i)

and Gauss-Legendre quadrature is exact for that polynomial (Lundberg et al., 2020; Owen, 1972).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from math import prod

import numpy as np

from ridgebeam.boosting.forest import Forest

# Maps each feature group on a path to its cover fraction and a mask of rows meeting its conditions.
_Path = dict[int, tuple[float, np.ndarray]]


def compute_base_value(forest: Forest) -> float:
    """Compute the expected prediction when no feature values are known."""
    empty_matrix = np.zeros((len(forest.slots), 0))
    feature_groups = range(len(forest.slots))
    leaves = _iter_leaf_paths(forest, feature_groups, empty_matrix)
    return forest.base_score + sum(
        v * prod(z for z, _ in path.values()) for v, path in leaves
    )


def compute_shapley_values(
    forest: Forest, feature_groups: Sequence[int], matrix: np.ndarray
) -> np.ndarray:
    """Compute Shapley values with shape (n_groups, n_rows).

    ``feature_groups`` holds the group index of each slot in ``forest.slots``.
    """
    result = np.zeros((max(feature_groups, default=-1) + 1, matrix.shape[1]))
    for value, path in _iter_leaf_paths(forest, feature_groups, matrix):
        if not path:
            continue
        fractions, masks = map(np.array, zip(*path.values()))
        if 2 ** len(path) < matrix.shape[1]:
            # There are fewer mask combinations than rows, so precompute a lookup table.
            bits = 1 << np.arange(len(path))
            lookup = value * _compute_unit_contributions(
                fractions, np.arange(2 ** len(path)) & bits[:, None] > 0
            )
            result[list(path)] += lookup.take(bits @ masks, axis=1)
        else:
            result[list(path)] += value * _compute_unit_contributions(fractions, masks)
    return result


def _iter_leaf_paths(
    forest: Forest, feature_groups: Sequence[int], matrix: np.ndarray
) -> Iterator[tuple[float, _Path]]:
    feature, threshold = forest.tests
    value, cover = (
        forest.nodes[name].fill_null(0).to_numpy() for name in ("leaf_value", "cover")
    )
    stack: list[tuple[int, _Path]] = [(root, {}) for root in forest.roots]
    while stack:
        node, path = stack.pop()
        left, right = forest.children[node]
        if feature[node] >= 0:
            group = feature_groups[feature[node]]
            goes_left = matrix[feature[node]] < threshold[node]
            fraction, mask = path.get(group, (1.0, True))
            fraction = fraction / cover[node] if cover[node] else 0.0
            for child, child_mask in ((left, goes_left), (right, ~goes_left)):
                if child >= 0:
                    stack.append(
                        (
                            child,
                            path
                            | {group: (fraction * cover[child], mask & child_mask)},
                        )
                    )
        elif right >= 0:
            stack.append((right, path))
        else:
            yield value[node], path


def _compute_unit_contributions(fractions: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute the contribution of a leaf with value 1 to each feature group on its path."""
    integral = np.zeros(masks.shape)
    for point, weight in _compute_quadrature((len(fractions) + 1) // 2):
        factors = fractions[:, None] * (1 - point) + masks * point
        # Avoid dividing by zero. A factor is 0 only where o = z = 0, and the result is 0 there.
        integral += weight * factors.prod(axis=0) / np.where(factors == 0, 1, factors)
    return (masks - fractions[:, None]) * integral


@cache
def _compute_quadrature(count: int) -> list[tuple[float, float]]:
    points, weights = np.polynomial.legendre.leggauss(count)
    return list(zip((points + 1) / 2, weights / 2))
