"""Level-wise tree growth from aggregated gradients.

Gradients are summed as integers, so sums are exact in any order. This makes models identical
across partitionings, retries and cluster sizes, and makes ties between splits exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np

from ridgebeam.boosting.limbs import LimbLayout

# Per-tree hyperparameters, fixed-point scales of gradient and hessian (curvature), and limb layout.
RULE_DTYPE = np.dtype(
    [
        ("max_depth", np.int64),
        ("learning_rate", np.float64),
        ("reg_alpha", np.float64),
        ("reg_lambda", np.float64),
        ("min_split_gain", np.float64),
        ("min_child_weight", np.float64),
        ("subsample", np.float64),
        ("seed", np.int64),
        ("gradient_unit", np.float64),
        ("curvature_unit", np.float64),
        ("limbs", np.int64, 3),
    ]
)

SplitSearch = Callable[[np.ndarray, np.ndarray], np.ndarray]


@cache
def node_type(limbs: LimbLayout) -> np.dtype:
    """Return the node dtype for trees grown together.

    In a node array, roots come first and each right child directly follows its left sibling.
    """
    int_fields = [
        (name, np.int32) for name in ("tree", "depth", "parent", "left", "slot")
    ]
    sum_fields = [(name, np.int64, limbs.width) for name in ("sums", "left_sums")]
    return np.dtype(
        [*int_fields, ("threshold", np.float64), ("gain", np.float64), *sum_fields],
        align=True,
    )


@cache
def split_type(limbs: LimbLayout) -> np.dtype:
    """Return the dtype for a node's best split. Gain is in squared gradient units."""
    key_fields = [("node", np.int32), ("slot", np.int32), ("threshold", np.float64)]
    return np.dtype(
        [*key_fields, ("gain", np.float64), ("left_sums", np.int64, limbs.width)]
    )


def select_best_candidates(
    rules: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    """Select each node's highest-gain split, breaking ties by lower slot, then lower threshold."""
    splits = np.concatenate(
        [np.zeros(0, split_type(LimbLayout.of(rules))), *candidates]
    )
    order = np.lexsort(
        (splits["threshold"], splits["slot"], -splits["gain"], splits["node"])
    )
    return splits[order][mark_run_starts(splits["node"][order])]


def new_nodes(tree: np.ndarray, rules: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(tree), node_type(LimbLayout.of(rules)))
    nodes["tree"] = tree
    nodes["parent"] = nodes["left"] = nodes["slot"] = -1
    return nodes


def grow(nodes: np.ndarray, rules: np.ndarray, search: SplitSearch) -> np.ndarray:
    """Split ``nodes`` and their descendants until the stopping criteria in ``rules`` are met.

    ``search(nodes, level)`` returns the best splits of the nodes at the indices ``level``.
    """
    level = np.arange(len(nodes))
    while len(level):
        splits = search(nodes, level)
        rule = rules[nodes["tree"][splits["node"]]]
        min_gain = (
            rule["min_split_gain"] / rule["gradient_unit"] / rule["gradient_unit"]
        )
        can_split = nodes["depth"][splits["node"]] < rule["max_depth"]
        splits = splits[can_split & (splits["gain"] > min_gain)]

        parents = splits["node"]
        for field in ("slot", "threshold", "gain", "left_sums"):
            nodes[field][parents] = splits[field]
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))

        children = new_nodes(nodes["tree"][parents].repeat(2), rules)
        children["parent"] = parents.repeat(2)
        children["depth"] = nodes["depth"][parents].repeat(2) + 1
        children["sums"][0::2] = splits["left_sums"]
        children["sums"][1::2] = nodes["sums"][parents] - splits["left_sums"]
        under_max_depth = children["depth"] < rules["max_depth"][children["tree"]]
        level = len(nodes) + np.flatnonzero(
            under_max_depth & (children["sums"][:, -1] > 1)
        )
        nodes = np.concatenate([nodes, children])
    return nodes


def find_best_splits(
    nodes: np.ndarray,
    rules: np.ndarray,
    node: np.ndarray,
    slot: np.ndarray,
    threshold: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Find each node's best split from cells sorted by node, slot and threshold.

    A cell aggregates the node's rows in one range of non-zero values, and its threshold is the
    bound of that range nearer zero. ``sums`` has a row for each limb and one for the counts. Cells
    with an infinite threshold are not split candidates. Ties go to the first candidate.
    """
    limbs = LimbLayout.of(rules)
    if not len(node):
        return np.zeros(0, split_type(limbs))
    positive = threshold > 0
    is_node_start = mark_run_starts(node)
    tail_sums = _compute_tail_sums(
        is_node_start | mark_run_starts(slot) | mark_run_starts(positive),
        positive,
        sums,
    )

    starts = np.flatnonzero(is_node_start)
    sizes = np.diff(starts, append=len(node))
    node_idx = node[starts]
    totals = nodes["sums"][node_idx].T
    rule = rules[nodes["tree"][node_idx]]
    reg_alpha = rule["reg_alpha"] / rule["gradient_unit"]
    reg_lambda = rule["reg_lambda"] / rule["curvature_unit"]
    min_child_weight = np.maximum(rule["min_child_weight"] / rule["curvature_unit"], 1)

    tail_stats = limbs.join(tail_sums)
    rest_stats = limbs.join(totals.repeat(sizes, axis=1) - tail_sums)
    under_min_weight = np.minimum(
        tail_stats[1], rest_stats[1]
    ) < min_child_weight.repeat(sizes)
    penalties = reg_alpha.repeat(sizes), reg_lambda.repeat(sizes)
    score = _score(*tail_stats, *penalties)
    score += _score(*rest_stats, *penalties)
    score[under_min_weight | np.isinf(threshold)] = -np.inf

    best_score = np.maximum.reduceat(score, starts)
    tied_idx = np.flatnonzero(score == best_score.repeat(sizes))
    best_idx = tied_idx[np.searchsorted(tied_idx, starts)]
    splits = np.zeros(len(best_idx), split_type(limbs))
    splits["node"], splits["slot"], splits["threshold"] = (
        node_idx,
        slot[best_idx],
        threshold[best_idx],
    )
    parent_score = _score(*limbs.join(totals), reg_alpha, reg_lambda)
    splits["gain"] = (best_score - parent_score) / rule["curvature_unit"]
    best_tail_sums = tail_sums[:, best_idx]
    splits["left_sums"] = np.where(
        positive[best_idx], totals - best_tail_sums, best_tail_sums
    ).T
    return splits[best_score > -np.inf]


def compute_leaf_values(nodes: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Compute the value each node would add to the margin if it were a leaf."""
    rule = rules[nodes["tree"]]
    gradient, hessian = LimbLayout.of(rules).join(nodes["sums"].T)
    weight = hessian * rule["curvature_unit"] + rule["reg_lambda"]
    soft_thresholded = np.maximum(
        np.abs(gradient) - rule["reg_alpha"] / rule["gradient_unit"], 0
    )
    step = -np.sign(gradient) * np.divide(
        soft_thresholded, weight, np.zeros(len(nodes)), where=weight > 0
    )
    return rule["learning_rate"] * step * rule["gradient_unit"]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _compute_tail_sums(
    is_run_start: np.ndarray, positive: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return each cell's sums plus those of the cells farther from zero in the same run."""
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(is_run_start))
    # The prefix sums may overflow and wrap around, but their differences are still exact.
    prefix_sums = np.zeros((len(sums), len(is_run_start) + 1), np.int64)
    np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
    tail_sums = (
        prefix_sums.take((starts + sizes).repeat(sizes), axis=1) - prefix_sums[:, :-1]
    )
    negative_idx = np.flatnonzero(~positive)
    run_start = starts[np.searchsorted(starts, negative_idx, "right") - 1]
    tail_sums[:, negative_idx] = (
        prefix_sums[:, negative_idx + 1] - prefix_sums[:, run_start]
    )
    return tail_sums


def _score(
    gradient: np.ndarray,
    hessian: np.ndarray,
    reg_alpha: np.ndarray,
    reg_lambda: np.ndarray,
) -> np.ndarray:
    score = np.abs(gradient)
    score -= reg_alpha
    np.maximum(score, 0, out=score)
    score *= score
    with np.errstate(divide="ignore", invalid="ignore"):
        score /= hessian + reg_lambda
    return score
