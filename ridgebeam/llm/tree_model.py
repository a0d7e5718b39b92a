"""A tree-structured conditional random field with exact sum-product inference.

Each node has one of three states. Its features determine the unary potentials, and its role
determines the pairwise potentials over parent and child states. Trees are processed in batches,
level by level, so no recursion is needed regardless of their number or depth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ridgebeam.llm.optimize import minimize
from ridgebeam.llm.text import find_run_starts

# FRAME marks an element that contains both the main content and boilerplate.
BOILERPLATE, FRAME, CONTENT = range(3)
N_STATES = 3
_PENALTY = 0.5


@dataclass(frozen=True)
class Trees:
    """Per-node arrays of parent index (arbitrary for roots), depth, role and feature indices."""

    parent: np.ndarray
    depth: np.ndarray
    role: np.ndarray
    cells: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, find_run_starts(self.depth[order])[1:])


@dataclass(frozen=True)
class TreeModel:
    """CRF log-potentials: ``nodes[feature, state]`` and ``edges[role, parent state, state]``."""

    nodes: np.ndarray
    edges: np.ndarray

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray, float]:
        """Return node marginals, parent-child joint marginals and the log partition function."""
        roots, *child_levels = trees.levels
        inside_scores = sum(self.nodes.take(column, axis=0) for column in trees.cells.T)
        joint = np.zeros((len(inside_scores), N_STATES, N_STATES))
        for level in reversed(child_levels):
            scores = self.edges[trees.role[level]] + inside_scores[level, None, :]
            message = _logsumexp(scores)
            joint[level] = np.exp(scores - message[:, :, None])
            np.add.at(inside_scores, trees.parent[level], message)
        marginals = np.zeros_like(inside_scores)
        log_z = _logsumexp(inside_scores[roots])
        marginals[roots] = np.exp(inside_scores[roots] - log_z[:, None])
        for level in child_levels:
            joint[level] *= marginals[trees.parent[level], :, None]
            marginals[level] = np.einsum("nps->ns", joint[level])
        return marginals, joint, float(log_z.sum())

    @classmethod
    def blank(cls, n_features: int, n_roles: int) -> TreeModel:
        """Return a zero-initialized model, under which all states are equally likely."""
        return cls(
            np.zeros((n_features, N_STATES)), np.zeros((n_roles, N_STATES, N_STATES))
        )

    @classmethod
    def fit(
        cls, trees: Trees, states: np.ndarray, n_features: int, n_roles: int
    ) -> TreeModel:
        """Fit potentials by maximizing the L2-regularized conditional likelihood of ``states``."""
        feature_ids, feature_indices = np.unique(trees.cells, return_inverse=True)
        trees = Trees(
            trees.parent, trees.depth, trees.role, np.asfortranarray(feature_indices)
        )
        one_hot = np.eye(N_STATES)[states]
        pair_one_hot = (
            one_hot[trees.parent, :, None]
            * one_hot[:, None, :]
            * (trees.depth > 0)[:, None, None]
        )

        def compute_sufficient_stats(
            marginals: np.ndarray, joint: np.ndarray
        ) -> np.ndarray:
            by_feature = [
                sum(
                    np.bincount(column, weights, len(feature_ids))
                    for column in trees.cells.T
                )
                for weights in np.ascontiguousarray(marginals.T)
            ]
            by_role = [
                np.bincount(trees.role, w, n_roles)
                for w in joint.reshape(len(joint), -1).T
            ]
            return np.append(np.transpose(by_feature), np.transpose(by_role))

        def unpack_params(params: np.ndarray) -> TreeModel:
            nodes, edges = np.split(params, [len(feature_ids) * N_STATES])
            return cls(
                nodes.reshape(-1, N_STATES), edges.reshape(-1, N_STATES, N_STATES)
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, joint, log_z = unpack_params(params).infer(trees)
            loss = log_z - observed @ params + _PENALTY * params @ params / 2
            return (
                loss,
                compute_sufficient_stats(marginals, joint)
                - observed
                + _PENALTY * params,
            )

        observed = compute_sufficient_stats(one_hot, pair_one_hot)
        fitted = unpack_params(minimize(objective, np.zeros(len(observed)), 60))
        nodes = np.zeros((n_features, N_STATES))
        nodes[feature_ids] = fitted.nodes
        return cls(nodes, fitted.edges)


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp over the last (state) axis."""
    by_state = np.moveaxis(scores, -1, 0)
    max_score = np.maximum.reduce(list(by_state))
    return max_score + np.log(sum(np.exp(score - max_score) for score in by_state))
