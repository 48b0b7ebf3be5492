"""A tree-structured conditional random field with binary labels and exact sum-product inference.

A positive node contributes a unary log-potential, linear in its features, and a pairwise one for
the edge to its parent, which depends on the edge type and the parent's label. Messages are
log-odds, and message passing is vectorized over all nodes at the same depth.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tripmart.llm.arrays import sigmoid
from tripmart.llm.training import minimise_rprop


@dataclass(frozen=True)
class Trees:
    """A forest stored as parent indices. Parents precede their children; roots have parent -1."""

    parents: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        depths = (self.parents >= 0).astype(np.int64)
        ancestors = self.parents.copy()
        while (pending := np.flatnonzero(ancestors >= 0)).size:
            depths[pending] += depths[ancestors[pending]]
            ancestors[pending] = ancestors[ancestors[pending]]
        return np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[1:-1]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        path_max = values.copy()
        for nodes in self.levels:
            path_max[nodes] = np.maximum(path_max[nodes], path_max[self.parents[nodes]])
        return path_max

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return self.above(np.arange(len(self.parents)) * (mask | (self.parents < 0)))


@dataclass(frozen=True)
class TreeModel:
    """Feature ``weights`` and per-edge-type log-potentials for a negative and a positive parent."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(
        self, trees: Trees, features: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals P(node = 1) and P(node = 1, parent = 1) for each node."""
        neg_parent_potential, pos_parent_potential = self.edges[edge_types].T
        beliefs = features @ self.weights
        upward = np.zeros(len(features))
        for nodes in reversed(trees.levels):
            upward[nodes] = np.logaddexp(
                0, beliefs[nodes] + pos_parent_potential[nodes]
            )
            upward[nodes] -= np.logaddexp(
                0, beliefs[nodes] + neg_parent_potential[nodes]
            )
            np.add.at(beliefs, trees.parents[nodes], upward[nodes])

        prob_parent_given_child = np.zeros(len(features))
        for nodes in trees.levels:
            cavity_beliefs = beliefs[trees.parents[nodes]] - upward[nodes]
            joint_scores = cavity_beliefs + pos_parent_potential[nodes]
            downward = np.logaddexp(
                neg_parent_potential[nodes], joint_scores
            ) - np.logaddexp(0, cavity_beliefs)
            beliefs[nodes] += downward
            prob_parent_given_child[nodes] = sigmoid(
                joint_scores - neg_parent_potential[nodes]
            )
        return sigmoid(beliefs), sigmoid(beliefs) * prob_parent_given_child


def fit_tree_model(
    trees: Trees,
    features: np.ndarray,
    edge_types: np.ndarray,
    n_edge_types: int,
    labels: np.ndarray,
    l2: float = 0.1,
    steps: int = 150,
) -> TreeModel:
    """Fit the model to the node labels by maximum likelihood with L2 regularization."""
    n_weights = features.shape[1]
    is_child = trees.parents >= 0
    joint_labels = labels & labels[trees.parents] & is_child

    def build_model(parameters: np.ndarray) -> TreeModel:
        return TreeModel(
            parameters[:n_weights], parameters[n_weights:].reshape(n_edge_types, 2)
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        node_probs, joint_probs = build_model(parameters).marginals(
            trees, features, edge_types
        )
        node_errors = node_probs - labels
        pos_parent_errors = joint_probs - joint_labels
        neg_parent_errors = node_errors * is_child - pos_parent_errors
        edge_gradients = [
            np.bincount(edge_types, errors, n_edge_types)
            for errors in (neg_parent_errors, pos_parent_errors)
        ]
        return (
            np.append(node_errors @ features, np.column_stack(edge_gradients))
            + l2 * parameters
        )

    return build_model(
        minimise_rprop(
            compute_gradient, np.full(n_weights + 2 * n_edge_types, -np.inf), steps
        )
    )
