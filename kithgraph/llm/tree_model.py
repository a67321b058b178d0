"""A tree-structured conditional random field with exact sum-product inference.

Each node takes one of a few states. Unary potentials come from the node's features, and pairwise
potentials from a table indexed by parent and child state. Messages pass from the leaves to the
root and back, one level at a time, vectorized across all trees in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kithgraph.llm.training import Adam

_MASKED_LOG_POTENTIAL = -200.0


@dataclass(frozen=True)
class TreeBatch:
    """Tree nodes, each with a fixed number of ids in ``features`` and a parent edge type.

    ``levels`` lists the nodes at each depth, top-down, starting with the children of the roots.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    edge_kinds: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``weights[state, feature]`` and ``coupling[parent, child, edge type]``."""

    weights: np.ndarray
    coupling: np.ndarray

    def marginals(self, trees: TreeBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return marginals ``[state, node]`` and, for non-roots, ``[parent state, state, node]``."""
        log_beliefs = sum(
            self.weights.take(feature_ids, axis=1) for feature_ids in trees.features
        )
        potentials = np.exp(self.coupling)
        conditionals = []
        for level in reversed(trees.levels):
            joint = potentials.take(trees.edge_kinds[level], axis=2) * _softmax(
                log_beliefs[:, level]
            )
            messages = joint.sum(axis=1)
            for state, message in enumerate(np.log(messages)):
                np.add.at(log_beliefs[state], trees.parents[level], message)
            conditionals.append(joint / messages[:, None])

        node_probs = _softmax(log_beliefs)
        pair_probs = np.zeros((len(node_probs), *node_probs.shape))
        for level, conditional in zip(trees.levels, reversed(conditionals)):
            joint = node_probs.take(trees.parents[level], axis=1)[:, None] * conditional
            pair_probs[:, :, level], node_probs[:, level] = joint, joint.sum(axis=0)
        return node_probs, pair_probs

    def train(
        self, trees: TreeBatch, states: np.ndarray, steps: int, penalty: float
    ) -> None:
        """Maximize the likelihood of the labelled states with L2 regularization ``penalty``.

        Parent-child state pairs that never occur in the labels are masked out.
        """
        node_targets = np.arange(len(self.weights))[:, None] == states
        has_parent = trees.parents != np.arange(len(states))
        pair_targets = node_targets[:, None, trees.parents] & node_targets & has_parent
        edge_one_hot = np.eye(self.coupling.shape[2])[trees.edge_kinds]
        weights_optimiser = Adam(self.weights, 0.15)
        coupling_optimiser = Adam(self.coupling, 0.15)
        # Nodes with identical features update the same weights, so sum their errors first.
        unique_features, inverse = np.unique(
            trees.features, axis=1, return_inverse=True
        )
        for _ in range(steps):
            node_probs, pair_probs = self.marginals(trees)
            errors = (
                np.bincount(inverse, residual) for residual in node_probs - node_targets
            )
            gradients = [
                np.bincount(
                    unique_features.ravel(),
                    np.tile(error, len(unique_features)),
                    self.weights.shape[1],
                )
                for error in errors
            ]
            weights_optimiser.step(np.array(gradients) + penalty * self.weights)
            coupling_optimiser.step(
                (pair_probs - pair_targets) @ edge_one_hot + penalty * self.coupling
            )
            self.coupling[~pair_targets.any(axis=2)] = _MASKED_LOG_POTENTIAL
