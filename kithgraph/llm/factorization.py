"""A factorisation machine (Rendle, "Factorization Machines", 2010) over sparse features.

Each feature has a linear weight and a latent vector, and each pair of features in a row interacts
through the dot product of their vectors. The sum over all pairs equals half the difference between
the squared sum and the sum of squares of the vectors, so the cost per row is linear in its features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from kithgraph.llm.batches import sizes_to_offsets, positions_within_segments
from kithgraph.llm.training import Adam, iter_minibatches, sigmoid, sum_by_row

_TRAIN_BATCH_SIZE = 32
_MIN_TRAIN_STEPS = 300


@dataclass(frozen=True)
class SparseFeatures:
    """CSR matrix. Row ``i`` is ``offsets[i]:offsets[i+1]`` and must be non-empty with unique ids."""

    ids: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, parts: Iterable[SparseFeatures]) -> SparseFeatures:
        """Concatenate the rows of all ``parts`` in order."""
        columns = zip(
            *((part.ids, part.values, np.diff(part.offsets)) for part in parts)
        )
        ids, values, sizes = map(np.concatenate, columns)
        return cls(ids, values, sizes_to_offsets(sizes))

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        """Select rows by index."""
        sizes = np.diff(self.offsets)[row_indices]
        positions = np.repeat(
            self.offsets[row_indices], sizes
        ) + positions_within_segments(sizes)
        return SparseFeatures(
            self.ids[positions], self.values[positions], sizes_to_offsets(sizes)
        )


@dataclass
class FactorizationMachine:
    """A global ``bias`` and a ``table`` of each feature's weight followed by its latent vector."""

    bias: np.ndarray
    table: np.ndarray

    @classmethod
    def untrained(
        cls, feature_count: int, rank: int, labels: np.ndarray
    ) -> FactorizationMachine:
        """Create a model that predicts the smoothed positive rate, or 0.9 if there are no labels."""
        odds = (labels.sum() + 0.9) / ((1 - labels).sum() + 0.1)
        return cls(
            np.array([math.log(odds)]), np.zeros((feature_count, 1 + rank), np.float32)
        )

    def train(
        self, features: SparseFeatures, labels: np.ndarray, epochs: int, seed: int
    ) -> None:
        """Minimize logistic loss with minibatch Adam. Unseen features have no effect on scores."""
        rng = np.random.default_rng(seed)
        seen_ids = np.flatnonzero(np.bincount(features.ids))
        self.table[seen_ids, 1:] = rng.normal(0, 0.02, self.table[seen_ids, 1:].shape)
        bias_optimizer = Adam(self.bias, 0.02)
        table_optimizer = Adam(self.table, 0.02, floor=1e-3)
        steps = max(_MIN_TRAIN_STEPS, epochs * len(labels) // _TRAIN_BATCH_SIZE)
        for batch in iter_minibatches(len(labels), _TRAIN_BATCH_SIZE, steps, rng):
            bias_grad, ids, feature_grads = self.gradients(
                features.take(batch), labels[batch]
            )
            bias_optimizer.step(bias_grad)
            table_optimizer.step(feature_grads + 1e-3 * self.table[ids], ids)

    def score(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self._forward(features)[0])

    def gradients(self, features: SparseFeatures, labels: np.ndarray) -> tuple:
        """Return the mean loss's bias gradient, the active feature ids and their gradients."""
        logits, terms, sums = self._forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        sizes = np.diff(features.offsets)
        grads = np.repeat(sums, sizes, axis=0) - terms
        grads[:, 0] = 1
        grads *= (np.repeat(errors, sizes) * features.values)[:, None]
        return errors.sum(), *sum_by_row(features.ids, grads)

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_starts = features.offsets[:-1]
        terms = self.table.take(features.ids, axis=0) * features.values[:, None]
        sums = np.add.reduceat(terms, row_starts)
        squares = np.add.reduceat(
            np.einsum("fk,fk->f", terms[:, 1:], terms[:, 1:]), row_starts
        )
        interactions = ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
        return self.bias + sums[:, 0] + interactions, terms, sums
