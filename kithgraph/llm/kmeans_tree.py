"""A hierarchical k-means tree with best-bin-first traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014),
with branches ranked by inner product instead of distance.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
# A branch's priority is the query's inner product with its centroid, plus this many standard
# deviations of the query's inner product with its members.
_EXPLORATION_FACTOR = 2.0


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split the vectors into at most ``k`` non-empty clusters using Lloyd's algorithm."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        clusters = [
            vectors[labels == label] for label in np.flatnonzero(np.bincount(labels))
        ]
        centroids = np.array([members.mean(axis=0) for members in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in breadth-first order. Node 0 is the root; leaves have empty child ranges."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> KMeansTree:
        """Split a non-empty sample until each leaf has at most ``leaf_size`` distinct vectors."""
        rng = np.random.default_rng(seed)
        queue = deque([sample])
        centroids, std_devs, children = [], [], []
        while queue:
            members = queue.popleft()
            centroids.append(members.mean(axis=0))
            std_devs.append(math.sqrt(members.var(axis=0).mean()))
            num_clusters = min(branching, math.ceil(len(members) / leaf_size))
            clusters = (
                _run_kmeans(members, num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            first_child = len(centroids) + len(queue)
            children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(std_devs), children)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and (children := self.children[node]):
                nearest = children.start + _nearest_centroids(
                    vectors[rows], self.centres[children]
                )
                stack.extend((child, rows[nearest == child]) for child in children)
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves in best-bin-first order, using a priority queue of branches."""
        scaled_query = query / np.abs(query).max()
        exploration_weight = _EXPLORATION_FACTOR * np.linalg.norm(scaled_query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not (children := self.children[node]):
                yield node
                continue
            span = slice(children.start, children.stop)
            priorities = (
                self.centres[span] @ scaled_query
                + exploration_weight * self.spreads[span]
            )
            for entry in zip((-priorities).tolist(), children):
                heapq.heappush(heap, entry)
