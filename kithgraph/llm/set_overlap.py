"""Exact Jaccard similarity of shingle sets, computed over bounded groups within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kithgraph.llm.batches import list_offsets, lists_of, sizes_to_offsets
from kithgraph.llm.chosen_path import leaders, minhash_signatures
from kithgraph.llm.words import WordBatch, hash_shingles

_COLUMN_BATCH_SIZE = 2048


def _jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each ``left`` set to each ``right`` set other than itself.

    Intersection sizes are products of incidence matrices over shingles that occur at least twice.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_repeat = np.r_[False, np.diff(shingles[order]) == 0, False]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(~is_repeat[:-1][is_shared]) - 1, _COLUMN_BATCH_SIZE
    )
    intersections = np.zeros((len(left), len(right)))
    for start, end in pairwise(sizes_to_offsets(np.bincount(batch_ids))):
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


@dataclass(frozen=True)
class ShingleSets:
    """Compares texts as sets of ``width``-word shingles, matching at similarity >= ``threshold``.

    A *tile* is a list of ``node, copies, is_left, is_right, text`` structs. Each left member is
    compared with each right member.
    """

    width: int
    threshold: float

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's combined shingle hash (``node``), shingle count and MinHash signature."""
        hashes, offsets = self._shingles(texts)
        nodes = np.add.reduceat(hashes, offsets[:-1]).view(np.int64)
        signatures = pa.array(
            signature.tobytes() for signature in minhash_signatures(hashes, offsets)
        )
        names = ["node", "size", "signature"]
        return pa.StructArray.from_arrays([nodes, np.diff(offsets), signatures], names)

    def centres(self, samples: pa.ListArray) -> pa.ListArray:
        """Return the centroid of each list of texts: the shingles found in a majority of them."""
        sets = self._sets(samples.flatten())
        centroids = []
        for start, end in pairwise(list_offsets(samples)):
            shingles, counts = np.unique_counts(np.concatenate(sets[start:end]))
            centroids.append(shingles[2 * counts > end - start])
        return lists_of(
            sizes_to_offsets([len(centroid) for centroid in centroids]),
            np.concatenate(centroids),
        )

    def are_central(self, centroids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Check whether each text is so close to its centroid that any two such texts must match.

        Jaccard distance obeys the triangle inequality, so half the maximum distance is sufficient.
        """
        values = centroids.flatten().to_numpy()
        bounds = pairwise(list_offsets(centroids))
        min_similarity = (1 + self.threshold) / 2 + 1e-9

        def is_near_centroid(shingles: np.ndarray, centroid: np.ndarray) -> bool:
            intersection = len(np.intersect1d(shingles, centroid, assume_unique=True))
            return intersection >= min_similarity * (
                len(shingles) + len(centroid) - intersection
            )

        pairs = zip(self._sets(texts), (values[start:end] for start, end in bounds))
        return np.array(
            [is_near_centroid(shingles, centroid) for shingles, centroid in pairs]
        )

    def summaries(self, tiles: pa.ListArray) -> pa.ListArray:
        """Return each member's ``node``, cluster ``leader`` and ``linked`` document count."""
        nodes, copies = (
            tiles.flatten().field(name).to_numpy() for name in ("node", "copies")
        )
        leader_ids = np.empty_like(nodes)
        match_counts = np.empty_like(copies)
        for tile, adjacency in self._links(tiles):
            leader_ids[tile], match_counts[tile] = (
                nodes[tile][leaders(adjacency > 0)],
                (adjacency > 0) @ copies[tile],
            )
        rows = pa.StructArray.from_arrays(
            [nodes, leader_ids, match_counts], ["node", "leader", "linked"]
        )
        return lists_of(list_offsets(tiles), rows)

    def pairs(self, tiles: pa.ListArray) -> pa.ListArray:
        """Return the matching pairs in each tile as ``set_a, set_b, similarity``."""
        nodes = tiles.flatten().field("node").to_numpy()
        tile_pairs = []
        for tile, adjacency in self._links(tiles):
            index_a, index_b = np.nonzero(adjacency * (nodes[tile, None] < nodes[tile]))
            columns = [
                nodes[tile][index_a],
                nodes[tile][index_b],
                adjacency[index_a, index_b],
            ]
            tile_pairs.append(
                pa.StructArray.from_arrays(columns, ["set_a", "set_b", "similarity"])
            )
        return lists_of(
            sizes_to_offsets([len(pairs) for pairs in tile_pairs]),
            pa.concat_arrays(tile_pairs),
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        return hash_shingles(words.hashes(), words.offsets, self.width)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = self._shingles(texts)
        shingles = hashes.view(np.int64)
        return [
            np.unique_counts(shingles[start:end]).values
            for start, end in pairwise(offsets)
        ]

    def _links(self, tiles: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tile's member slice and adjacency matrix: similarity for matches, else 0."""
        members = tiles.flatten()
        sets = self._sets(members.field("text"))
        side_masks = [
            np.asarray(members.field(name)) for name in ("is_left", "is_right")
        ]
        for tile in (slice(*bounds) for bounds in pairwise(list_offsets(tiles))):
            left, right = (np.flatnonzero(mask[tile]) for mask in side_masks)
            similarities = _jaccard_similarities(sets[tile], left, right)
            adjacency = np.zeros((tile.stop - tile.start,) * 2)
            adjacency[np.ix_(left, right)] = np.where(
                similarities >= self.threshold, similarities, 0
            )
            np.fill_diagonal(adjacency, 0)
            yield tile, np.maximum(adjacency, adjacency.T)
