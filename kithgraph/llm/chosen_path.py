"""Candidate generation for set similarity joins, using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is first embedded as a MinHash signature. Each bucket samples a few signature tokens and is split
by their values. The branching factor is chosen so that a pair at the threshold is expected to share
a child bucket, while dissimilar sets separate quickly. Small buckets are compared by brute force.
Runs are repeated until the target recall is reached.

Each recursion level takes one count and one join over narrow rows, for all runs at once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    strings_to_bytes,
    make_arrow_udf,
    list_offsets,
    lists_of,
    slice_by_budget,
)
from kithgraph.llm.joins import lookup
from kithgraph.llm.words import mix64
from kithgraph.operators.frames import union_by_name
from kithgraph.sources.scratch import materialize, materialize_with_metrics

_LOG = logging.getLogger(__name__)

NUM_PERMUTATIONS = 128

_HASH_MULTIPLIERS = mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | 1
_SIGNATURE_BATCH_SIZE = 1 << 16
# Splitting will not shrink a bucket whose mean similarity reaches this fraction of the threshold.
_DENSE_BUCKET_RATIO = 0.9
_DENSITY_SAMPLE_SIZE = 48
# Prune pairs whose estimated similarity is this many standard deviations below the threshold.
_NUM_STDDEVS = 4
_EXPECTED_LEVELS = 4


def minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``NUM_PERMUTATIONS`` 16-bit MinHash tokens per set. Sets must be non-empty."""
    elements = hashes.astype(np.uint32) | 1
    min_hashes = np.empty((NUM_PERMUTATIONS, len(offsets) - 1), np.uint32)
    for batch in slice_by_budget(np.diff(offsets), _SIGNATURE_BATCH_SIZE):
        block = elements[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch]
        starts = starts - starts[0]
        for i, multiplier in enumerate(_HASH_MULTIPLIERS):
            min_hashes[i, batch] = np.minimum.reduceat(block * multiplier, starts)
    return np.ascontiguousarray((min_hashes.T >> 1).astype(np.uint16))


def leaders(adjacency: np.ndarray) -> np.ndarray:
    """Label the connected components of a symmetric adjacency matrix by their lowest node index."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels >= labels).all():
            return labels
        np.minimum.at(labels, labels.copy(), min_labels)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _count_signature_matches(buckets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield a matrix of pairwise matching-token counts for each list of signatures."""
    tokens = (
        strings_to_bytes(buckets.flatten())[0]
        .view(np.uint16)
        .reshape(-1, NUM_PERMUTATIONS)
    )
    for start, end in pairwise(list_offsets(buckets)):
        is_match = tokens[start:end, None] == tokens[start:end]
        yield np.einsum("abt->ab", is_match.view(np.uint8))


def _mean_similarity(samples: pa.ListArray) -> np.ndarray:
    def pairwise_mean(matches: np.ndarray) -> float:
        return (matches.sum() / NUM_PERMUTATIONS - len(matches)) / max(
            matches.size - len(matches), 1
        )

    return np.array(
        [pairwise_mean(matches) for matches in _count_signature_matches(samples)]
    )


@dataclass(frozen=True)
class ChosenPath:
    """A search that finds a pair with Jaccard similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets up to ``bucket_limit`` are brute-forced.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall <= 0.999
            and self.bucket_limit > 1
        ):
            raise ValueError(
                "need a threshold in (0, 1], a recall in (0, 0.999], a limit over 1"
            )

    @property
    def tokens_per_split(self) -> int:
        """The most tokens (1 to 4) that a pair at the threshold matches with probability >= 0.5."""
        return max(
            count for count in range(1, 5) if count == 1 or self.threshold**count >= 0.5
        )

    @property
    def branches(self) -> int:
        """The branching factor: the number of independent splits of each bucket."""
        return math.ceil(self.threshold**-self.tokens_per_split)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a pair to remain a candidate."""
        stddev = math.sqrt(NUM_PERMUTATIONS * self.threshold * (1 - self.threshold))
        return math.floor(NUM_PERMUTATIONS * self.threshold - _NUM_STDDEVS * stddev)

    def recall_after(self, run_depths: list[int]) -> float:
        """Return a lower bound on recall at the threshold after runs of the given depths."""
        matches = np.arange(NUM_PERMUTATIONS + 1)
        similarity = self.threshold
        binomial_coeffs = np.array(
            [float(math.comb(NUM_PERMUTATIONS, count)) for count in matches]
        )
        pmf = (
            binomial_coeffs
            * similarity**matches
            * (1 - similarity) ** (NUM_PERMUTATIONS - matches)
        )
        collision_prob = (matches / NUM_PERMUTATIONS) ** self.tokens_per_split
        miss_prob = np.ones(len(matches))
        for depth in run_depths:
            survival_prob = 1.0
            for _ in range(depth):
                survival_prob = (
                    1 - (1 - collision_prob * survival_prob) ** self.branches
                )
            miss_prob *= 1 - survival_prob
        return float((pmf * (1 - miss_prob))[matches >= self.least_agreement].sum())

    def candidates(self, sets: DataFrame) -> DataFrame:
        """Group rows of ``node, signature`` into candidates for exact comparison.

        Returns each grouped ``node`` with its ``leaders``, the representative nodes of its groups
        (at most one per path). Two nodes are a candidate pair if they share a leader.
        """
        all_groups = []
        run_depths = []
        depth = _EXPECTED_LEVELS
        while self.recall_after(run_depths) < self.recall:
            num_runs = self._runs_needed(run_depths, depth)
            groups, depth = self._recurse(
                sets, range(len(run_depths), len(run_depths) + num_runs)
            )
            all_groups += groups
            run_depths += [depth] * num_runs
            _LOG.info(
                "%d runs reach a recall of %.4f",
                len(run_depths),
                self.recall_after(run_depths),
            )
        return (
            union_by_name(*all_groups)
            .groupBy("node")
            .agg(F.collect_set("leader").alias("leaders"))
        )

    def _runs_needed(self, run_depths: list[int], depth: int) -> int:
        for num_runs in range(1, 500):
            if self.recall_after(run_depths + [depth] * num_runs) >= self.recall:
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at {self.threshold}"
        )

    def _recurse(self, sets: DataFrame, runs: range) -> tuple[list[DataFrame], int]:
        """Expand all paths of the given runs and return the candidate groups and maximum depth."""
        roots = F.array(*(F.xxhash64(F.lit(self.seed), F.lit(run)) for run in runs))
        sets = sets.select("node", "signature")
        bucketed, max_size = self._split(sets.withColumn("path", F.explode(roots)))
        # Most sets are singletons after the first split, so join signatures back only for the rest.
        bucketed = materialize(bucketed.drop("signature").join(sets, "node"))
        levels, dense_groups = [bucketed], []
        while max_size > self.bucket_limit:
            large_buckets = levels[-1].filter(F.col("size") > self.bucket_limit)
            with_leader = lookup(
                large_buckets, self._dense_buckets(large_buckets), "path", "left"
            )
            dense_groups.append(
                with_leader.filter("leader IS NOT NULL").select("node", "leader")
            )
            bucketed, max_size = self._split(with_leader.filter("leader IS NULL"))
            levels.append(materialize(bucketed))
        small_buckets = union_by_name(*levels).filter(
            F.col("size") <= self.bucket_limit
        )
        return [self._brute_force(small_buckets), *dense_groups], len(levels)

    def _split(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Assign rows of ``node, signature, path`` to child buckets, dropping singleton buckets.

        Returns the rows with their bucket ``size``, and the maximum size. Token sampling is seeded
        by the bucket's path, so all its members pick the same positions without a shuffle.
        """
        branched = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), F.lit(self.branches)))
        )
        positions = (
            F.pmod(
                F.xxhash64("path", "branch", F.lit(i)), F.lit(NUM_PERMUTATIONS)
            ).cast("int")
            for i in range(self.tokens_per_split)
        )
        tokens = (
            F.substring("signature", 2 * position + 1, 2) for position in positions
        )
        path = F.xxhash64("path", "branch", *tokens).alias("path")
        children = branched.select("node", "signature", path)
        sizes, metrics = materialize_with_metrics(
            children.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1"),
            largest=F.max("size"),
        )
        return lookup(children, sizes, "path"), metrics["largest"] or 0

    def _dense_buckets(self, large_buckets: DataFrame) -> DataFrame:
        """Return ``path, leader`` for buckets that a sample shows to be mostly near-duplicates.

        These buckets go to exact comparison unsplit, so sampling affects cost but loses no pairs.
        """
        similarity_udf = make_arrow_udf(
            large_buckets.sparkSession, _mean_similarity, "double"
        )
        is_sampled = (
            F.pmod(F.xxhash64("node", "path"), F.col("size")) < _DENSITY_SAMPLE_SIZE
        )
        samples = large_buckets.groupBy("path").agg(
            F.min("node").alias("leader"),
            F.collect_list(F.when(is_sampled, F.col("signature"))).alias("sample"),
        )
        dense = samples.filter(
            similarity_udf("sample") >= self.threshold * _DENSE_BUCKET_RATIO
        )
        return materialize(dense.select("path", "leader"))

    def _brute_force(self, small_buckets: DataFrame) -> DataFrame:
        """Compare all signature pairs in each bucket and return ``node, leader`` for matches."""
        min_matches = self.least_agreement

        def assign_leaders(buckets: pa.ListArray, nodes: pa.ListArray) -> pa.ListArray:
            offsets = list_offsets(buckets)
            components = (
                leaders(matches >= min_matches)
                for matches in _count_signature_matches(buckets)
            )
            leader_indices = np.concatenate(
                [start + labels for start, labels in zip(offsets, components)]
            )
            is_singleton = np.bincount(leader_indices)[leader_indices] == 1
            return lists_of(
                offsets,
                nodes.flatten().take(pa.array(leader_indices, mask=is_singleton)),
            )

        leaders_udf = make_arrow_udf(
            small_buckets.sparkSession, assign_leaders, "array<bigint>"
        )
        members = F.sort_array(F.collect_list(F.struct("node", "signature"))).alias(
            "members"
        )
        with_leaders = (
            small_buckets.groupBy("path")
            .agg(members)
            .select(
                "members.node",
                leaders_udf("members.signature", "members.node").alias("leader"),
            )
        )
        return with_leaders.select(F.inline(F.arrays_zip("node", "leader"))).dropna()
