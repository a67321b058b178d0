"""Dense subgraph algorithms: k-core decomposition of users and k-truss of friendships.

Both run until convergence, which can take many iterations, so each iteration shuffles little data:
one small packed value per link for cores, and only the triangles that may break for trusses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.blocks import (
    Block,
    SparseColumnMatrix,
    LinkBlocks,
    pack,
    unpack_arrays,
)
from kithgraph.operators.edges import PAIR_COLUMNS
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.propagation import MAX_STEPS_PER_PLAN
from kithgraph.operators.sieve import BloomFilter
from kithgraph.operators.skew import HotKeys, broadcast_if_small
from kithgraph.operators.triangles import (
    VERTEX_COLUMNS,
    EDGE_COLUMN_PAIRS,
    find_triangles,
    count_triangles_per_friendship,
)
from kithgraph.session import fits_broadcast
from kithgraph.sources.scratch import IterationState, materialize

# Compact the triangle table, removing broken triangles, once this fraction of edges is dropped.
_COMPACTION_FRACTION = 0.05


def _max_core_bound(degrees: DataFrame) -> int:
    """Return the h-index of the degrees, which is at most ``sqrt(2 * friendship_count)``."""
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("friend_count")))
    candidates = (
        degrees.groupBy("friend_count")
        .count()
        .select(F.least("friend_count", cumulative_count))
    )
    return candidates.toDF("k").agg(F.max("k")).first()[0] or 0


class _LevelCounts(Block):
    """A block that aggregates neighbor levels into histograms of ``receivers, levels, counts``."""

    def send(self, outgoing: SparseColumnMatrix) -> Iterator[tuple[int, bytes]]:
        user_levels = outgoing.dense(len(self.users))[0].astype(np.int64)
        level_count = user_levels.max() + 1
        keys = self.out_slots * level_count + user_levels[self.senders]
        keys, counts = np.unique(keys, return_counts=True)
        slots, levels = np.divmod(keys, level_count)
        slot_deltas = np.diff(slots, prepend=-1)
        offsets = np.searchsorted(slots, self.out_starts)
        columns = np.array([levels, counts, slot_deltas])
        for peer in np.flatnonzero(np.diff(offsets)).tolist():
            yield peer, pack(columns[:, offsets[peer] : offsets[peer + 1]])

    def receive(
        self,
        messages: dict[int, bytes],
        update_fn: Callable,
        *states: SparseColumnMatrix,
    ) -> SparseColumnMatrix:
        parts = [
            next(unpack_arrays(payload)).reshape(3, -1) for payload in messages.values()
        ]
        levels, counts, slot_deltas = np.hstack(parts).astype(np.int64)
        offsets = np.append(np.flatnonzero(slot_deltas), len(levels))
        sizes = np.diff(offsets)[self.in_slots]
        shifts = np.repeat(offsets[self.in_slots + 1] - sizes.cumsum(), sizes)
        indices = np.arange(len(shifts)) + shifts
        tallies = np.array(
            [np.repeat(self.receivers, sizes), levels[indices], counts[indices]]
        )
        return SparseColumnMatrix.of(
            update_fn(states[0].dense(len(self.users)), tallies)
        )


def _update_core_bounds(state: np.ndarray, tallies: np.ndarray) -> np.ndarray:
    """Return three lanes: the degree, the h-index of neighbor bounds, and the bound's decrease."""
    (receivers, levels, counts), bounds = tallies, state[1].astype(np.int64)
    # Each user has one histogram bin per level, from their current bound down to 1.
    offsets = bounds.cumsum() - bounds
    bin_users = np.repeat(np.arange(len(bounds)), bounds)
    bin_indices = offsets[receivers] + np.maximum(bounds[receivers] - levels, 0)
    prefix_sums = np.append(
        0, np.bincount(bin_indices, counts, len(bin_users)).cumsum()
    )
    bin_levels = (offsets + bounds)[bin_users] - np.arange(len(bin_users))
    h_index = np.bincount(
        bin_users, prefix_sums[1:] - prefix_sums[offsets][bin_users] >= bin_levels
    )
    return np.array([state[0], h_index, bounds - h_index])


def core_numbers(graph: Graph) -> DataFrame:
    """Return each user's core number: the largest k for which they belong to the k-core.

    Each user's ``bound`` is repeatedly lowered to the h-index of their friends' bounds (Montresor,
    De Pellegrini and Miorandi, 2013). A hub's friends are pre-aggregated by level in their blocks.
    """
    initial_bound = F.least("friend_count", F.lit(_max_core_bound(graph.degrees)))
    with LinkBlocks.of_friendships(graph) as blocks:
        state, checkpoints = (
            blocks.state_of(graph.degrees.withColumn("bound", initial_bound)),
            IterationState(),
        )
        while True:
            state = blocks.advance(
                state,
                lambda lanes: lanes[1:2],
                _update_core_bounds,
                MAX_STEPS_PER_PLAN,
                measure=lambda lanes: lanes[2].sum(),
                delivery=_LevelCounts,
            )
            state, metrics = checkpoints.advance(state, fallen=F.sum("measure"))
            if not metrics["fallen"]:
                break
        cores = blocks.rows_of(state, ["friend_count", "core_number"])
        return materialize(
            cores.select(*(F.col(name).cast("bigint") for name in cores.columns))
        )


def _split_affected_triangles(
    triangles: DataFrame, dropped_filter: BloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split triangles into those that may contain a dropped edge and those that cannot."""
    candidates = []
    for edge_columns in EDGE_COLUMN_PAIRS:
        candidates.append(dropped_filter.passed(triangles, edge_columns))
        triangles = dropped_filter.failed(triangles, edge_columns)
    return union_by_name(*candidates), triangles


def _flag_broken_triangles(
    hubs: HotKeys, triangles: DataFrame, dropped: DataFrame, dropped_count: int
) -> DataFrame:
    """Add ``broke_earlier``: true if already broken, false if newly broken, and null if intact."""
    flagged = triangles.select(
        *VERTEX_COLUMNS, F.lit(None).cast("boolean").alias("broke_earlier")
    )
    intact = []
    if not fits_broadcast(dropped, dropped_count):
        flagged, *intact = _split_affected_triangles(
            flagged, BloomFilter(dropped.select(*PAIR_COLUMNS), dropped_count)
        )
    for edge_columns in EDGE_COLUMN_PAIRS:
        edge_flags = dropped.select(*PAIR_COLUMNS, F.col("support").isNull()).toDF(
            *edge_columns, "went_earlier"
        )
        flagged = hubs.join(flagged, edge_flags, edge_columns, "left", dropped_count)
        combined_flag = F.greatest("broke_earlier", "went_earlier").alias(
            "broke_earlier"
        )
        flagged = flagged.select(*VERTEX_COLUMNS, combined_flag)
    return union_by_name(flagged, *intact)


def k_truss(graph: Graph, min_support: int = 3) -> DataFrame:
    """Return the maximal subgraph in which every edge is in at least ``min_support`` triangles.

    Triangles are enumerated once. Each iteration drops the edges below the threshold and subtracts
    the broken triangles from the ``support`` of the rest. While few edges have been dropped, they
    stay in the state as tombstones with null support, and the triangles are scanned, not rewritten.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    support = F.col("support")
    broke_earlier = F.col("broke_earlier")
    has_min_support = (support >= min_support).eqNullSafe(True)
    metric_exprs = {
        "dropped": F.count_if(~has_min_support),
        "breaking": F.sum(F.when(~has_min_support, support)),
    }
    updated_support = F.when(has_min_support, support - F.zeroifnull("lost")).alias(
        "support"
    )

    triangle_checkpoints = IterationState()
    support_checkpoints = IterationState()
    triangles, _ = triangle_checkpoints.advance(find_triangles(graph))
    supports = count_triangles_per_friendship(triangles)
    while True:
        supports, metrics = support_checkpoints.advance(supports, **metric_exprs)
        if not metrics["breaking"]:
            return supports.filter(has_min_support)
        dropped = supports.filter(~has_min_support)
        dropped_count = metrics["dropped"]
        flagged = _flag_broken_triangles(graph.hubs, triangles, dropped, dropped_count)
        below_compaction_threshold = (
            dropped_count <= _COMPACTION_FRACTION * metrics["rows"]
        )
        if not (below_compaction_threshold and fits_broadcast(dropped, dropped_count)):
            flagged, _ = triangle_checkpoints.advance(flagged)
            triangles = flagged.filter(broke_earlier.isNull())
            supports = supports.filter(has_min_support)
        decrements = count_triangles_per_friendship(
            flagged.filter(~broke_earlier), "lost"
        )
        decrements = broadcast_if_small(
            decrements, len(EDGE_COLUMN_PAIRS) * metrics["breaking"]
        )
        supports = supports.join(decrements, PAIR_COLUMNS, "left").select(
            *PAIR_COLUMNS, updated_support
        )
