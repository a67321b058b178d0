"""Balanced graph partitioning that assigns friends to the same shard where possible.

Users are sorted by community and split into equal ranges. Balanced label propagation (Ugander and
Backstrom, 2013) then moves them toward their friends: each pair of shards swaps equal numbers of
their highest-gain candidates, and each shard also accepts extra moves within its spare capacity.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.hashing import shuffled, uniform
from kithgraph.learning.communities import community_labels_from_blocks
from kithgraph.operators.blocks import LinkBlocks
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.ordering import with_position
from kithgraph.operators.polls import aggregate_neighbor_max
from kithgraph.sources.scratch import IterationState, materialize

# Sample the candidates to avoid oscillation: if all moved at once, friends would keep swapping.
_MOVE_CANDIDATE_FRACTION = 0.7
_MOVE_KEYS = ["shard", "target"]


def _init_shards(
    graph: Graph, blocks: LinkBlocks, shard_count: int
) -> tuple[DataFrame, int]:
    """Return an even initial assignment as ``user_id, friend_count, shard``, and the user count.

    Users without friends are distributed pseudo-randomly.
    """
    users = graph.users.join(
        community_labels_from_blocks(graph, blocks), "user_id", "left"
    )
    users = users.join(graph.degrees, "user_id", "left").fillna({"friend_count": 0})
    ordered = with_position(
        users, [shuffled(F.coalesce("community", "user_id")), "user_id"]
    )
    user_count = ordered.count()
    shard = F.expr(f"INT((position - 1) * {shard_count} DIV {max(user_count, 1)})")
    return ordered.select("user_id", "friend_count", shard.alias("shard")), user_count


def _propose_moves(blocks: LinkBlocks, shards: DataFrame) -> DataFrame:
    """Add ``local_count``, the ``target`` shard with most friends, and their count as ``most``."""
    neighbor_stats = aggregate_neighbor_max(
        blocks,
        shards.filter("friend_count > 0"),
        ["shard"],
        local_count=lambda x: F.when(x["shard"] == F.col("shard"), x["count"]),
        favourite=lambda x: F.struct(
            x["count"].alias("most"), x["shard"].alias("target")
        ),
    )
    return union_by_name(neighbor_stats, shards.filter("friend_count = 0")).selectExpr(
        "user_id",
        "INT(shard) AS shard",
        "friend_count",
        "zeroifnull(local_count) AS local_count",
        "INT(favourite.target) AS target",
        "favourite.most",
    )


def _apply_moves(proposals: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Apply the proposed moves that fit within capacity. Quotas have one row per shard pair."""
    gain = F.col("most") - F.col("local_count")
    candidates = proposals.filter(
        (gain > 0) & (uniform("user_id", seed=seed) < _MOVE_CANDIDATE_FRACTION)
    )
    ranked = with_position(candidates, [*_MOVE_KEYS, gain.desc(), "user_id"])
    move_counts = ranked.groupBy(*_MOVE_KEYS).agg(
        F.min("position").alias("first"), F.count("*").alias("asked")
    )
    reverse_counts = move_counts.selectExpr(
        "target AS shard", "shard AS target", "asked AS returning"
    )
    spare_capacity = (
        proposals.groupBy("shard").agg(capacity - F.count("*")).toDF("target", "room")
    )
    swaps = F.least("asked", F.zeroifnull("returning"))
    unmatched = F.col("asked") - swaps
    prior_demand = (
        F.sum(unmatched).over(Window.partitionBy("target").orderBy("shard")) - unmatched
    )
    extra_moves = F.greatest(F.least(unmatched, F.col("room") - prior_demand), F.lit(0))
    quotas = move_counts.join(reverse_counts, _MOVE_KEYS, "left").join(
        spare_capacity, "target"
    )
    quotas = quotas.select(
        *_MOVE_KEYS, (F.col("first") + swaps + extra_moves).alias("end")
    )
    accepted = ranked.join(F.broadcast(quotas), _MOVE_KEYS).filter("position < end")
    updated = proposals.drop("target").join(
        accepted.select("user_id", "target"), "user_id", "left"
    )
    return updated.select(
        "user_id", "friend_count", F.coalesce("target", "shard").alias("shard")
    )


def assign_shards(
    graph: Graph, shard_count: int = 16, slack_percent: int = 5, min_gain: float = 0.005
) -> DataFrame:
    """Return each user's ``shard``, ``friend_count`` and ``local_count`` of same-shard friends.

    No shard exceeds the average size by more than ``slack_percent``, rounded up. Iteration stops
    once the fraction of friendships within a shard improves by less than ``min_gain``.
    """
    if shard_count < 1 or min_gain <= 0:
        raise ValueError("shard_count and min_gain must be positive")
    with LinkBlocks.of_friendships(graph) as blocks:
        shards, user_count = _init_shards(graph, blocks, shard_count)
        capacity = -(-user_count * (100 + slack_percent) // (100 * shard_count))
        state, prev_locality = IterationState(), -math.inf
        for iteration in count():
            proposals, metrics = state.advance(
                _propose_moves(blocks, shards),
                local=F.sum("local_count"),
                ties=F.sum("friend_count"),
            )
            locality = metrics["local"] / metrics["ties"] if metrics["ties"] else 1
            if locality - prev_locality < min_gain or locality == 1:
                return proposals.select(
                    "user_id", "shard", "friend_count", "local_count"
                )
            shards, prev_locality = (
                materialize(_apply_moves(proposals, capacity, iteration)),
                locality,
            )
