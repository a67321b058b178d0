"""Community detection by modularity optimization.

Users move to the neighboring community with the highest modularity gain, as in the first phase
of the Louvain method. Plain label propagation would spread a hub's label across the whole graph;
modularity prevents this by penalizing community size.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform
from kithgraph.operators.blocks import LinkBlocks, block_id_of
from kithgraph.operators.components import components, components_in_blocks
from kithgraph.operators.edges import PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.operators.parcels import unpack_columns, pack_rows
from kithgraph.operators.polls import explode_neighbor_values, aggregate_neighbor_max
from kithgraph.operators.skew import HotKeys
from kithgraph.session import hot_key_rows
from kithgraph.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

MIN_GAIN = 0.002

# Fraction of users allowed to move per iteration. If all moved at once, neighbors would oscillate.
_MOVE_FRACTION = 0.7
# Scale of the random noise added to gains to break ties; far smaller than any meaningful gain.
_TIE_BREAK_NOISE = 1e-7


def _init_communities(
    graph: Graph, blocks: LinkBlocks, directed_edge_count: int
) -> DataFrame:
    """Label each user with the highest-degree non-hub among that user and their neighbors.

    A hub is a user whose degree is so high that two hubs are expected to be connected by chance.
    """
    hub_threshold = math.isqrt(directed_edge_count)

    def score_seed(user: Column) -> Column:
        degree = F.when(
            user["friend_count"] <= hub_threshold, user["friend_count"]
        ).otherwise(0)
        return F.struct(
            (degree + uniform(user["id"])).alias("appeal"), user["id"].alias("id")
        )

    message_cols = ["id", "friend_count"]
    candidates = aggregate_neighbor_max(
        blocks,
        graph.degrees.withColumn("id", F.col("user_id")),
        message_cols,
        best=score_seed,
    )
    community = F.greatest("best", score_seed(F.struct(*message_cols)))["id"].alias(
        "community"
    )
    return materialize(candidates.select("user_id", "friend_count", community))


def _with_community_volumes(
    blocks: LinkBlocks, members: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``own_volume``, the sum of ``friend_count`` over each member's community.

    Each community is aggregated within a single block. Skewed communities in ``hot_keys`` are
    instead aggregated separately and broadcast-joined back.
    """
    columns = ["community", "user_id", "friend_count"]
    is_hot = hot_keys.contains("community")

    def sum_volumes(messages: pa.Table) -> pa.Table:
        community_ids, user_ids, friend_counts = unpack_columns(
            messages["body"], len(columns)
        )
        _, codes = np.unique(community_ids, return_inverse=True)
        volumes = np.bincount(codes, friend_counts).astype(np.int64)
        return pa.table(
            [community_ids, user_ids, friend_counts, volumes[codes]],
            [*columns, "own_volume"],
        )

    messages = pack_rows(
        members.filter(~is_hot), block_id_of("community", blocks.count), columns
    )
    schema = ", ".join(f"{name} BIGINT" for name in [*columns, "own_volume"])
    regular_members = (
        blocks.dealt(messages).groupBy("block").applyInArrow(sum_volumes, schema)
    )
    if not hot_keys:
        return regular_members
    hot_members = members.filter(is_hot).select(*columns)
    volumes = hot_members.groupBy("community").agg(
        F.sum("friend_count").alias("own_volume")
    )
    return regular_members.unionByName(
        hot_members.join(F.broadcast(volumes), "community")
    )


def _with_best_moves(
    blocks: LinkBlocks, members: DataFrame, hot_keys: HotKeys, directed_edge_count: int
) -> DataFrame:
    """Add ``best``, the neighboring community with the highest modularity gain for each member.

    Also adds ``own_volume``, the volume of the member's current community, and ``own_friends``,
    the number of friends the member has in it.
    """
    members = _with_community_volumes(blocks, members, hot_keys)

    def is_current_community(candidate: Column) -> Column:
        return (candidate["community"] == F.col("community")).cast("int")

    def score_move(candidate: Column) -> Column:
        volume_excluding_self = candidate["own_volume"] - is_current_community(
            candidate
        ) * F.col("friend_count")
        expected_edges = (
            F.col("friend_count") / directed_edge_count * volume_excluding_self
        )
        gain = (
            candidate["count"]
            - expected_edges
            + uniform(candidate["community"]) * _TIE_BREAK_NOISE
        )
        return F.struct(gain.alias("gain"), candidate["community"].alias("offer"))

    def count_internal_edges(candidate: Column) -> Column:
        return is_current_community(candidate) * candidate["count"]

    scored = aggregate_neighbor_max(
        blocks,
        members,
        ["community", "own_volume"],
        best=score_move,
        own_friends=count_internal_edges,
    )
    return scored.withColumn("best", F.col("best.offer"))


def _validate_min_gain(min_gain: float) -> None:
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")


def community_labels(graph: Graph, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return ``user_id, community`` for each user with at least one friend.

    Iterates until modularity improves by less than ``min_gain``. An iteration that lowers
    modularity is rolled back.
    """
    _validate_min_gain(min_gain)
    with LinkBlocks.of_friendships(graph) as blocks:
        return community_labels_from_blocks(graph, blocks, min_gain)


def community_labels_from_blocks(
    graph: Graph, blocks: LinkBlocks, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Compute ``community_labels`` using prebuilt friendship blocks."""
    return _optimize_modularity(graph, blocks, min_gain).select("user_id", "community")


def _optimize_modularity(
    graph: Graph, blocks: LinkBlocks, min_gain: float
) -> DataFrame:
    """Return ``user_id, friend_count, community`` once an iteration gains below ``min_gain``."""
    user_count, directed_edge_count = graph.degrees.agg(
        F.count("*"), F.sum("friend_count")
    ).first()
    if not user_count:
        return graph.degrees.withColumn("community", F.col("user_id"))
    members = _init_communities(graph, blocks, directed_edge_count)
    prev_modularity = -math.inf
    # Alternate between two checkpoints so the previous iteration stays readable for a rollback.
    checkpoints = (IterationState(), IterationState())
    prev_members = members
    for iteration in count(1):
        hot_keys = HotKeys.find(members, "community", row_count=user_count)
        scored = _with_best_moves(
            blocks, members, hot_keys, directed_edge_count
        ).observe(
            observation := Observation(),
            F.sum("own_friends").alias("inside"),
            F.sum(
                F.col("friend_count").cast("decimal(18)") * F.col("own_volume")
            ).alias("squares"),
        )
        may_move = uniform("user_id", seed=iteration) < _MOVE_FRACTION
        move = F.when(
            may_move & (F.col("best") != F.col("community")), F.col("best")
        ).alias("move")
        moves = scored.select("user_id", "friend_count", "community", move)
        (moves, _), metrics = checkpoints[iteration % 2].advance(moves), observation.get
        modularity = (
            metrics["inside"] / directed_edge_count
            - int(metrics["squares"]) / directed_edge_count**2
        )
        if modularity - prev_modularity < min_gain:
            return (moves if modularity >= prev_modularity else prev_members).drop(
                "move"
            )
        members = moves.withColumn("community", F.coalesce("move", "community")).drop(
            "move"
        )
        prev_members, prev_modularity = moves, modularity


def _split_into_components(blocks: LinkBlocks, members: DataFrame) -> DataFrame:
    """Split each community into the connected components of its internal edges.

    A community is processed within a single ``block``, or distributed across all tasks if it has
    too many edges.
    """
    fits_block = F.col("own_volume") <= hot_key_rows(members.sparkSession)
    block = (
        F.when(fits_block, block_id_of("community", blocks.count))
        .otherwise(-1)
        .alias("block")
    )
    is_large = F.col("block") < 0
    with_volumes = _with_community_volumes(
        blocks, members, HotKeys.find(members, "community")
    )
    members, metrics = materialize_with_metrics(
        with_volumes.select("user_id", "community", block), large=F.count_if(is_large)
    )
    neighbors = explode_neighbor_values(
        blocks, members.withColumn("id", F.col("user_id")), ["id", "community"]
    )
    internal_edges = neighbors.filter(
        "choice.community = community AND user_id < choice.id"
    )
    internal_edges = materialize(
        internal_edges.select("user_id", "choice.id", "block").toDF(
            *PAIR_COLUMNS, "block"
        )
    )

    small_edges = internal_edges.union(
        members.select("user_id", "user_id", "block")
    ).filter(~is_large)
    small_components = components_in_blocks(small_edges, blocks.partitions, "community")
    if not metrics["large"]:
        return small_components
    large_subgraph = Graph.from_friendships(
        internal_edges.filter(is_large).select(*PAIR_COLUMNS), blocks.hubs
    )
    return small_components.unionByName(
        components(large_subgraph, "community", members.filter(is_large))
    )


def find_communities(graph: Graph, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return ``community_id`` and ``community_size`` for each user with at least one friend.

    The ``community_id`` is the smallest user id in the community. Communities left disconnected
    by the moves are split into their connected components, which can only increase modularity.
    """
    _validate_min_gain(min_gain)
    with LinkBlocks.of_friendships(graph) as blocks:
        return _split_into_components(
            blocks, _optimize_modularity(graph, blocks, min_gain)
        )
