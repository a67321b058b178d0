"""Global and personalized PageRank.

Both solve ``score = base + damping * inflow(score)``. Iteration stops once the residual bounds
the error within the tolerance, rather than after a fixed number of steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.blocks import LinkBlocks
from kithgraph.operators.edges import drop_self_loops
from kithgraph.operators.graph import Graph
from kithgraph.operators.lists import FriendLists
from kithgraph.operators.propagation import MAX_STEPS_PER_PLAN
from kithgraph.operators.skew import broadcast_if_small
from kithgraph.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class _PageRankStep:
    """One iteration over the state vectors ``updated, score, out_count`` and the last ``share``.

    Users send only their per-link score delta, in single precision. Each score changes by exactly
    the amount sent, so rounding error never enters the residual.
    """

    damping: float
    weight: float

    def shares(self, state: np.ndarray) -> np.ndarray:
        updated, score, out_count, share = state
        delta = (self.weight - 1) * share + self.weight * _divide_by_out_degree(
            updated - score, out_count
        )
        return delta.astype(np.float32)

    def update(self, state: np.ndarray, inflow: np.ndarray) -> np.ndarray:
        (updated, score, out_count, _), share = state, self.shares(state)
        next_scores = [updated + self.damping * inflow, score + share * out_count]
        return np.vstack([*next_scores, out_count, share])


def _divide_by_out_degree(values: np.ndarray, out_count: np.ndarray) -> np.ndarray:
    return np.divide(
        values, out_count, out=np.zeros((1, len(values))), where=out_count > 0
    )


def _iterate_until_converged(
    blocks: LinkBlocks,
    state: DataFrame,
    damping: float,
    norm: Callable[[np.ndarray, np.ndarray], float],
    aggregate: Callable[[str], Column],
    target_residual: float,
) -> DataFrame:
    """Iterate until the residual is at most ``target_residual``.

    ``state`` holds the vectors ``base, score, out_count`` for users with outgoing links. Dangling
    nodes use a ``base`` of ``1 - damping``. ``updated`` is the equation's right-hand side for the
    current scores, and the residual is the ``aggregate`` of each block's ``norm(updated, score)``.

    Each step is over-relaxed by a momentum ``weight`` (Golub and Varga, 1961), which cuts the
    number of steps to a third on a nearly symmetric graph.
    """

    def apply_first_update(state: np.ndarray, inflow: np.ndarray) -> np.ndarray:
        bases = np.where(state[2] > 0, state[0], 1 - damping)
        return np.vstack([bases + damping * inflow, state[1:], np.zeros_like(bases)])

    def non_dangling_residual(state: np.ndarray) -> float:
        return norm(*state[:2, state[2] > 0])

    state = blocks.advance(
        state, lambda initial: _divide_by_out_degree(*initial[1:3]), apply_first_update
    )
    weight = 2 / (1 + math.sqrt(1 - damping**2))
    checkpoints = IterationState()
    residual = math.inf
    step_count = MAX_STEPS_PER_PLAN - 1
    while True:
        step = _PageRankStep(damping, weight)
        state = blocks.advance(
            state, step.shares, step.update, step_count, non_dangling_residual
        )
        state, metrics = checkpoints.advance(
            state, residual=F.zeroifnull(aggregate("measure"))
        )
        if metrics["residual"] <= target_residual:
            return materialize(blocks.rows_of(state, ["score"]))
        # Momentum can diverge on directed cycles. Disable it once it is slower than plain steps.
        if metrics["residual"] > residual * damping**step_count:
            weight = 1.0
        residual = metrics["residual"]
        rate = damping if weight == 1 else math.sqrt(weight - 1)
        step_count = min(
            math.ceil(math.log(target_residual / residual, rate)), MAX_STEPS_PER_PLAN
        )


def compute_pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over directed links, scaled to mean 1, within a relative ``tolerance``.

    Dangling nodes distribute their score uniformly to all users. This only rescales the solution,
    so it is applied once at the end.
    """
    lists = FriendLists.build(
        drop_self_loops(graph.edges), graph.popular, graph.hubs
    ).saved()
    out_degrees, metrics = materialize_with_metrics(
        lists.sizes("out_count"), links=F.sum("out_count")
    )
    link_count = metrics["links"] or 1
    base = F.lit(1 - damping)
    # Most links are reciprocal, so out-degree is a good estimate of in-degree.
    initial_score = base + F.col("out_count") * (damping * metrics["rows"] / link_count)
    # The error is the relative residual amplified by the mean length of walks ending at a user.
    walk_length = math.log((metrics["rows"] + 1) / (1 - damping), 1 / damping) + 2 / (
        1 - damping
    )
    initial = out_degrees.select(
        "user_id", base.alias("base"), initial_score.alias("score"), "out_count"
    )

    def max_relative_residual(updated: np.ndarray, score: np.ndarray) -> float:
        return (abs(updated - score) / np.maximum(updated, 1 - damping)).max(initial=0)

    with LinkBlocks.cached(lists.links(), link_count, graph.hubs) as blocks:
        state = blocks.state_of(initial)
        converged = _iterate_until_converged(
            blocks,
            state,
            damping,
            max_relative_residual,
            F.max,
            tolerance / walk_length,
        )

    raw_scores = graph.users.join(converged, "user_id", "left").fillna(
        {"score": 1 - damping}
    )
    scores, metrics = materialize_with_metrics(raw_scores, mean=F.avg("score"))
    return scores.withColumn("score", F.col("score") / F.lit(metrics["mean"]))


def _with_friend_counts(blocks: LinkBlocks, initial: DataFrame) -> DataFrame:
    """Build the state from a few ``initial`` rows, appending a vector of all users' friend counts.

    The counts are computed by sending a 1 to every friend; constant values compress very well.
    """
    with_ones = blocks.state_of(
        initial, lambda state: [np.vstack([state, np.ones(state.shape[1])])]
    )
    return blocks.advance(
        with_ones,
        lambda state: state[-1:],
        lambda state, sums: np.vstack([state[:-1], sums]),
    )


def compute_personalized_pagerank(
    graph: Graph, source: int | None, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute personalized PageRank over friendships, scoring each user's proximity to ``source``.

    The scores sum to 1 and their total error is at most ``tolerance``. Users too distant to have
    a positive score are omitted. ``is_friend`` flags the source's friends.
    """
    is_source = F.col("user_id").eqNullSafe(F.lit(source))
    friends, friend_count = materialize_with_count(graph.ties.filter(is_source))
    base = F.lit(1 - damping)
    initial = (
        friends.select("user_id").distinct().withColumns({"base": base, "score": base})
    )
    target_residual = tolerance * (1 - damping) / damping

    def l1_residual(updated: np.ndarray, score: np.ndarray) -> float:
        return abs(updated - score).sum()

    with LinkBlocks.of_friendships(graph) as blocks:
        scores = _iterate_until_converged(
            blocks,
            _with_friend_counts(blocks, initial),
            damping,
            l1_residual,
            F.sum,
            target_residual,
        )
    friend_flags = friends.select("friend_id", F.lit(True)).toDF("user_id", "is_friend")
    return (
        scores.filter(F.col("score") > 0)
        .join(broadcast_if_small(friend_flags, friend_count), "user_id", "left")
        .fillna({"is_friend": False})
    )
