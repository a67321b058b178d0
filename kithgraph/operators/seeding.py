"""Seed selection for maximum coverage, using the exact greedy algorithm with lazy evaluation.

A user's marginal gain can only decrease as other seeds are selected (Minoux, 1978). One pass over
the graph therefore ranks all users, and later selections read only the friend lists of a shortlist,
for as long as its best candidate still outranks the first user excluded from it.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kithgraph.operators.edges import filter_by_user_ids
from kithgraph.operators.graph import Graph
from kithgraph.sources.scratch import materialize


def _take_top_gains(gains: DataFrame, count: int) -> list[Row]:
    return gains.orderBy(F.desc("gain"), "user_id").take(count)


def _select_next_seeds(
    coverage: DataFrame, max_seeds: int, shortlist_size: int
) -> list[Row]:
    """Return up to ``max_seeds`` rows of ``user_id, gain``, given the remaining ``coverage``."""
    ranked = _take_top_gains(
        coverage.groupBy("user_id").agg(F.count("*").alias("gain")), shortlist_size + 1
    )
    shortlist = [row.user_id for row in ranked[:shortlist_size]]
    threshold = max(
        ((row.gain, -row.user_id) for row in ranked[shortlist_size:]), default=(0, 0)
    )
    # Collapse users covered by the same set of candidates into one row with a count.
    by_covered_user = filter_by_user_ids(coverage, shortlist).groupBy("friend_id")
    candidate_sets = by_covered_user.agg(
        F.sort_array(F.collect_list("user_id")).alias("reachers")
    )
    set_counts = materialize(candidate_sets.groupBy("reachers").count())

    seeds = ranked[:1]
    while 0 < len(seeds) < max_seeds:
        seed_ids = F.lit([seed.user_id for seed in seeds]).cast("array<bigint>")
        uncovered = set_counts.filter(~F.arrays_overlap("reachers", seed_ids))
        partial_gains = uncovered.select(
            F.explode("reachers").alias("user_id"), "count"
        )
        best = _take_top_gains(
            partial_gains.groupBy("user_id").agg(F.sum("count").alias("gain")), 1
        )
        if not best or (best[0].gain, -best[0].user_id) < threshold:
            break
        seeds += best
    return seeds


def select_seeds(graph: Graph, count: int = 50, shortlist_size: int = 500) -> DataFrame:
    """Greedily select ``count`` seeds, each covering the most users not yet covered.

    A user covers themselves and their friends, and ties are broken by smaller id. Selection stops
    early once all users are covered. Returns ``position, user_id, new_count, reached_count``; the
    result does not depend on ``shortlist_size``.
    """
    coverage, seeds = graph.ties.union(graph.degrees.select("user_id", "user_id")), []
    while len(seeds) < count:
        covered = filter_by_user_ids(coverage, [seed.user_id for seed in seeds]).select(
            "friend_id"
        )
        covered = materialize(covered.distinct().toDF("user_id"))
        uncovered = graph.attach(coverage, covered, "friend_id", "left_anti")
        if not (
            new_seeds := _select_next_seeds(
                uncovered, count - len(seeds), shortlist_size
            )
        ):
            break
        seeds += new_seeds
    gains = [seed.gain for seed in seeds]
    columns = {
        "position": pa.array(range(1, len(seeds) + 1), pa.int32()),
        "user_id": pa.array([seed.user_id for seed in seeds], pa.int64()),
        "new_count": pa.array(gains, pa.int64()),
        "reached_count": pa.array(accumulate(gains), pa.int64()),
    }
    return graph.spark.createDataFrame(pa.table(columns))
