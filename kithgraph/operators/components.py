"""Connected components of the friendship graph.

The graph is contracted as in Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
Local Contractions" (2018): each user is labelled with the first user, in a random order, within
two hops, and users with the same label are merged. A hub's friends merge at once and a path shrinks
to a third of its length, so the number of iterations is logarithmic and only the first is large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import shuffled
from kithgraph.operators.edges import PAIR_COLUMNS, canonical_pair_columns
from kithgraph.operators.graph import Graph
from kithgraph.operators.parcels import unpack_columns, pack_rows
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.triangles import find_triangles, count_triangles_per_friendship
from kithgraph.sources.scratch import materialize, materialize_with_count


def _two_hop_labels(graph: Graph, seed: int) -> DataFrame:
    def min_hash_label(candidate_column: str) -> Column:
        best_candidate = F.min_by(
            candidate_column, shuffled(candidate_column, seed=seed)
        )
        user_is_first = shuffled("user_id", seed=seed) < shuffled(
            best_candidate, seed=seed
        )
        return (
            F.when(user_is_first, F.col("user_id"))
            .otherwise(best_candidate)
            .alias("label")
        )

    one_hop_labels = graph.ties.groupBy("user_id").agg(min_hash_label("friend_id"))
    neighbor_labels = graph.attach(graph.ties, one_hop_labels, "friend_id")
    return neighbor_labels.groupBy("user_id").agg(min_hash_label("label"))


def component_labels(graph: Graph) -> DataFrame:
    """Assign each non-isolated ``user_id`` a ``label``: the id of its component's representative."""
    label_history = []
    while True:
        labels, user_count = materialize_with_count(
            _two_hop_labels(graph, seed=len(label_history))
        )
        label_history.append((labels, user_count))
        relabelled = graph.attach_both(graph.friendships, labels)
        cross_edges = relabelled.filter(F.col("label_a") != F.col("label_b"))
        pairs, pair_count = materialize_with_count(
            cross_edges.select(*canonical_pair_columns("label_a", "label_b")).distinct()
        )
        if not pair_count:
            break
        graph = Graph.from_friendships(
            pairs, HotKeys.find(pairs, *PAIR_COLUMNS, row_count=pair_count)
        )

    resolved, _ = label_history.pop()
    for labels, user_count in reversed(label_history):
        hot_labels = HotKeys.find(labels, "label", row_count=user_count)
        joined = hot_labels.join(
            labels, resolved.toDF("label", "later"), "label", "left"
        )
        resolved = joined.select("user_id", F.coalesce("later", "label").alias("label"))
    return resolved


def components(
    graph: Graph, prefix: str = "component", users: DataFrame | None = None
) -> DataFrame:
    """Return ``<prefix>_id`` (the smallest member id) and ``<prefix>_size`` per non-isolated user.

    If ``users`` is given, its isolated users are included as singleton components.
    """
    labels = component_labels(graph)
    if users is not None:
        labels = users.select("user_id").join(labels, "user_id", "full")
        labels = labels.withColumn("label", F.coalesce("label", "user_id"))
    labels, user_count = materialize_with_count(labels)
    component_stats = labels.groupBy("label").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    hot_labels = HotKeys.find(labels, "label", row_count=user_count)
    return hot_labels.join(labels, component_stats, "label").drop("label")


def components_in_blocks(pairs: DataFrame, partitions: int, prefix: str) -> DataFrame:
    """Compute ``components`` from ``user_a, user_b, block`` rows where no user spans two blocks.

    Each block is processed in one task after a single shuffle. Pass isolated users as self-loops.
    """
    columns = ["user_id", f"{prefix}_id", f"{prefix}_size"]

    def find_block_components(packed_rows: pa.Table) -> pa.Table:
        users, endpoints = np.unique(
            unpack_columns(packed_rows["body"], 2), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(users))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents := roots[roots], roots):
                roots = parents
            endpoints = roots[endpoints]
        return pa.table([users, users[roots], np.bincount(roots)[roots]], columns)

    partitioned = pack_rows(pairs, F.col("block"), PAIR_COLUMNS).repartition(
        partitions, "block"
    )
    return partitioned.groupBy("block").applyInArrow(
        find_block_components, ", ".join(f"{name} BIGINT" for name in columns)
    )


def strong_tie_components(graph: Graph, min_similarity: float = 0.5) -> DataFrame:
    """Return the components of the strong friendships, with each member's ``strong_count``.

    A friendship is strong if the Jaccard similarity of the two users' closed neighborhoods (the
    user plus their friends) is at least ``min_similarity``.
    """
    with_support = graph.friendships.join(
        count_triangles_per_friendship(find_triangles(graph)), PAIR_COLUMNS, "left"
    )
    intersection_size = F.zeroifnull("support") + 2
    union_size = (
        F.col("friend_count_a") + F.col("friend_count_b") + 2 - intersection_size
    )
    pairs = graph.attach_both(with_support, graph.degrees).filter(
        intersection_size >= union_size * min_similarity
    )
    strong_graph = Graph.from_friendships(
        materialize(pairs.select(*PAIR_COLUMNS)), graph.hubs
    )
    strong_counts = strong_graph.degrees.withColumnRenamed(
        "friend_count", "strong_count"
    )
    return components(strong_graph, "group").join(strong_counts, "user_id")
