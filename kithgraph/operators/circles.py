"""Partition each user's friends into circles, the connected components of their ego network.

This implements the ego-splitting of Epasto, Lattanzi and Paes Leme (2017). Each direction of a
friendship is a node in a new graph, and every triangle connects two such nodes at each of its
corners. The components of that graph are the circles of all users. A component never spans users,
so the circles of low-degree users are found after a single shuffle. Only high-degree users go
through the distributed algorithm, so a hub's friends are never collected in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.components import component_labels
from kithgraph.operators.edges import LINK_COLUMNS, canonical_pair_columns
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.triangles import find_triangles
from kithgraph.sources.scratch import materialize, materialize_with_count

_OUTPUT_COLUMNS = [*LINK_COLUMNS, "circle_id", "circle_size", "circle_count"]
_ROWS_PER_GROUP = 250_000
_GROUPS_PER_TASK = 4


def _circles_in_group(rows: pa.Table) -> pa.Table:
    """Compute circles for a group of users from rows connecting ``friend_id`` to ``other_id``."""
    users, user_indices = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    endpoints = np.concatenate(
        [rows["friend_id"].to_numpy(), rows["other_id"].to_numpy()]
    )
    friends, endpoints = np.unique(endpoints, return_inverse=True)
    nodes, endpoints = np.unique(
        np.tile(user_indices, 2) * len(friends) + endpoints, return_inverse=True
    )
    labels = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        endpoints = labels[endpoints]
    user_indices, friend_indices = np.divmod(nodes, len(friends))
    circle_counts = np.bincount(user_indices[labels == np.arange(len(nodes))])
    circle_columns = [
        friends[friend_indices[labels]],
        np.bincount(labels)[labels],
        circle_counts[user_indices],
    ]
    return pa.table(
        [users[user_indices], friends[friend_indices], *circle_columns], _OUTPUT_COLUMNS
    )


def _local_circles(edges: DataFrame, corners: DataFrame, max_rows: int) -> DataFrame:
    """Compute circles in memory for low-degree users, many of whom fit in a single task."""
    group_count = max_rows // _ROWS_PER_GROUP + 1
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    ego_edges = union_by_name(corners, edges.withColumn("other_id", F.col("friend_id")))
    ego_edges = ego_edges.select(
        *(F.col(name).cast("bigint") for name in ego_edges.columns)
    )
    ego_edges = ego_edges.withColumn(
        "group", F.pmod(F.xxhash64("user_id"), F.lit(group_count))
    )
    partitioned = ego_edges.repartition(
        max(group_count // _GROUPS_PER_TASK, min(group_count, parallelism)), "group"
    )
    schema = ", ".join(f"{name} BIGINT" for name in _OUTPUT_COLUMNS)
    return partitioned.groupBy("group").applyInArrow(_circles_in_group, schema)


def _distributed_circles(
    graph: Graph, edges: DataFrame, corners: DataFrame
) -> DataFrame:
    """Compute circles for users of any degree, as connected components over their edge ids."""
    indexed_edges = materialize(
        edges.withColumn("tie", F.monotonically_increasing_id())
    )
    for endpoint in ("friend_id", "other_id"):
        join_keys = ["user_id", endpoint]
        corners = graph.hubs.join(
            corners, indexed_edges.toDF(*join_keys, f"tie_of_{endpoint}"), join_keys
        )
    edge_pairs = materialize(
        corners.select(*canonical_pair_columns("tie_of_friend_id", "tie_of_other_id"))
    )
    labels = component_labels(Graph.from_friendships(edge_pairs)).toDF("tie", "label")
    labelled = indexed_edges.join(labels, "tie", "left")
    edges, edge_count = materialize_with_count(
        labelled.select(*LINK_COLUMNS, F.coalesce("label", "tie").alias("label"))
    )
    circles = materialize(
        edges.groupBy("label", "user_id").agg(
            F.min("friend_id").alias("circle_id"), F.count("*").alias("circle_size")
        )
    )
    circle_counts = circles.groupBy("user_id").agg(F.count("*").alias("circle_count"))
    hot_labels = HotKeys.find(edges, "label", row_count=edge_count)
    enriched = graph.attach(
        hot_labels.join(edges, circles.drop("user_id"), "label"), circle_counts
    )
    return enriched.select(*_OUTPUT_COLUMNS)


def friend_circles(graph: Graph) -> DataFrame:
    """Return ``circle_id, circle_size`` and the user's ``circle_count`` for each user and friend.

    A circle is a connected component of the user's friends, identified by its smallest id.
    """
    triangles, triangle_count = materialize_with_count(find_triangles(graph))
    stack_args = (
        "user_a, user_b, user_c, user_b, user_a, user_c, user_c, user_a, user_b"
    )
    corners = triangles.selectExpr(
        f"stack(3, {stack_args}) AS (user_id, friend_id, other_id)"
    )
    high_degree_users = graph.popular.select("user_id")
    low_degree_inputs, high_degree_inputs = (
        [graph.attach(df, high_degree_users, how=how) for df in (graph.ties, corners)]
        for how in ("left_anti", "left_semi")
    )
    max_rows = 3 * triangle_count + 2 * graph.friendships.count()
    low_degree_circles = _local_circles(*low_degree_inputs, max_rows)
    return union_by_name(
        low_degree_circles, _distributed_circles(graph, *high_degree_inputs)
    )
