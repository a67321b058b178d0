"""Triangle enumeration and counting. A triangle is three users who are all friends.

Every friendship is oriented toward the more popular user, as in Suri and Vassilvitskii,
"Counting Triangles and the Curse of the Last Reducer" (2011). A hub then has almost no outgoing
edges, and no adjacency list is longer than the list limit or the square root of the number of
edges. Each triangle is found once, at its least popular vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import utc_day
from kithgraph.functions.hashing import uniform
from kithgraph.operators.edges import (
    PAIR_COLUMNS,
    to_bidirectional_edges,
    canonical_pairs,
)
from kithgraph.operators.frames import columns_except
from kithgraph.operators.graph import Graph
from kithgraph.operators.lists import orient_by_size
from kithgraph.sources.scratch import materialize

VERTEX_COLUMNS = ["user_a", "user_b", "user_c"]
EDGE_COLUMN_PAIRS = [("user_a", "user_b"), ("user_a", "user_c"), ("user_b", "user_c")]


def _build_oriented_adjacency(
    graph: Graph, friendships_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Collect each user's higher-ranked friends into ``above``. Ordinary users are ranked by id."""
    ranked_df = graph.attach_both(friendships_df, graph.popular, "left").fillna(
        1, ["parts_a", "parts_b"]
    )
    oriented_df = ranked_df.select("*", *orient_by_size("parts_a", "parts_b"))
    by_user = oriented_df.groupBy(F.col("near").alias("user_id"))
    return materialize(by_user.agg(F.collect_list("far").alias("above"), *aggregates))


def _close_wedges(
    graph: Graph, sources_df: DataFrame, adjacency_df: DataFrame
) -> DataFrame:
    """Return each edge from ``sources_df`` to ``middle`` with their common out-neighbors, ``tops``."""
    value_columns = columns_except(adjacency_df, ["user_id"])
    middle_df = adjacency_df.withColumnsRenamed(
        {name: f"middle_{name}" for name in value_columns}
    )
    paths_df = graph.attach(
        sources_df.withColumn("middle", F.explode("above")), middle_df, "middle"
    )
    return paths_df.withColumn("tops", F.array_intersect("above", "middle_above"))


def _explode_top_vertices(closed_wedges_df: DataFrame) -> DataFrame:
    """Explode ``tops``; ``explode_outer`` keeps Spark from recomputing it for an emptiness check."""
    return closed_wedges_df.withColumn("top", F.explode_outer("tops")).filter(
        F.col("top").isNotNull()
    )


def find_triangles(graph: Graph) -> DataFrame:
    """Return every triangle once, as ``user_a < user_b < user_c``."""
    adjacency_df = _build_oriented_adjacency(graph, graph.friendships)
    triangles_df = _explode_top_vertices(
        _close_wedges(graph, adjacency_df, adjacency_df)
    )
    low = F.least("user_id", "middle")
    high = F.greatest("user_id", "middle")
    median = F.greatest(low, F.least(high, "top"))
    return triangles_df.select(
        F.least(low, "top"), median, F.greatest(high, "top")
    ).toDF(*VERTEX_COLUMNS)


def count_triangles_per_friendship(
    triangles_df: DataFrame, output_column: str = "support"
) -> DataFrame:
    """Count the triangles that contain each edge, omitting edges that are in none."""
    edges = [
        F.struct(F.col(a).alias("user_a"), F.col(b).alias("user_b"))
        for a, b in EDGE_COLUMN_PAIRS
    ]
    exploded_df = triangles_df.select(F.inline(F.array(*edges)))
    return exploded_df.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias(output_column))


def count_possible_pairs(count: Column) -> Column:
    """Return ``count`` choose 2 as a double, since it would overflow a bigint for a hub."""
    return count.cast("double") * (count - 1) / 2


def clustering(graph: Graph) -> DataFrame:
    """Compute each user's local clustering coefficient.

    ``clustering`` is the share of pairs of the user's friends who are friends themselves, and
    ``bridge_count`` is the number of friends who have no mutual friend with the user.
    """
    edge_support_df = to_bidirectional_edges(
        count_triangles_per_friendship(find_triangles(graph))
    )
    per_user_df = edge_support_df.groupBy("user_id").agg(
        F.shiftright(F.sum("support"), 1).alias("triangle_count"),
        F.count("*").alias("knit_count"),
    )
    coefficient = F.try_divide(
        "triangle_count", count_possible_pairs(F.col("friend_count"))
    )
    return (
        graph.degrees.join(per_user_df, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            "friend_count",
            "triangle_count",
            F.zeroifnull(coefficient).alias("clustering"),
            (F.col("friend_count") - F.col("knit_count")).alias("bridge_count"),
        )
    )


def count_closures_by_month(timed_edges_df: DataFrame) -> DataFrame:
    """Count the new friendships per UTC month and how many of them closed a triangle.

    A friendship starts at the later of its two links' earliest ``listed_at``, and is excluded if
    either link has no timestamp. It closes a triangle whose other two edges started strictly before.
    """
    is_ascending = F.col("user_id") < F.col("friend_id")
    dated_pairs_df = canonical_pairs(
        timed_edges_df,
        F.min(F.when(is_ascending, F.col("listed_at"))).alias("first"),
        F.min(F.when(~is_ascending, F.col("listed_at"))).alias("second"),
    ).dropna()
    starts_df = materialize(
        dated_pairs_df.select(
            *PAIR_COLUMNS, F.greatest("first", "second").alias("start")
        )
    )

    start_by_friend = F.map_from_entries(F.collect_list(F.struct("far", "start")))
    graph = Graph.from_friendships(starts_df)
    adjacency_df = _build_oriented_adjacency(
        graph, starts_df, start_by_friend.alias("starts")
    )

    def build_edge(src_column: str, starts_column: str, dst_column: str) -> Column:
        start = F.col(starts_column)[F.col(dst_column)]
        return F.struct(
            start.alias("start"),
            F.col(src_column).alias("a"),
            F.col(dst_column).alias("b"),
        )

    edges = F.array(
        build_edge("user_id", "starts", "middle"),
        build_edge("user_id", "starts", "top"),
        build_edge("middle", "middle_starts", "top"),
    )
    sorted_edges_df = _explode_top_vertices(
        _close_wedges(graph, adjacency_df, adjacency_df)
    ).select(F.sort_array(edges).alias("by"))
    second_edge = F.col("by")[1]
    last_edge = F.col("by")[2]
    closing_edges_df = sorted_edges_df.select(
        F.when(last_edge["start"] > second_edge["start"], last_edge).alias("side")
    ).distinct()

    events_df = starts_df.select("start", F.lit(False).alias("closes")).unionByName(
        closing_edges_df.select("side.start", F.lit(True).alias("closes"))
    )
    monthly_df = events_df.groupBy(
        F.trunc(utc_day("start"), "month").alias("month")
    ).agg(
        F.count_if(~F.col("closes")).alias("new_count"),
        F.count_if("closes").alias("closing_count"),
    )
    closing_share = F.col("closing_count") / F.col("new_count")
    return monthly_df.filter(F.col("new_count") > 0).withColumn(
        "closing_share", closing_share
    )


def estimate_triangles(graph: Graph, standard_error: float = 0.01) -> float:
    """Estimate the triangle count to a relative ``standard_error`` by sampling vertices.

    A vertex is sampled with probability ``rate`` times its maximum possible triangle count, so the
    variance is at most the true count divided by ``rate``. The rate is raised until that bound
    meets the target. With few triangles it reaches 1, and the count is exact.
    """
    adjacency_df = _build_oriented_adjacency(graph, graph.friendships)
    max_triangles = count_possible_pairs(F.size("above"))
    required_samples = standard_error**-2
    estimate = adjacency_df.agg(F.sum(max_triangles)).first()[0] or 0.0
    rate = 0.0
    while rate < 1 and estimate * rate < required_samples:
        rate = min(1.0, 3 * required_samples / max(estimate, 1.0))
        with_probability_df = adjacency_df.withColumn(
            "chance", F.least(max_triangles * rate, F.lit(1.0))
        )
        closed_wedges_df = _close_wedges(
            graph,
            with_probability_df.filter(uniform("user_id") < F.col("chance")),
            adjacency_df,
        )
        weighted_count = (F.size("tops") / F.col("chance")).cast("decimal(28, 6)")
        estimate = float(closed_wedges_df.agg(F.sum(weighted_count)).first()[0] or 0)
    return estimate
