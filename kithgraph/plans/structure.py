"""Graph structure jobs: summary statistics, triangles, components, shortest paths and k-cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import (
    cohesion,
    components,
    pagerank,
    paths,
    statistics,
    triangles,
)
from kithgraph.operators.circles import friend_circles
from kithgraph.operators.graph import Graph
from kithgraph.operators.seeding import select_seeds
from kithgraph.sources.dataset import Dataset


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(Dataset(spark, data_dir)["friend_edges"])


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the graph."""
    return statistics.summarize_graph(_graph(spark, data_dir))


def friend_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and compare users' degrees with their neighbors' average."""
    return statistics.compute_friend_count_distribution(_graph(spark, data_dir))


def state_friendship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connectedness of each pair of states, normalized by their populations."""
    tables = Dataset(spark, data_dir)
    return statistics.compute_state_connections(
        Graph(tables["friend_edges"]), tables["profiles"]
    )


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all triangles: sets of three users who are all friends with each other."""
    return triangles.find_triangles(_graph(spark, data_dir))


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient."""
    return triangles.clustering(_graph(spark, data_dir))


def triadic_closure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new friendships per month between users who already had a mutual friend."""
    return triangles.count_closures_by_month(Dataset(spark, data_dir)["friend_edges"])


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of the friendship graph."""
    graph = _graph(spark, data_dir)
    return components.components(graph, users=graph.users)


def close_knit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components over strong ties: friendships in which most friends are mutual."""
    return components.strong_tie_components(_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number: the largest k for which the user is in the k-core."""
    return cohesion.core_numbers(_graph(spark, data_dir))


def mutual_friend_truss(
    spark: SparkSession, data_dir: str, min_support: int = 3
) -> DataFrame:
    """Compute the k-truss, the subgraph whose edges are each in at least ``min_support`` triangles."""
    return cohesion.k_truss(_graph(spark, data_dir), min_support)


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Find a shortest path from ``source`` to every reachable user.

    ``source`` defaults to the smallest user ID with at least one friend.
    """
    graph = _graph(spark, data_dir)
    source = graph.first_user_with_friends() if source is None else source
    return paths.shortest_chains(graph, source)


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence with PageRank over the directed friend edges."""
    return pagerank.compute_pagerank(_graph(spark, data_dir))


def personal_relevance_rank(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Score each user's relevance to ``source`` with personalized PageRank.

    ``source`` defaults to the smallest user ID with at least one friend.
    """
    graph = _graph(spark, data_dir)
    source = graph.first_user_with_friends() if source is None else source
    return pagerank.compute_personalized_pagerank(graph, source)


def split_friends_into_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's friends into circles: connected components of the subgraph they induce."""
    return friend_circles(_graph(spark, data_dir))


def pick_seed_users(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Select seed users for an announcement so that it reaches many distinct users."""
    return select_seeds(_graph(spark, data_dir), count)
