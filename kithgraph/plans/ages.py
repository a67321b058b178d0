"""Friend age jobs over the stored edge and profile tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import ages, statistics
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset


def _load_graph_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, DataFrame]:
    tables = Dataset(spark, data_dir)
    return Graph(tables["friend_edges"]), tables["profiles"]


def average_friend_age(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each listed user's average friend age, with and without unknown ages."""
    return ages.average_friend_ages(*_load_graph_and_profiles(spark, data_dir), as_of)


def friend_age_ranking(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return all users and their addresses, sorted by average friend age."""
    return ages.rank_by_age(
        ages.friend_age_table(*_load_graph_and_profiles(spark, data_dir), as_of)
    )


def lowest_friend_age(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE, k: int = 15
) -> DataFrame:
    """Return the ``k`` users with the lowest average friend age."""
    return ages.bottom_by_age(
        ages.friend_age_table(*_load_graph_and_profiles(spark, data_dir), as_of), k
    )


def friend_age_rank_changes(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare each user's friend-age rank between the two stored graph snapshots.

    Both rankings use the same profiles and date, so rank changes come only from graph changes.
    """
    tables = Dataset(spark, data_dir)
    graphs = Graph.from_lists(tables["friend_lists"]), Graph(tables["friend_edges"])
    earlier, later = (
        ages.friend_age_table(graph, tables["profiles"], as_of) for graph in graphs
    )
    return ages.rank_changes(earlier, later)


def lowest_friend_age_per_state(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE, k: int = 15
) -> DataFrame:
    """Return the ``k`` users with the lowest average friend age in each state."""
    graph, profiles = _load_graph_and_profiles(spark, data_dir)
    return ages.bottom_per_state(
        ages.average_friend_ages(graph, profiles, as_of), profiles, k
    )


def friend_age_by_place(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Roll up average friend age by city, by state and overall."""
    graph, profiles = _load_graph_and_profiles(spark, data_dir)
    return ages.summarize_by_place(
        ages.average_friend_ages(graph, profiles, as_of), profiles
    )


def approx_friend_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute approximate percentiles of average friend age per state, without sorting."""
    graph, profiles = _load_graph_and_profiles(spark, data_dir)
    return ages.percentiles_by_state(
        ages.average_friend_ages(graph, profiles, as_of), profiles
    )


def friend_age_spread(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the minimum, median and maximum friend age for each user."""
    return ages.friend_age_stats(*_load_graph_and_profiles(spark, data_dir), as_of)


def age_mixing_matrix(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the count and share of friendships between each pair of age groups."""
    return statistics.compute_age_mixing(
        *_load_graph_and_profiles(spark, data_dir), as_of
    )
