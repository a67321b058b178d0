"""Mutual friend jobs over all friend pairs in the stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.text import format_ids
from kithgraph.operators import mutual, statistics
from kithgraph.operators.edges import PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import Dataset


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mutual friends of each friend pair."""
    pairs = mutual.mutual_friends(Graph(Dataset(spark, data_dir)["friend_edges"]))
    return pairs.select(*PAIR_COLUMNS, format_ids("mutual_friends", ", "))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual friend count and friend list Jaccard similarity of each friend pair."""
    return mutual.compute_list_overlaps(Graph(Dataset(spark, data_dir)["friend_edges"]))


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` friend pairs by mutual friend count."""
    return mutual.top_mutual_pairs(Graph(Dataset(spark, data_dir)["friend_edges"]), k)


def all_pairs_mutual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the names and cities of each friend pair's mutual friends."""
    tables = Dataset(spark, data_dir)
    return mutual.collect_all_mutual_profiles(
        Graph(tables["friend_edges"]), tables["profiles"]
    )


def closest_friends_per_user(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each user's top ``k`` friends by mutual friend count."""
    return mutual.find_closest_friends(
        Graph(Dataset(spark, data_dir)["friend_edges"]), k
    )


def top_mutual_pairs_per_state(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` same-state friend pairs by mutual friend count for each state."""
    tables = Dataset(spark, data_dir)
    return mutual.top_pairs_per_state(
        Graph(tables["friend_edges"]), tables["profiles"], k
    )


def closeness_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-city share and mean age gap of friend pairs by mutual friend count."""
    tables = Dataset(spark, data_dir)
    return statistics.compute_closeness_by_mutual_count(
        Graph(tables["friend_edges"]), tables["profiles"]
    )
