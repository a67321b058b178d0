"""Jobs for friend suggestions, user similarity, and duplicate or suspicious account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators import audits, similarity, suggestions
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import Dataset


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` friend suggestions per user, ranked by common friend count."""
    return suggestions.suggest_friends(
        Graph(Dataset(spark, data_dir)["friend_edges"]), k
    )


def score_suggested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-neighbor link prediction scores for each suggestion that was shown."""
    tables = Dataset(spark, data_dir)
    graph = Graph(tables["friend_edges"])
    scored = suggestions.score_suggestions(graph, tables["suggestion_feedback"])
    degree_product = (F.col("friend_count_a") * F.col("friend_count_b")).alias(
        "degree_product"
    )
    return scored.select(
        "suggestion_id", "common_count", "jaccard", "adamic_adar", degree_product
    )


def acceptance_by_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the suggestion acceptance rate by common friend count."""
    tables = Dataset(spark, data_dir)
    graph = Graph(tables["friend_edges"])
    feedback = tables["suggestion_feedback"]
    return suggestions.compute_acceptance_rates(
        suggestions.score_suggestions(graph, feedback)
    )


def similar_friend_lists(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find user pairs whose friend lists have Jaccard similarity of at least ``min_similarity``."""
    graph = Graph(Dataset(spark, data_dir)["friend_edges"])
    return similarity.find_similar_lists(graph, min_similarity)


def approx_similar_friend_lists(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find user pairs with similar friend lists, using a lower default Jaccard threshold.

    False negatives would be acceptable at this threshold, but candidate filtering keeps the exact
    search cheap enough, so no pair is missed.
    """
    graph = Graph(Dataset(spark, data_dir)["friend_edges"])
    return similarity.find_similar_lists(graph, min_similarity)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with the same name and birth date and with shared friends."""
    tables = Dataset(spark, data_dir)
    return similarity.find_duplicate_accounts(
        Graph(tables["friend_edges"]), tables["profiles"]
    )


def stranger_listers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with many outgoing edges and low reciprocity."""
    return audits.find_low_reciprocity_users(
        Graph(Dataset(spark, data_dir)["friend_edges"])
    )
