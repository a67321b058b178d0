"""Conversions between adjacency lists, directed links and unordered pairs.

*Edges* are ``user_id, friend_id`` rows as stored, including duplicates. A *pair* is in canonical
order, ``user_a < user_b``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.frames import columns_except

LINK_COLUMNS = ["user_id", "friend_id"]
PAIR_COLUMNS = ["user_a", "user_b"]


def filter_by_user_ids(df: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Filter to a small set of users. On Parquet, the predicate is pushed down to the scan."""
    return df.filter(F.col("user_id").isin(*user_ids))


def drop_empty_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Drop rows where ``friends`` is null or empty."""
    return friend_lists.filter(F.size("friends") > 0)


def to_edges(friend_lists: DataFrame) -> DataFrame:
    """Explode ``friends`` into one edge per non-null element."""
    edges = drop_empty_friend_lists(friend_lists).select(
        "user_id", F.explode("friends").alias("friend_id")
    )
    return edges.filter(F.col("friend_id").isNotNull())


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(F.col("user_id") != F.col("friend_id"))


def canonical_pair_columns(
    left: str = "user_id", right: str = "friend_id"
) -> list[Column]:
    """Return two non-null id columns as ``user_a`` and ``user_b``, with the smaller id first."""
    return [
        F.least(left, right).alias("user_a"),
        F.greatest(left, right).alias("user_b"),
    ]


def canonical_pairs(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per pair of distinct linked users, with a flag for each direction.

    ``a_to_b`` and ``b_to_a`` are booleans. Any ``aggregates`` are computed over the pair's edges.
    Grouping by pair avoids skew by spreading even the highest-degree user across all partitions.
    """
    is_ascending = F.col("user_id") < F.col("friend_id")
    direction_flags = [
        F.max(is_ascending).alias("a_to_b"),
        F.max(~is_ascending).alias("b_to_a"),
    ]
    return (
        drop_self_loops(edges)
        .groupBy(*canonical_pair_columns())
        .agg(*direction_flags, *aggregates)
    )


def is_friendship() -> Column:
    """Return whether the two users in a ``canonical_pairs`` row list each other."""
    return F.col("a_to_b") & F.col("b_to_a")


def user_lists_friend() -> Column:
    """Return whether the user lists the friend in ``to_bidirectional_edges(canonical_pairs(...))``."""
    is_user_a = F.col("user_id") < F.col("friend_id")
    return (
        F.when(is_user_a, F.col("a_to_b")).otherwise(F.col("b_to_a")).eqNullSafe(True)
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into one edge per direction, copying the other columns to both."""
    exploded = pairs.withColumn("_from_a", F.explode(F.lit([True, False])))
    return exploded.select(
        *order_pair_columns(F.col("_from_a"), *LINK_COLUMNS),
        *columns_except(pairs, PAIR_COLUMNS),
    )


def order_pair_columns(
    a_is_first: Column, first_alias: str, second_alias: str
) -> list[Column]:
    """Return ``user_a`` and ``user_b`` under the given aliases, swapped unless ``a_is_first``."""
    user_a, user_b = F.col("user_a"), F.col("user_b")
    return [
        F.when(a_is_first, user_a).otherwise(user_b).alias(first_alias),
        F.when(a_is_first, user_b).otherwise(user_a).alias(second_alias),
    ]


def stack_user_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Stack ``id_columns`` into one ``user_id`` column, dropping nulls and keeping duplicates."""
    return df.select(F.explode(F.array(*id_columns)).alias("user_id")).dropna()


def link_counts(links: DataFrame) -> DataFrame:
    """Compute out-degree ``lists_count`` and in-degree ``listed_by_count`` from distinct links."""
    endpoints = links.select(
        F.posexplode(F.array(*LINK_COLUMNS)).alias("end", "user_id")
    )
    return endpoints.groupBy("user_id").agg(
        F.count_if(F.col("end") == 0).alias("lists_count"),
        F.count_if(F.col("end") == 1).alias("listed_by_count"),
    )
