"""A friendship graph and the tables that operators derive from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    to_bidirectional_edges,
    canonical_pairs,
    is_friendship,
    stack_user_ids,
)
from kithgraph.operators.frames import columns_except
from kithgraph.operators.lists import FriendLists, find_long_lists
from kithgraph.operators.skew import HotKeys
from kithgraph.session import fits_broadcast
from kithgraph.sources.scratch import prepare_semi_join_keys, materialize


class Graph:
    """A directed graph built from an edge list of ``user_id, friend_id`` rows.

    The input may contain duplicates, one-way edges, self-loops and null friend ids. A user's
    *friend list* is the set of ids they link to. Two distinct users who link to each other are
    *friends*.

    Derived tables are materialized on first use and shared by all operators on the same graph.
    Pass ``hubs`` if the hot keys are already known, for example when building a subgraph.
    """

    def __init__(self, edges: DataFrame, hubs: HotKeys | None = None):
        self.spark = edges.sparkSession
        self._rows = edges.select(*LINK_COLUMNS)
        self._hubs = hubs
        self.edges = self._rows.filter(F.col("friend_id").isNotNull())

    @classmethod
    def from_lists(cls, lists: DataFrame) -> Graph:
        """Build a graph from ``user_id, friends`` rows; a user may have any number of rows."""
        return cls(
            lists.select("user_id", F.explode_outer("friends").alias("friend_id"))
        )

    @classmethod
    def from_friendships(cls, pairs: DataFrame, hubs: HotKeys | None = None) -> Graph:
        """Build a symmetric graph from materialized, distinct ``user_a < user_b`` pairs."""
        graph = cls(to_bidirectional_edges(pairs), hubs)
        graph.friendships = pairs.select(*PAIR_COLUMNS)
        return graph

    def lists_of(
        self, df: DataFrame, id_columns: Sequence[str] = ("user_id",)
    ) -> Graph:
        """Return the subgraph containing the friend lists of the users referenced in ``df``."""
        users = prepare_semi_join_keys(stack_user_ids(df, id_columns))
        return Graph(self.attach(self.edges, users, how="left_semi"), self.hubs)

    @property
    def hubs(self) -> HotKeys:
        """The hot keys: users with too many incoming or outgoing edges for a single task."""
        if self._hubs is None:
            self._hubs = HotKeys.find(self.edges, *LINK_COLUMNS)
        return self._hubs

    @property
    def users(self) -> DataFrame:
        """The distinct ids from both edge columns, as ``user_id``."""
        return stack_user_ids(self._rows, LINK_COLUMNS).distinct()

    @property
    def links(self) -> DataFrame:
        """The deduplicated ``user_id, friend_id`` edges."""
        return self.edges.distinct()

    @cached_property
    def popular(self) -> DataFrame:
        """The few users with more edges than the list limit; ``parts`` is their chunk count."""
        return find_long_lists(self.edges)

    @cached_property
    def lists(self) -> FriendLists:
        """Every user's friend list, including one-way edges and self-loops."""
        return FriendLists.build(self.edges, self.popular, self.hubs).saved()

    @cached_property
    def friendships(self) -> DataFrame:
        """One row per friendship, as ``user_a < user_b``."""
        return materialize(
            canonical_pairs(self.edges).filter(is_friendship()).select(*PAIR_COLUMNS)
        )

    @property
    def ties(self) -> DataFrame:
        """Every friendship as two ``user_id, friend_id`` edges, one in each direction."""
        return to_bidirectional_edges(self.friendships)

    @cached_property
    def confirmed_lists(self) -> FriendLists:
        """Every user's friend list, restricted to reciprocal edges and excluding self-loops."""
        return FriendLists.build(self.ties, self.popular, self.hubs).saved()

    @cached_property
    def degrees(self) -> DataFrame:
        """``user_id`` and ``friend_count`` for every user with at least one friend."""
        return materialize(
            self.ties.groupBy("user_id").agg(F.count("*").alias("friend_count"))
        )

    def adjacency(self, split_long: bool = False) -> DataFrame:
        """Return ``user_id`` and sorted, distinct ``friends``, empty if all friend ids are null.

        There is one row per user, unless ``split_long`` allows a long list to span several rows.
        """
        non_empty_lists = (
            self.lists.bounded_rows() if split_long else self.lists.single_rows()
        )
        users_with_nulls = (
            self._rows.filter(F.col("friend_id").isNull()).select("user_id").distinct()
        )
        users_without_list = users_with_nulls.join(
            self.lists.sizes("size"), "user_id", "left_anti"
        )
        return non_empty_lists.unionByName(
            users_without_list.withColumn("friends", F.array().cast("array<bigint>"))
        )

    def attach(
        self, df: DataFrame, user_df: DataFrame, on: str = "user_id", how: str = "inner"
    ) -> DataFrame:
        """Join ``user_df``, keyed by ``user_id``, to the ``on`` column of a graph-derived ``df``.

        Unless ``user_df`` is small enough to broadcast, hubs are detected and their rows salted.
        """
        lookup_df = user_df.withColumnRenamed("user_id", on)
        if self._hubs is None and fits_broadcast(lookup_df):
            return df.join(F.broadcast(lookup_df), on, how)
        return self.hubs.join(df, lookup_df, on, how)

    def attach_both(
        self, pairs: DataFrame, user_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``user_df`` to both users of each pair, suffixing its columns ``_a`` and ``_b``."""
        value_columns = columns_except(user_df, ["user_id"])
        for side in "ab":
            renamed = user_df.withColumnsRenamed(
                {name: f"{name}_{side}" for name in value_columns}
            )
            pairs = self.attach(pairs, renamed, f"user_{side}", how)
        return pairs

    def first_user_with_friends(self) -> int | None:
        """Return the smallest user id that has a friend, or None if there are no friendships."""
        return self.friendships.agg(F.min("user_a")).first()[0]
