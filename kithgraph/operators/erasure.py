"""Remove all references to deleted accounts from the stored tables.

The set of erased users is unbounded, so it is always joined, never collected or inlined as a
literal. Rows that reference no erased user pass through unchanged, including nulls and duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LINK_COLUMNS
from kithgraph.operators.logs import get_latest_profile_updates
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize


class ErasureError(RuntimeError):
    """Raised when a cleaned table still references an erased user."""


def get_deleted_users(updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest profile update is a deletion."""
    latest_updates = get_latest_profile_updates(
        updates.select("user_id", "changed_at", "update_id", "is_deleted")
    )
    return latest_updates.filter("is_deleted").select("user_id")


class UserErasure:
    """Removes a set of distinct ``users`` from the profiles, edges and friend lists."""

    def __init__(
        self,
        users: DataFrame,
        profiles: DataFrame,
        edges: DataFrame,
        friend_lists: DataFrame,
    ):
        self._users = materialize(users)
        self._profiles = profiles
        self._edges = edges
        self._lists = friend_lists
        list_edges = friend_lists.select(
            "user_id", F.explode_outer("friends").alias("friend_id")
        )
        self._hot = HotKeys.find(
            edges.select(*LINK_COLUMNS).union(list_edges), *LINK_COLUMNS
        )
        self._kept_lists = self._without(friend_lists, "user_id")
        # ``_entries`` has one row per occurrence of an erased id in a retained user's friend list.
        list_members = self._kept_lists.select(
            F.xxhash64("user_id", "friends").alias("digest"),
            F.explode("friends").alias("user_id"),
        )
        self._entries = materialize(
            self._hot.join(list_members, self._users, "user_id", "left_semi")
        )

    def cleaned_profiles(self) -> DataFrame:
        """Return the profiles, excluding erased users."""
        return self._without(self._profiles, "user_id")

    def cleaned_edges(self) -> DataFrame:
        """Return the edges where neither endpoint is an erased user."""
        retained = self._without(self._edges, "user_id")
        # Hidden friends have null ids that would all hash to one partition, so they bypass the join.
        is_hidden = F.col("friend_id").isNull()
        return self._without(retained.filter(~is_hidden), "friend_id").union(
            retained.filter(is_hidden)
        )

    def cleaned_lists(self) -> DataFrame:
        """Return the retained users' friend lists without erased ids, preserving element order."""
        erased_ids = self._entries.groupBy("digest").agg(
            F.collect_set("user_id").alias("gone")
        )
        hashed_lists = self._kept_lists.withColumn(
            "digest", F.xxhash64("user_id", "friends")
        )
        joined = HotKeys.find(hashed_lists, "digest").join(
            hashed_lists, erased_ids, "digest", "left"
        )
        friends = F.filter(
            "friends",
            lambda friend_id: ~F.array_contains("gone", friend_id).eqNullSafe(True),
        )
        return joined.withColumn("friends", friends).select(*self._lists.columns)

    def receipts(self) -> DataFrame:
        """Count the rows and list entries that reference each erased user in the original tables."""
        endpoints = F.explode(F.array_distinct(F.array(*LINK_COLUMNS))).alias("user_id")
        references = {
            "profile_rows": self._profiles,
            "edge_rows": self._edges.select(endpoints),
            "list_rows": self._lists,
            "list_entries": self._entries,
        }
        tagged = reduce(
            DataFrame.union,
            (
                df.select("user_id", F.lit(name).alias("kind"))
                for name, df in references.items()
            ),
        )
        counts = [F.count_if(F.col("kind") == name).alias(name) for name in references]
        # Aggregate first: partial aggregation collapses a hub's rows, so the join has no hot key.
        return self._users.join(
            tagged.groupBy("user_id").agg(*counts), "user_id", "left"
        ).fillna(0)

    def verify(
        self, profiles: DataFrame, edges: DataFrame, friend_lists: DataFrame
    ) -> None:
        """Raise ``ErasureError`` if the written tables still reference an erased user."""
        referenced_ids = (
            profiles.select("user_id")
            .union(edges.select(F.explode(F.array(*LINK_COLUMNS))))
            .union(friend_lists.select("user_id"))
            .union(friend_lists.select(F.explode("friends")))
        )
        violations = (
            referenced_ids.groupBy("user_id")
            .count()
            .join(self._users, "user_id", "left_semi")
        )
        if remaining := violations.agg(F.sum("count")).first()[0]:
            raise ErasureError(f"erased users are still named {remaining} times")

    def _without(self, df: DataFrame, id_column: str) -> DataFrame:
        retained = self._hot.join(
            df, self._users.toDF(id_column), id_column, "left_anti"
        )
        return retained.select(*df.columns)
