"""Skew-tolerant intersection of friend lists of any length.

Joining both full lists onto every pair copies a list once per friend, which is quadratic for a
high-degree user. Instead, only short lists are shuffled as arrays and compared with
``array_intersect``. A long list is exploded to one row per id and probed with the ids of the pair's
shorter list, so the cost per pair is roughly the length of its shorter list.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    PAIR_COLUMNS,
    order_pair_columns,
    canonical_pair_columns,
    to_edges,
)
from kithgraph.operators.frames import columns_except, union_by_name
from kithgraph.operators.skew import HotKeys
from kithgraph.session import get_list_limit
from kithgraph.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class ListIntersection:
    """The mutual friend ids of a set of pairs, available as counts, arrays or rows.

    ``whole`` holds pairs of short lists, one row each with the array ``mutual_friends``.
    ``probed`` holds pairs with a long list, one row per probed id, with a null ``mutual_id`` if
    there is no match. Both also have the ``keys`` columns.
    """

    keys: list[str]
    whole: DataFrame
    probed: DataFrame

    def counts(self, alias: str = "mutual_count") -> DataFrame:
        """Return one row per pair with its mutual friend count, including zero counts."""
        # The single-row explode blocks filter pushdown, which would intersect the lists again.
        mutual_count = F.explode(F.array(F.size("mutual_friends").cast("bigint")))
        return self._per_pair(mutual_count, F.count("mutual_id"), alias)

    def smallest(self, alias: str) -> DataFrame:
        """Return one row per pair with its smallest mutual friend id, or null if there is none."""
        return self._per_pair(F.array_min("mutual_friends"), F.min("mutual_id"), alias)

    def arrays(self) -> DataFrame:
        """Return one row per pair with the sorted array ``mutual_friends``."""
        collected_ids = F.sort_array(F.collect_list("mutual_id"))
        return self._per_pair(
            F.sort_array("mutual_friends"), collected_ids, "mutual_friends"
        )

    def members(self) -> DataFrame:
        """Return one row per pair and mutual friend, as ``mutual_id``."""
        mutual_id = F.explode_outer("mutual_friends").alias("mutual_id")
        exploded = self.whole.select(*self.keys, mutual_id).unionByName(self.probed)
        return exploded.filter(F.col("mutual_id").isNotNull())

    def _per_pair(self, array_expr: Column, agg_expr: Column, alias: str) -> DataFrame:
        array_results = self.whole.select(*self.keys, array_expr.alias(alias))
        return array_results.unionByName(
            self.probed.groupBy(*self.keys).agg(agg_expr.alias(alias))
        )


def find_long_lists(edges: DataFrame) -> DataFrame:
    """Return the users with more edges than the list limit, with their chunk count as ``parts``."""
    chunk_count = F.ceil(F.count("*") / get_list_limit(edges.sparkSession)).alias(
        "parts"
    )
    long_list_users, _ = materialize_with_count(
        edges.groupBy("user_id").agg(chunk_count).filter(F.col("parts") > 1)
    )
    return long_list_users


def orient_by_size(size_a: str, size_b: str) -> list[Column]:
    """Return a pair's users as the columns ``near`` (smaller size) and ``far`` (the other)."""
    return order_pair_columns(F.col(size_a) <= F.col(size_b), "near", "far")


@dataclass(frozen=True)
class FriendLists:
    """Deduplicated friend lists, stored in chunks of bounded size.

    ``chunks`` has ``user_id, parts, part, friends``. A short list is one row. The list of each
    user in ``long`` is hash-partitioned into ``parts`` rows of about the session's list limit.

    Within a pair, *near* is the user with the shorter list and *far* is the other.
    """

    chunks: DataFrame
    long: DataFrame
    hubs: HotKeys

    @classmethod
    def build(
        cls, edges: DataFrame, long_list_users: DataFrame, hubs: HotKeys
    ) -> FriendLists:
        """Build lists from ``edges``, given ``find_long_lists`` of those edges or any superset."""
        edges_with_parts = hubs.join(edges, long_list_users, "user_id", "left").fillna(
            {"parts": 1}
        )
        chunk_id = F.pmod(F.xxhash64("friend_id"), "parts").alias("part")
        grouped = edges_with_parts.groupBy("user_id", "parts", chunk_id)
        chunks = grouped.agg(F.collect_set("friend_id").alias("friends"))
        return cls(chunks, long_list_users, hubs)

    def saved(self) -> FriendLists:
        """Return a materialized copy, for callers that read the lists more than once."""
        return replace(self, chunks=materialize(self.chunks))

    def including_owners(self) -> FriendLists:
        """Add each user to their own list once, for use with ``send``. Assumes no self-loops."""
        owner = F.array("user_id")
        with_owner = F.when(F.col("parts") == 1, F.concat("friends", owner))
        chunks = self.chunks.withColumn(
            "friends", with_owner.otherwise(F.col("friends"))
        )
        return replace(
            self, chunks=union_by_name(chunks, self.long.withColumn("friends", owner))
        )

    def links(self) -> DataFrame:
        """Return the distinct ``user_id, friend_id`` edges without an extra shuffle."""
        return to_edges(self.chunks)

    def sizes(self, alias: str) -> DataFrame:
        """Return ``user_id`` and the length of each non-empty list."""
        return self.chunks.groupBy("user_id").agg(F.sum(F.size("friends")).alias(alias))

    def bounded_rows(self) -> DataFrame:
        """Return ``user_id`` and sorted ``friends``, with long lists split across several rows."""
        return self.chunks.select("user_id", F.sort_array("friends").alias("friends"))

    def single_rows(self) -> DataFrame:
        """Return ``user_id`` and sorted ``friends`` with exactly one row per user.

        Use this only for output formats that require it, since each row must fit in one task. The
        chunks of a long list are deduplicated in parallel and shuffled only to be concatenated.
        """
        short_lists = self._short_lists("user_id", "friends")
        long_chunks = self.chunks.filter(F.col("parts") > 1).groupBy("user_id")
        long_lists = long_chunks.agg(
            F.flatten(F.collect_list("friends")).alias("friends")
        )
        return short_lists.unionByName(long_lists).withColumn(
            "friends", F.sort_array("friends")
        )

    def with_short_list(self, df: DataFrame, user_column: str, alias: str) -> DataFrame:
        """Add the friend list of ``user_column`` as an array, which is empty for a long list."""
        joined = self.hubs.join(
            df, self._short_lists(user_column, alias), user_column, "left"
        )
        return joined.withColumn(alias, F.coalesce(alias, F.array()))

    def send(
        self, user_df: DataFrame, how: str = "inner", row_bound: int | None = None
    ) -> DataFrame:
        """Fan out each row of ``user_df`` to every id in that user's friend list.

        In the result, ``user_id`` is the receiver and ``friend_id`` the sender. With a ``left``
        join, users missing from ``user_df`` send nulls. Joining on chunks rather than individual
        edges shuffles several times fewer rows.
        """
        joined = self.hubs.join(
            self.chunks.drop("parts"), user_df, "user_id", how, row_bound
        )
        return joined.select(
            F.explode("friends").alias("user_id"),
            F.col("user_id").alias("friend_id"),
            *columns_except(user_df, ["user_id"]),
        )

    def overlap_of_friends(self) -> ListIntersection:
        """Intersect the lists of every pair of distinct users who link to each other."""
        near, far = F.col("near"), F.col("far")
        short_pairs = self._short_lists("near", "friends").withColumn(
            "far", F.explode("friends")
        )
        long_list_users = self.long.toDF("far", "far_parts")
        short_pairs = self.hubs.join(
            short_pairs.filter(near < far), long_list_users, "far", "left_anti"
        )
        short_pairs = self.with_short_list(short_pairs, "far", "far_friends")
        short_pairs = short_pairs.filter(F.array_contains("far_friends", near))

        edges = self.chunks.select("user_id", "parts", F.explode("friends"))
        long_pairs = self.hubs.join(
            edges.toDF("near", "parts", "far"), long_list_users, "far"
        )
        near_parts = F.col("parts")
        far_parts = F.col("far_parts")
        long_pairs = long_pairs.filter(
            (near_parts < far_parts) | ((near_parts == far_parts) & (near < far))
        )
        long_pairs = long_pairs.join(self._long_links("near"), ["far", "near"])

        pair_columns = canonical_pair_columns("near", "far")
        return self._intersect(
            PAIR_COLUMNS,
            short_pairs.select("*", *pair_columns),
            long_pairs.select("near", "far", *pair_columns),
        )

    def overlap(self, pairs: DataFrame) -> ListIntersection:
        """Intersect the lists of the given distinct ``user_a, user_b`` pairs, friends or not.

        All rows and columns of ``pairs`` are preserved; a missing list is treated as empty.
        ``pairs`` is read more than once, so materialize it first if it is expensive to compute.
        """
        pairs_with_parts = self._with_parts(pairs, "user_a", "parts_a")
        pairs_with_parts = self._with_parts(pairs_with_parts, "user_b", "parts_b")
        both_short = F.greatest("parts_a", "parts_b") == 1
        short_pairs = self.with_short_list(
            pairs_with_parts.filter(both_short), "user_a", "friends"
        )
        short_pairs = self.with_short_list(short_pairs, "user_b", "far_friends")
        long_pairs = pairs_with_parts.filter(~both_short).select(
            *pairs.columns, *orient_by_size("parts_a", "parts_b")
        )
        intersection = self._intersect(pairs.columns, short_pairs, long_pairs)
        # A near user without a list produces no probes, but the pair still needs an output row.
        return replace(
            intersection,
            probed=union_by_name(
                intersection.probed, long_pairs.select(*pairs.columns)
            ),
        )

    def _intersect(
        self, keys: list[str], short_pairs: DataFrame, long_pairs: DataFrame
    ) -> ListIntersection:
        mutual_friends = F.array_intersect("friends", "far_friends").alias(
            "mutual_friends"
        )
        near_chunks = self.chunks.select(
            F.col("user_id").alias("near"), "part", "friends"
        )
        probes = self.hubs.join(near_chunks, long_pairs, "near")
        probes = probes.select(*keys, "far", F.explode("friends").alias("probe"))
        far_edges = self._long_links("probe").withColumn("mutual_id", F.col("probe"))
        probed = self.hubs.join(probes, far_edges, ["far", "probe"], "left")
        return ListIntersection(
            keys,
            short_pairs.select(*keys, mutual_friends),
            probed.select(*keys, "mutual_id"),
        )

    def _with_parts(self, df: DataFrame, user_column: str, alias: str) -> DataFrame:
        return self.hubs.join(
            df, self.long.toDF(user_column, alias), user_column, "left"
        ).fillna({alias: 1})

    def _short_lists(self, user_column: str, list_column: str) -> DataFrame:
        return (
            self.chunks.filter(F.col("parts") == 1)
            .select("user_id", "friends")
            .toDF(user_column, list_column)
        )

    def _long_links(self, friend_column: str) -> DataFrame:
        return to_edges(self.chunks.filter(F.col("parts") > 1)).toDF(
            "far", friend_column
        )
