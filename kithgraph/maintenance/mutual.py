"""Incrementally maintained mutual-friend views that update only the affected pairs.

Two kinds of change matter, and each reduces to a set intersection:

* A link from a user to an id is added or removed. This affects the user's pairs with everyone who
  is both in the *user's friend list* and among the *id's listers* (the users who list that id).
* Two users become friends. Their mutual friends are the ids in *both friend lists*.

The smaller set is looked up in the larger one, so a change to a high-degree user does not fan out
to all of that user's pairs.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.views import LinkView
from kithgraph.operators.edges import (
    PAIR_COLUMNS,
    stack_user_ids,
    canonical_pair_columns,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.list_blocks import AdjacencyBlocks
from kithgraph.operators.lists import ListIntersection
from kithgraph.operators.mutual import mutual_counts, mutual_friends
from kithgraph.operators.sieve import apply_bloom_filter
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize
from kithgraph.sources.versioned import IS_REMOVED


def _mutual_friend_deltas(
    lists_and_listers: AdjacencyBlocks, link_deltas: DataFrame
) -> DataFrame:
    """Return ``user_a, user_b, mutual_id, flip`` for each mutual friend added or removed.

    The rows are valid only for pairs that are friends both before and after the changes. The
    listers include everyone who lists an id before or after the changes, so a pair appears twice if
    both users' links to that id change: equal deltas count once, and opposite deltas cancel out.
    """
    matches = lists_and_listers.overlap(
        link_deltas.toDF(*PAIR_COLUMNS, "flip")
    ).members()
    per_id = matches.select(
        *canonical_pair_columns("user_a", "mutual_id"), "user_b", "flip"
    )
    per_id = per_id.toDF(*PAIR_COLUMNS, "mutual_id", "flip").groupBy(
        *PAIR_COLUMNS, "mutual_id"
    )
    return per_id.agg(F.signum(F.sum("flip")).cast("int").alias("flip")).filter(
        F.col("flip") != 0
    )


class _MutualView(LinkView):
    """Base class for views with one value per friend pair, updated as mutual friends change.

    Each batch reads the lists and listers of the users it references and writes the affected pairs.
    Unless ``index_listers`` is false, a reverse index is maintained so that listers can be looked
    up without a full scan. The index pays off for many small batches, but not for one large batch.
    """

    _column: str
    _column_type: str

    def __init__(self, folder: Folder, index_listers: bool = True):
        schema = f"user_a BIGINT, user_b BIGINT, {self._column} {self._column_type}"
        super().__init__(folder, "pairs", schema, PAIR_COLUMNS)
        self._index_listers = index_listers

    def _catch_up(self) -> None:
        if self._index_listers:
            self.links.index_listers()
        super()._catch_up()

    def _changed_rows(self, version: int) -> DataFrame:
        delta = F.col("flip")
        link_deltas = self.links.flips(version)
        friendship_deltas = materialize(self.links.friendship_flips(version))
        new_pairs = friendship_deltas.filter(delta > 0).select(*PAIR_COLUMNS)
        user_ids = union_by_name(
            link_deltas.select("user_id"), stack_user_ids(new_pairs, PAIR_COLUMNS)
        )
        lists = apply_bloom_filter(
            self.links.weighted(version, user_ids), user_ids, saved=True
        )
        friend_ids = link_deltas.select("friend_id")
        incoming_links = apply_bloom_filter(
            self.links.weighted(version - 1, friend_ids), friend_ids, saved=True
        )
        listers = incoming_links.union(link_deltas.filter(delta > 0)).toDF(
            "friend_id", "user_id", "weight"
        )
        hot_keys = HotKeys.find(union_by_name(lists, listers), "user_id")

        per_pair = _mutual_friend_deltas(
            AdjacencyBlocks.of(hot_keys, lists, listers), link_deltas
        ).groupBy(*PAIR_COLUMNS)
        gained = self._gather(delta > 0).alias("gained")
        lost = self._gather(delta < 0).alias("lost")
        affected_pairs = materialize(
            per_pair.agg(gained, lost).join(
                friendship_deltas, PAIR_COLUMNS, "left_anti"
            )
        )
        existing_pairs = affected_pairs.join(
            self.table.lookup(affected_pairs), PAIR_COLUMNS
        )
        return union_by_name(
            existing_pairs.select(*PAIR_COLUMNS, self._revised().alias(self._column)),
            self._value(AdjacencyBlocks.of(hot_keys, lists).overlap(new_pairs)),
            friendship_deltas.filter(delta < 0).select(
                *PAIR_COLUMNS, F.lit(True).alias(IS_REMOVED)
            ),
        )

    @abstractmethod
    def _value(self, intersection: ListIntersection) -> DataFrame:
        """Compute the view's value for each pair in ``intersection``."""

    @abstractmethod
    def _gather(self, condition: Column) -> Column:
        """Aggregate a pair's ``mutual_id`` rows matching ``condition`` into the value's type."""

    @abstractmethod
    def _revised(self) -> Column:
        """Return the pair's stored value with the ``gained`` and ``lost`` deltas applied."""


class MutualCounts(_MutualView):
    """Materialized view of ``mutual_count`` for every friend pair."""

    _column, _column_type = "mutual_count", "BIGINT"

    def _compute(self, graph: Graph) -> DataFrame:
        return mutual_counts(graph)

    def _value(self, intersection: ListIntersection) -> DataFrame:
        return intersection.counts()

    def _gather(self, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("flip")).otherwise(0))

    def _revised(self) -> Column:
        return F.col("mutual_count") + F.col("gained") - F.abs("lost")


class MutualLists(_MutualView):
    """Materialized view of the ``mutual_friends`` array, sorted ascending, for each friend pair."""

    _column, _column_type = "mutual_friends", "ARRAY<BIGINT>"

    def _compute(self, graph: Graph) -> DataFrame:
        return mutual_friends(graph)

    def _value(self, intersection: ListIntersection) -> DataFrame:
        return intersection.arrays()

    def _gather(self, condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("mutual_id"))))

    def _revised(self) -> Column:
        return F.sort_array(
            F.concat(F.array_except("mutual_friends", "lost"), "gained")
        )
