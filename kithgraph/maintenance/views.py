"""Materialized views over the link table, maintained incrementally from its changes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.links import LinkTable
from kithgraph.operators.audits import reciprocity_counts
from kithgraph.operators.edges import (
    LINK_COLUMNS,
    to_bidirectional_edges,
    drop_self_loops,
    stack_user_ids,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.sources.files import Folder
from kithgraph.sources.versioned import KeyedTable


class LinkView(ABC):
    """A materialized view whose ``table`` has one version per version of its own ``links``."""

    def __init__(self, folder: Folder, name: str, schema: str, keys: list[str]):
        self.links = LinkTable(folder)
        self.table = KeyedTable(folder / name, schema, keys)

    def start(self, timed_edges: DataFrame) -> None:
        """Write the initial links and compute the view, unless a previous run already did.

        Timestamps are dropped: no view depends on them, and they would double the table's size.
        """
        self.links.start(timed_edges, dated=False)
        self._catch_up()

    def apply_events(self, events: DataFrame) -> None:
        """Merge a batch of friend events and refresh the view."""
        self.links.merge_events(events)
        self._catch_up()

    def add_links(self, edges: DataFrame) -> None:
        """Add a batch of links and refresh the view."""
        self.links.add_links(edges)
        self._catch_up()

    def _catch_up(self) -> None:
        for version in range(self.table.version + 1, self.links.table.version + 1):
            if version == 0:
                self.table.commit(0, self._compute(Graph(self.links.links(0))))
            else:
                self.table.commit(version, self._changed_rows(version))

    @abstractmethod
    def _compute(self, graph: Graph) -> DataFrame:
        """Compute the full view for ``graph``, whose edges are already deduplicated."""

    @abstractmethod
    def _changed_rows(self, version: int) -> DataFrame:
        """Return the rows to upsert or delete for one version of the link table."""


class ListSizes(LinkView):
    """Materialized view of the ``size`` of each user's friend list."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder, "list_sizes", "user_id BIGINT, size BIGINT", ["user_id"]
        )

    def _compute(self, graph: Graph) -> DataFrame:
        return graph.edges.groupBy("user_id").agg(F.count("*").alias("size"))

    def _changed_rows(self, version: int) -> DataFrame:
        size_deltas = self.links.flips(version).select(
            "user_id", F.col("flip").alias("size")
        )
        return self.table.plus(size_deltas, ["size"])


class FriendCounts(LinkView):
    """Materialized view of outgoing and reciprocated link counts per user, excluding self-loops.

    ``is_active`` marks the users referenced by at least one event.
    """

    def __init__(self, folder: Folder):
        schema = (
            "user_id BIGINT, lists_count BIGINT, friend_count BIGINT, is_active BOOLEAN"
        )
        super().__init__(folder, "friend_counts", schema, ["user_id"])

    def _compute(self, graph: Graph) -> DataFrame:
        counts = reciprocity_counts(graph).toDF(
            "user_id", "lists_count", "friend_count"
        )
        return counts.withColumn("is_active", F.lit(False))

    def _changed_rows(self, version: int) -> DataFrame:
        affected_users = stack_user_ids(self.links.table.changes(version), LINK_COLUMNS)
        link_deltas = drop_self_loops(self.links.flips(version))
        friendship_deltas = to_bidirectional_edges(self.links.friendship_flips(version))
        increments = union_by_name(
            affected_users,
            link_deltas.select("user_id", F.col("flip").alias("lists_count")),
            friendship_deltas.select("user_id", F.col("flip").alias("friend_count")),
        )
        counts = self.table.plus(
            increments, ["lists_count", "friend_count"], keys=affected_users
        )
        return counts.withColumn("is_active", F.lit(True))
