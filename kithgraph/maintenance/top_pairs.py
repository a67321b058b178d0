"""Top-k pairs by mutual friend count, maintained incrementally from the changed friend lists.

A buffer (the *reserve*) stores several times ``k`` top pairs and includes every pair ranked at or
above its last row, the cutoff. A pair's count changes only if one of its lists changes, and it can
reach the cutoff only if both lists are long enough. A full recompute is needed only when the buffer
drops below ``k`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.views import ListSizes
from kithgraph.operators.edges import LINK_COLUMNS, PAIR_COLUMNS, stack_user_ids
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.mutual import mutual_counts, top_pairs, top_pairs_by_list_size
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize, materialize_with_count
from kithgraph.sources.versioned import BatchLog

_RESERVE_PER_TOP_PAIR = 4


class TopPairs(ListSizes):
    """The top ``k`` pairs, stored alongside the links and list sizes they are derived from."""

    def __init__(self, folder: Folder, k: int):
        super().__init__(folder)
        self._k = k
        self._reserve_size = k * _RESERVE_PER_TOP_PAIR
        schema = "position BIGINT, user_a BIGINT, user_b BIGINT, mutual_count BIGINT"
        self._reserve = BatchLog(folder / "reserve", schema)

    def best(self) -> DataFrame:
        """Return ``position, user_a, user_b, mutual_count`` for the current top ``k`` pairs."""
        return self._reserve.batch(self._reserve.version).filter(
            F.col("position") <= self._k
        )

    def _catch_up(self) -> None:
        super()._catch_up()
        for version in range(self._reserve.version + 1, self.table.version + 1):
            buffer, pair_count = self._revised(version) if version else (None, 0)
            if pair_count < self._k:
                graph = Graph(self.links.links(version))
                sizes = self.table.read(version)
                buffer = top_pairs_by_list_size(graph, sizes, self._reserve_size)
            self._reserve.commit(version, buffer)

    def _revised(self, version: int) -> tuple[DataFrame, int]:
        """Return the top pairs now ranked at or above the previous cutoff, and their count."""
        previous = self._reserve.batch(version - 1)
        cutoff = previous.orderBy(F.desc("position")).first()
        if cutoff is None:
            return previous, 0

        def filter_by_list_size(users: DataFrame) -> DataFrame:
            sizes = self.table.lookup_where(
                users, F.col("size") >= cutoff.mutual_count, version
            )
            return materialize(sizes.select("user_id"))

        def read_lists(users: DataFrame) -> DataFrame:
            return materialize(self.links.links(version, users).select(*LINK_COLUMNS))

        changed_users = self.links.flips(version).select("user_id")
        candidate_users = filter_by_list_size(changed_users)
        changed_lists = read_lists(candidate_users)
        neighbors = filter_by_list_size(
            changed_lists.select("friend_id").toDF("user_id")
        )
        neighbor_lists = read_lists(
            neighbors.join(candidate_users, "user_id", "left_anti")
        )
        recomputed = mutual_counts(Graph(union_by_name(changed_lists, neighbor_lists)))
        buffered_users = F.broadcast(stack_user_ids(previous, PAIR_COLUMNS))
        stale_users = materialize(
            changed_users.join(buffered_users, "user_id", "left_semi").distinct()
        )
        for user_column in PAIR_COLUMNS:
            previous = previous.join(
                stale_users.toDF(user_column), user_column, "left_anti"
            )
        pairs = union_by_name(previous.drop("position"), recomputed).distinct()
        sort_key = F.array(-F.col("mutual_count"), *PAIR_COLUMNS)
        cutoff_key = F.lit([-cutoff.mutual_count, cutoff.user_a, cutoff.user_b]).cast(
            "array<bigint>"
        )
        return materialize_with_count(
            top_pairs(pairs.filter(sort_key <= cutoff_key), self._reserve_size)
        )
