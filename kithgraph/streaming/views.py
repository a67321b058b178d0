"""Streaming jobs that incrementally maintain materialized views. Late data is never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithgraph.maintenance.ages import FriendAges
from kithgraph.maintenance.mutual import MutualLists
from kithgraph.maintenance.top_pairs import TopPairs
from kithgraph.maintenance.views import FriendCounts
from kithgraph.operators.edges import to_edges
from kithgraph.operators.graph import Graph
from kithgraph.operators.lookups import LookupIndex
from kithgraph.sources.exports import (
    parse_adjacency_lines,
    rejected,
    filter_valid_lines,
)
from kithgraph.sources.files import Folder
from kithgraph.sources.versioned import BatchLog
from kithgraph.streaming.job import StreamJob


class MutualFriendStream(StreamJob):
    """Maintain the mutual friends of every friend pair from a stream of adjacency text files.

    Later lines for a user extend that user's friend list. Invalid lines are written to
    ``quarantine`` with the rejection reason.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._view = MutualLists(folder)
        self.quarantine = BatchLog(
            folder / "quarantine", "file STRING, reason STRING, line STRING"
        )

    def result(self) -> DataFrame:
        return self._view.table.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_adjacency_lines(
            stream.withColumn("file", F.col("_metadata.file_path"))
        )
        line_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
        parsed = parsed.withColumn("line", line_if_rejected)
        return {"mutual_friends": self._for_each_batch(parsed, self._apply)}

    def _apply(self, parsed: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(batch_id, rejected(parsed))
        self._view.add_links(to_edges(filter_valid_lines(parsed)))


class FriendCountStream(StreamJob):
    """Maintain the list size and friend count of every user who appears in the friend events."""

    def __init__(self, folder: Folder, timed_edges: DataFrame):
        super().__init__(folder)
        self._view = FriendCounts(folder)
        self._view.start(timed_edges)

    def result(self) -> DataFrame:
        return self._view.table.read().filter("is_active").drop("is_active")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"friend_counts": self._for_each_batch(stream, self._apply)}

    def _apply(self, events: DataFrame, _batch_id: int) -> None:
        self._view.apply_events(events)


class TopPairStream(StreamJob):
    """Write the top ``k`` pairs by mutual friend count to ``published`` after each batch."""

    def __init__(self, folder: Folder, timed_edges: DataFrame, k: int = 10):
        super().__init__(folder)
        self._view = TopPairs(folder, k)
        self._view.start(timed_edges)
        schema = "position BIGINT, user_a BIGINT, user_b BIGINT, mutual_count BIGINT"
        self.published = BatchLog(folder / "top_pairs", schema)

    def result(self) -> DataFrame:
        latest_version = self.published.version
        return (
            self.published.batch(latest_version)
            if latest_version >= 0
            else self._view.best()
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"top_pairs": self._for_each_batch(stream, self._apply)}

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        self._view.apply_events(events)
        self.published.commit(batch_id, self._view.best())


class FriendAgeStream(StreamJob):
    """Maintain each living, listed user's address and average friend age from profile updates."""

    def __init__(
        self, folder: Folder, timed_edges: DataFrame, profiles: DataFrame, as_of: date
    ):
        super().__init__(folder)
        self._view = FriendAges(folder, as_of)
        self._view.start(timed_edges, profiles)

    def result(self) -> DataFrame:
        return self._view.ranking()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"friend_ages": self._for_each_batch(stream, self._apply)}

    def _apply(self, updates: DataFrame, _batch_id: int) -> None:
        self._view.apply_updates(updates)


class RequestStream(StreamJob):
    """Answer a stream of mutual-friend lookup requests against a static graph."""

    def __init__(self, folder: Folder, graph: Graph, profiles: DataFrame):
        super().__init__(folder)
        self._index = LookupIndex(folder / "index", graph, profiles)
        schema = "request_id BIGINT, user_a BIGINT, user_b BIGINT, profiles STRING"
        self._answers = BatchLog(folder / "answers", schema)

    def result(self) -> DataFrame:
        return self._answers.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"answers": self._for_each_batch(stream, self._answer)}

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        self._answers.commit(batch_id, self._index.answers(requests))
