"""Jobs that process logged user-pair lookup requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import lookups, point_in_time
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset


def answer_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all mutual friend lookups in one batch, with a reason for each unresolved request."""
    tables = Dataset(spark, data_dir)
    graph = Graph(tables["friend_edges"])
    return lookups.answer_requests(graph, tables["profiles"], tables["pair_requests"])


def mutual_counts_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time mutual friend count as of each request's timestamp."""
    tables = Dataset(spark, data_dir)
    graph = Graph(tables["friend_edges"])
    events = tables["friend_events"]
    return point_in_time.compute_mutual_counts_as_of(
        graph, events, tables["pair_requests"]
    )


def request_connection_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested pair's degree of separation (up to three hops) and connecting users."""
    tables = Dataset(spark, data_dir)
    return lookups.compute_connection_degrees(
        Graph(tables["friend_edges"]), tables["pair_requests"]
    )


def requested_friend_lists(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the stored friend lists of all requested users, enriched with friend profile data."""
    tables = Dataset(spark, data_dir)
    graph = Graph.from_lists(tables["friend_lists"])
    return lookups.get_requested_lists(
        graph, tables["profiles"], tables["pair_requests"], as_of
    )
