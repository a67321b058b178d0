"""Batch lookups for pairs of users.

Requests are deduplicated so that each distinct pair is computed once, and only the friend lists
of the requested users are indexed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_millis
from kithgraph.functions.text import address, name_city
from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    canonical_pairs,
    is_friendship,
    stack_user_ids,
    canonical_pair_columns,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.lists import orient_by_size
from kithgraph.operators.mutual import collect_profiles, join_mutual_profiles
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize, materialize_with_metrics
from kithgraph.sources.versioned import KeyedTable


class PairLookups:
    """Validated and deduplicated lookup requests, each naming two users in either order.

    ``valid`` holds the rows with two different ids, normalized to ``user_a < user_b``, and
    ``invalid`` holds the remaining rows, unchanged. ``pairs`` holds the distinct valid pairs, and
    ``counted_pairs`` adds their request count as ``times_asked``.
    """

    def __init__(self, rows: DataFrame, one: str = "user_a", other: str = "user_b"):
        is_valid = (F.col(one) != F.col(other)).eqNullSafe(True)
        self.valid = rows.filter(is_valid).withColumns(
            dict(zip(PAIR_COLUMNS, canonical_pair_columns(one, other)))
        )
        self.invalid = rows.filter(~is_valid)
        self.counted_pairs, metrics = materialize_with_metrics(
            self.valid.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("times_asked")),
            asked=F.zeroifnull(F.sum("times_asked")),
        )
        self.pairs = self.counted_pairs.select(*PAIR_COLUMNS)
        self._often_asked = HotKeys.find(
            self.valid, *PAIR_COLUMNS, row_count=metrics["asked"]
        )

    def prepare(self, graph: Graph) -> Graph:
        """Return the graph with frequently requested users added to its hubs."""
        return (
            Graph(graph.edges, self._often_asked | graph.hubs)
            if self._often_asked
            else graph
        )

    def with_answers(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join per-pair ``results`` to the valid rows."""
        return self._often_asked.join(self.valid, results, PAIR_COLUMNS, how)


def _filter_friend_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return the ``pairs`` whose users list each other, filtering links before aggregating."""
    links = graph.hubs.join(
        graph.edges.select("*", *canonical_pair_columns()),
        pairs,
        PAIR_COLUMNS,
        "left_semi",
    )
    return materialize(
        canonical_pairs(links.drop(*PAIR_COLUMNS))
        .filter(is_friendship())
        .select(*PAIR_COLUMNS)
    )


class LookupIndex:
    """A graph's links and profiles, persisted by user id to serve repeated request batches.

    The tables are written once and reused when the index is reopened on the same ``folder``.
    """

    def __init__(self, folder: Folder, graph: Graph, profiles: DataFrame):
        self._links = KeyedTable(
            folder / "links", "user_id BIGINT, friend_id BIGINT", LINK_COLUMNS
        )
        profile_schema = "user_id BIGINT, name STRING, city STRING"
        self._profiles = KeyedTable(folder / "profiles", profile_schema, ["user_id"])
        self._links.commit(0, graph.links)
        self._profiles.commit(0, profiles)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, user_a, user_b, profiles`` for friends with a mutual friend."""
        lookups = PairLookups(requests)
        graph = lookups.prepare(
            Graph(self._links.lookup(stack_user_ids(lookups.pairs, PAIR_COLUMNS)))
        )
        friend_pairs = _filter_friend_pairs(graph, lookups.pairs)
        mutuals = materialize(
            graph.lists_of(friend_pairs, PAIR_COLUMNS)
            .lists.overlap(friend_pairs)
            .members()
        )
        profiles = self._profiles.lookup(stack_user_ids(mutuals, ["mutual_id"]))
        results = collect_profiles(join_mutual_profiles(graph, mutuals, profiles))
        return lookups.with_answers(results, "inner").select(
            "request_id", *PAIR_COLUMNS, "profiles"
        )


def answer_requests(
    graph: Graph, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request with its status and the names and cities of any mutual friends.

    ``status`` is ``invalid``, ``not_friends``, ``no_mutual`` or ``ok``.
    """
    lookups = PairLookups(requests)
    graph = lookups.prepare(graph)
    friend_pairs = _filter_friend_pairs(graph, lookups.pairs)
    overlap = graph.lists_of(friend_pairs, PAIR_COLUMNS).lists.overlap(friend_pairs)
    mutual_profiles = collect_profiles(
        join_mutual_profiles(graph, overlap.members(), profiles)
    )
    results = friend_pairs.join(mutual_profiles, PAIR_COLUMNS, "left")
    status = (
        F.when(F.col("mutual_count") > 0, "ok")
        .when(F.col("mutual_count") == 0, "no_mutual")
        .otherwise("not_friends")
    )
    responses = lookups.with_answers(results.fillna({"mutual_count": 0}))
    return union_by_name(
        responses.select(
            "request_id", status.alias("status"), "mutual_count", "profiles"
        ),
        lookups.invalid.select("request_id", F.lit("invalid").alias("status")),
    )


def _filter_three_hop_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``pairs`` where a friend of the lower-degree user shares a friend with the other."""
    with_degrees = graph.attach_both(pairs, graph.degrees)
    endpoints = with_degrees.select(
        *orient_by_size("friend_count_a", "friend_count_b")
    ).toDF("user_id", "far")
    first_hops = graph.hubs.join_many(graph.ties, materialize(endpoints), ["user_id"])
    first_hops = PairLookups(materialize(first_hops), "friend_id", "far")
    connected = (
        graph.confirmed_lists.overlap(first_hops.pairs)
        .counts()
        .filter(F.col("mutual_count") > 0)
    )
    return (
        first_hops.with_answers(connected, "left_semi")
        .select(*canonical_pair_columns("user_id", "far"))
        .distinct()
    )


def compute_connection_degrees(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return each request's shortest path length, up to 3 hops, with an introducer at 2 hops.

    ``degree`` is 0 for equal ids and null if there is no such path. ``introducer_id`` is the
    smallest mutual friend id.
    """
    lookups = PairLookups(requests)
    graph = lookups.prepare(graph)
    direct = graph.friendships.join(
        lookups.pairs, PAIR_COLUMNS, "left_semi"
    ).withColumn("degree", F.lit(1))
    indirect = materialize(lookups.pairs.join(direct, PAIR_COLUMNS, "left_anti"))
    introducers = materialize(
        graph.confirmed_lists.overlap(indirect).smallest("introducer_id")
    )
    has_introducer = F.col("introducer_id").isNotNull()
    two_hop = introducers.filter(has_introducer).withColumn("degree", F.lit(2))
    three_hop = _filter_three_hop_pairs(
        graph, introducers.filter(~has_introducer)
    ).withColumn("degree", F.lit(3))
    responses = lookups.with_answers(union_by_name(direct, two_hop, three_hop))

    self_degree = F.when(F.col("user_a") == F.col("user_b"), 0).alias("degree")
    return union_by_name(
        responses.select("request_id", "degree", "introducer_id"),
        lookups.invalid.select("request_id", self_degree),
    )


def get_requested_lists(
    graph: Graph, profiles: DataFrame, requests: DataFrame, as_of: date
) -> DataFrame:
    """Return the friend list of every user in ``requests``, with one row per friend.

    ``name_city`` and ``address`` are null for a friend without a profile, and ``age_ms`` is 0
    for a friend of unknown age.
    """
    links = graph.lists_of(requests, PAIR_COLUMNS).links
    details = profiles.select(
        "user_id", name_city(), address(), age_millis(as_of).alias("age_ms")
    )
    enriched = graph.attach(links, details, "friend_id", "left").fillna({"age_ms": 0})
    return enriched.select(*LINK_COLUMNS, "name_city", "address", "age_ms")
