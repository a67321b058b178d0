"""Skew handling spreads hot keys across tasks without changing results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithgraph import Graph, mutual_counts, mutual_friends, top_mutual_pairs
from kithgraph.operators.ordering import GroupedWindow, with_position
from kithgraph.operators.point_in_time import compute_mutual_counts_as_of
from kithgraph.operators.similarity import find_similar_lists
from kithgraph.operators.skew import HotKeys, broadcast_if_small
from kithgraph.operators.suggestions import suggest_friends
from kithgraph.operators.triangles import find_triangles
from kithgraph.session import HOT_KEY_ROWS, LIST_LIMIT, session_settings
from tests.brute_force import build_friend_sets, lists_of, list_friend_pairs
from tests.support import (
    to_bidirectional_links,
    create_df,
    create_graph,
    rows_of,
    task_totals,
)

_EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _create_skewed_df(spark, row_count):
    key = F.when(F.col("id") % 3 == 0, 2**40).when(F.col("id") > 1, F.col("id"))
    return spark.range(row_count, numPartitions=30).withColumn("key", key)


@pytest.mark.parametrize(
    "beside",
    [["id"], ["array(id) AS friends"], []],
    ids=["numbers", "lists", "key_only"],
)
def test_hot_key_is_spread_evenly_across_partitions(spark, beside):
    skewed_df = _create_skewed_df(spark, 90_000).selectExpr("key", *beside)
    with session_settings(spark, {**_EIGHT_PARTITIONS_CONF, HOT_KEY_ROWS: "1000"}):
        hot_keys = HotKeys.find(skewed_df, "key")
        joined_df = hot_keys.join(skewed_df, skewed_df.select("key").distinct(), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert list(hot_keys.task_counts) == [2**40]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = _create_skewed_df(spark, 30)
    lookup_rows = [(2**40, 1), (2**40, 2), (4, 3), (5, 4), (None, 5)]
    lookup_df = create_df(spark, lookup_rows, "key BIGINT, n BIGINT")
    salted_df = HotKeys({2**40: 5, 4: 2, 7: 3}).join(skewed_df, lookup_df, "key", how)
    assert rows_of(salted_df) == rows_of(skewed_df.join(lookup_df, "key", how))


def test_salted_join_rejects_join_types_that_would_duplicate_right_rows(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        HotKeys().join(spark.range(1), spark.range(1), "id", "full")


def test_broadcasts_only_when_row_count_is_small(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, 3) is not df
    assert broadcast_if_small(df, 10**9) is df


@pytest.mark.parametrize(
    "hot", [HotKeys(), HotKeys({0: 4})], ids=["plain", "in_stretches"]
)
def test_running_aggregates_carry_across_range_buckets(spark, hot):
    rows = [
        (step % 3, step, None if step % 40 < 15 else step * 37 % 23)
        for step in range(120)
    ]
    window = GroupedWindow(["key"], ["step"], F.floor(F.col("step") / 10), hot)
    df = create_df(spark, rows, "key BIGINT, step BIGINT, value BIGINT")
    df = window.sum_before(df, F.col("value"), "total")
    df = window.max_before(df, F.col("value"), "greatest")

    prior_values, expected = defaultdict(list), []
    for key, step, value in rows:
        expected.append(
            (
                key,
                step,
                value,
                sum(prior_values[key]),
                max(prior_values[key], default=None),
            )
        )
        prior_values[key] += [] if value is None else [value]
    assert rows_of(df) == sorted(expected)


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("score", F.least(F.col("id") % 7, F.lit(2)))
    with session_settings(spark, _EIGHT_PARTITIONS_CONF):
        actual = rows_of(with_position(df, [F.desc("score"), "id"]).drop("score"))
    assert actual == list(
        enumerate(sorted(range(1000), key=lambda n: -min(n % 7, 2)), 1)
    )


_USER_ID_STRATEGY = st.integers(-2, 6)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    links=st.lists(st.tuples(_USER_ID_STRATEGY, _USER_ID_STRATEGY), min_size=25),
    limit=st.integers(1, 6),
)
def test_overlaps_match_set_intersections_for_any_chunk_size(spark, links, limit):
    friend_lists = defaultdict(set, lists_of(links))
    requested_pairs = [(a, b) for a in range(-3, 8) for b in range(-3, 8) if a != b]
    with session_settings(spark, {LIST_LIMIT: str(limit), HOT_KEY_ROWS: "6"}):
        graph = create_graph(spark, [*links, (0, None)])
        mutual_df = mutual_friends(graph)
        overlap_df = graph.lists.overlap(
            create_df(spark, requested_pairs, "user_a BIGINT, user_b BIGINT")
        ).arrays()
        for actual_df, pairs in (
            (mutual_df, list_friend_pairs(build_friend_sets(links))),
            (overlap_df, requested_pairs),
        ):
            assert rows_of(actual_df) == [
                (a, b, sorted(friend_lists[a] & friend_lists[b]))
                for a, b in sorted(pairs)
            ]


def test_three_hubs_do_not_cause_quadratic_work(spark):
    """Enumerating all pairs of the hubs' 50,000 neighbors would produce billions of rows and hang."""
    neighbor_count, hubs = 50_000, [-3, -2, -1]
    pairs_df = spark.range(-2, neighbor_count).select(
        F.explode(F.lit(hubs).cast("array<bigint>")), "id"
    )
    pairs_df = pairs_df.toDF("user_a", "user_b").filter(
        F.col("user_a") < F.col("user_b")
    )
    with session_settings(spark, {HOT_KEY_ROWS: "20000"}):
        graph = Graph.from_friendships(pairs_df)
        counts = rows_of(mutual_counts(graph).groupBy("mutual_count").count())
        assert counts == [(2, 3 * neighbor_count), (neighbor_count + 1, 3)]
        assert graph.lists.chunks.agg(F.max(F.size("friends"))).first()[0] < 2 * 256
        assert find_triangles(graph).count() == 3 * neighbor_count + 1
        suggestion_stats_df = suggest_friends(graph).agg(
            F.count("*"), F.max("candidate_id")
        )
        assert suggestion_stats_df.first() == (10 * neighbor_count, 10)


def _make_two_hub_network(user_count):
    """Return links connecting each user to two hubs and two popular users (about 300 friends each)."""
    rng = random.Random(0)
    popular_users = range(-3, -3 - user_count // 150, -1)
    friend_lists = {
        user: [-1, -2, *rng.sample(popular_users, 2)] for user in range(user_count)
    }
    pairs = [
        (user, friend) for user, friends in friend_lists.items() for friend in friends
    ]
    return to_bidirectional_links(
        pairs + [(hub, user) for hub in (-1, -2) for user in popular_users]
    )


def test_suggestions_with_two_hubs_match_brute_force(spark):
    friend_sets = build_friend_sets(_make_two_hub_network(1500))
    expected = []
    for user, friends in friend_sets.items():
        counts = Counter(
            candidate
            for friend in friends
            for candidate in friend_sets[friend] - friends - {user}
        )
        top_candidates = sorted(
            (-count, candidate) for candidate, count in counts.items() if count > 1
        )[:10]
        expected += [
            (user, candidate, rank, -count)
            for rank, (count, candidate) in enumerate(top_candidates, 1)
        ]
    assert rows_of(
        suggest_friends(create_graph(spark, _make_two_hub_network(1500)))
    ) == sorted(expected)


def test_suggestion_shuffle_with_two_hubs_scales_roughly_linearly(spark):
    def count_shuffled_rows(user_count):
        with task_totals(spark) as metrics:
            suggest_friends(
                create_graph(spark, _make_two_hub_network(user_count))
            ).count()
        return metrics["shuffled"]

    assert count_shuffled_rows(8000) < 2.6 * count_shuffled_rows(4000)


@pytest.mark.parametrize(
    "clique_size", [3, 12], ids=["short_lists_win", "long_lists_win"]
)
def test_finds_top_pair_among_long_and_short_lists(spark, at_scale, clique_size):
    one_way_links = [
        (user, -user * 10 - n) for user in range(100, 250) for n in range(6)
    ]
    links = one_way_links + to_bidirectional_links(
        [(100, 101), *combinations(range(clique_size), 2)]
    )
    assert rows_of(top_mutual_pairs(create_graph(spark, links), k=1)) == [
        (1, 0, 1, clique_size - 2)
    ]


def test_frequently_requested_pair_avoids_cross_product_of_requests_and_events(spark):
    """Looking up 30,000 changing mutual friends for each of 30,000 requests would hang."""
    timestamps_df = spark.range(30_000).withColumn("second", F.timestamp_seconds("id"))
    graph = Graph(timestamps_df.selectExpr("-1L AS user_id", "id AS friend_id"))
    events_df = timestamps_df.selectExpr(
        "id AS event_id",
        "-2L AS user_id",
        "id AS friend_id",
        "'add' AS kind",
        "second AS event_at",
    )
    requests_df = timestamps_df.selectExpr(
        "id AS request_id", "-1L AS user_a", "-2L AS user_b", "second AS requested_at"
    )
    actual = rows_of(compute_mutual_counts_as_of(graph, events_df, requests_df))
    assert actual == [
        (request_id, False, request_id + 1) for request_id in range(30_000)
    ]


def test_lists_sharing_only_three_hubs_are_not_compared(spark):
    """All 100,000 users share the hubs, but only users 2n and 2n + 1 share any other friends."""
    non_hub_ids_expr = "sequence(id DIV 2 * 7, id DIV 2 * 7 + 6)"
    lists_df = spark.range(100_000).selectExpr(
        "id", f"concat(array(-1L, -2L, -3L), {non_hub_ids_expr})"
    )
    actual_df = find_similar_lists(
        Graph.from_lists(lists_df.toDF("user_id", "friends")), 0.3
    )
    assert rows_of(actual_df) == [
        (user, user + 1, 10, 1.0) for user in range(0, 100_000, 2)
    ]
