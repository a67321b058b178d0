"""Iterative algorithms and merges avoid shuffling most of the graph when auto-broadcast is off."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kithgraph.learning import communities, embeddings, sharding
from kithgraph.maintenance.links import LinkTable
from kithgraph.maintenance.lists import ListTable
from kithgraph.maintenance.mutual import MutualCounts, MutualLists
from kithgraph.maintenance.top_pairs import TopPairs
from kithgraph.maintenance.views import FriendCounts
from kithgraph.operators import circles, cohesion, pagerank
from kithgraph.session import HOT_KEY_ROWS, SHARD_ROWS, session_settings
from kithgraph.sources.files import Folder
from tests import brute_force
from tests.support import (
    at,
    to_bidirectional_links,
    create_df,
    create_graph,
    on_every_write,
    rows_of,
    task_totals,
)

USERS, CLIQUE = 2400, 8
# Most of these IDs are too large to be represented exactly as doubles.
USER_IDS = sorted(random.Random(0).sample(range(-(2**61), 2**61), USERS))
CLIQUES = [USER_IDS[start : start + CLIQUE] for start in range(0, USERS, CLIQUE)]
LINKS = to_bidirectional_links(
    [pair for clique in CLIQUES for pair in combinations(clique, 2)]
)
ONE, OTHER = USER_IDS[0], USER_IDS[-1]
BRIDGE_LINKS = to_bidirectional_links([(ONE, OTHER)])


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _graph(spark, extra_links=()):
    """Build the clique graph and materialize the tables shared by all operators."""
    graph = create_graph(spark, [*LINKS, *extra_links])
    assert graph.degrees.count() >= USERS
    return graph


def _run_with_shuffle_limit(row_limit, spark, action):
    with task_totals(spark) as metrics:
        result = action()
    assert metrics["shuffled"] < row_limit
    return result


def _create_edges_df(spark, links=LINKS):
    return create_df(spark, [(*link, None) for link in links], "friend_edges")


def _create_events_df(spark, kind, links):
    rows = [(event_id, *link, kind, at(), at()) for event_id, link in enumerate(links)]
    return create_df(spark, rows, "friend_events")


def test_pagerank_does_not_shuffle_all_users_per_iteration(spark):
    one_way_links = [(ONE, OTHER), (OTHER, 0)]
    graph = _graph(spark, one_way_links)
    friend_lists = brute_force.lists_of(LINKS + one_way_links)
    actual = _run_with_shuffle_limit(
        12 * USERS, spark, lambda: rows_of(pagerank.compute_pagerank(graph))
    )
    expected = brute_force.pagerank(friend_lists, dict.fromkeys([0, *USER_IDS], 0.15))
    assert dict(actual) == pytest.approx(expected, rel=0.001)


def test_shard_assignment_does_not_shuffle_links_per_iteration(spark):
    graph = _graph(spark)
    actual = _run_with_shuffle_limit(
        18 * USERS, spark, lambda: rows_of(sharding.assign_shards(graph, 4))
    )
    assert [(row[0], *row[2:]) for row in actual] == [(user, 7, 7) for user in USER_IDS]


def test_community_detection_does_not_shuffle_links_per_iteration(spark):
    graph = _graph(spark)
    actual = _run_with_shuffle_limit(
        8 * USERS, spark, lambda: rows_of(communities.community_labels(graph))
    )
    labels = dict(actual)
    assert all({labels[user] for user in clique} < set(clique) for clique in CLIQUES)
    assert len(set(labels.values())) == len(CLIQUES)


def test_hot_key_handling_does_not_change_community_labels(spark):
    hub_links = to_bidirectional_links(
        [(0, user) for user in USER_IDS[::2] + CLIQUES[5]]
    )
    expected = rows_of(communities.community_labels(_graph(spark, hub_links)))
    with session_settings(spark, {HOT_KEY_ROWS: "100"}):
        graph = _graph(spark, hub_links)
        assert list(graph.hubs.task_counts) == [0]
        assert rows_of(communities.community_labels(graph)) == expected


def test_incoming_lists_are_intersected_as_arrays(spark, tmp_path):
    view = MutualLists(Folder(spark, tmp_path))
    view.add_links(_create_edges_df(spark, [link for link in LINKS if link[0] % 2]))
    incoming_df = _create_edges_df(
        spark, [link for link in LINKS if not link[0] % 2 or link[0] == ONE]
    )
    _run_with_shuffle_limit(14 * len(LINKS), spark, lambda: view.add_links(incoming_df))
    assert rows_of(view.table.read()) == [
        (*pair, [user for user in clique if user not in pair])
        for clique in CLIQUES
        for pair in combinations(clique, 2)
    ]


def test_refreshing_mutual_counts_does_not_shuffle_stored_links(spark, tmp_path):
    view = MutualCounts(Folder(spark, tmp_path))
    removed_links = [(ONE, USER_IDS[1])]
    view.start(_create_edges_df(spark))
    events_df = _create_events_df(spark, "remove", removed_links)
    _run_with_shuffle_limit(len(LINKS) / 4, spark, lambda: view.apply_events(events_df))
    assert rows_of(view.table.read().filter("mutual_count != 6")) == [
        (ONE, b, 5) for b in USER_IDS[2:8]
    ]


def test_circles_of_non_hub_users_require_one_shuffle(spark):
    graph = _graph(spark, BRIDGE_LINKS)
    actual = _run_with_shuffle_limit(
        7 * len(LINKS), spark, lambda: rows_of(circles.friend_circles(graph))
    )
    expected = [
        (user, friend, min(set(clique) - {user}), 7, 1 + (user in (ONE, OTHER)))
        for clique in CLIQUES
        for user, friend in to_bidirectional_links(combinations(clique, 2))
    ]
    assert actual == sorted(
        [*expected, (ONE, OTHER, OTHER, 1, 2), (OTHER, ONE, ONE, 1, 2)]
    )


def test_updating_friend_counts_does_not_shuffle_stored_links(spark, tmp_path):
    view = FriendCounts(Folder(spark, tmp_path))
    events_df = _create_events_df(spark, "add", BRIDGE_LINKS)
    view.start(_create_edges_df(spark))
    _run_with_shuffle_limit(len(LINKS) / 4, spark, lambda: view.apply_events(events_df))
    assert rows_of(view.table.read().filter("is_active")) == [
        (ONE, 8, 8, True),
        (OTHER, 8, 8, True),
    ]


def test_core_numbers_do_not_shuffle_all_users_per_iteration(spark):
    graph = _graph(
        spark,
        to_bidirectional_links([(ONE, 0), *((user, user + 1) for user in range(10))]),
    )
    actual = _run_with_shuffle_limit(
        4 * USERS, spark, lambda: rows_of(cohesion.core_numbers(graph))
    )
    expected = dict.fromkeys(USER_IDS, 7) | dict.fromkeys(range(11), 1)
    assert {user: core for user, _, core in actual} == expected


def test_embeddings_do_not_shuffle_all_users_per_hop(spark):
    graph = _graph(spark)
    actual = _run_with_shuffle_limit(
        2 * USERS, spark, lambda: rows_of(embeddings.embed_users(graph))
    )
    assert [row[:2] for row in actual] == [(user, 7) for user in USER_IDS]
    assert len({tuple(vector) for _, _, vector in actual}) == len(CLIQUES)


def test_updating_top_pairs_does_not_shuffle_stored_links(spark, tmp_path):
    view = TopPairs(Folder(spark, tmp_path), k=1)
    events_df = _create_events_df(spark, "add", [(OTHER, OTHER)])
    view.start(_create_edges_df(spark))
    _run_with_shuffle_limit(len(LINKS) / 4, spark, lambda: view.apply_events(events_df))
    assert rows_of(view.best()) == [(1, USER_IDS[-CLIQUE], OTHER, 7)]


def test_personalized_pagerank_does_not_shuffle_all_users_per_iteration(spark):
    graph = _graph(spark, BRIDGE_LINKS)
    actual = _run_with_shuffle_limit(
        5 * USERS,
        spark,
        lambda: rows_of(pagerank.compute_personalized_pagerank(graph, ONE)),
    )
    assert [row[0] for row in actual] == CLIQUES[0] + CLIQUES[-1]
    assert sum(row[1] for row in actual) == pytest.approx(1, abs=0.001)


def test_personalized_pagerank_initializes_without_shuffling_all_users(spark):
    graph = _graph(spark, to_bidirectional_links([(0, 1)]))
    actual = _run_with_shuffle_limit(
        USERS, spark, lambda: rows_of(pagerank.compute_personalized_pagerank(graph, 0))
    )
    assert [(user, is_friend) for user, _, is_friend in actual] == [
        (0, False),
        (1, True),
    ]
    assert [row[1] for row in actual] == pytest.approx(
        [1 / 1.85, 0.85 / 1.85], abs=0.0005
    )


def test_merging_and_reading_events_does_not_shuffle_stored_links(spark, tmp_path):
    link_table = LinkTable(Folder(spark, tmp_path))
    events_df = _create_events_df(spark, "remove", LINKS[:200])
    link_table.start(_create_edges_df(spark))
    _run_with_shuffle_limit(
        len(LINKS) / 4, spark, lambda: link_table.merge_events(events_df)
    )
    actual = _run_with_shuffle_limit(
        len(LINKS) / 4, spark, lambda: rows_of(link_table.links())
    )
    assert actual == sorted((*link, None) for link in LINKS[200:])


def test_export_comparison_bounds_partition_size(spark, tmp_path):
    list_table = ListTable(Folder(spark, tmp_path))
    partition_sizes = []
    rows = [(0, USER_IDS), *((user, clique) for clique in CLIQUES for user in clique)]

    def record_partition_sizes(written_df):
        if "is_exported" in written_df.columns:
            counts_df = (
                written_df.select(F.spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            partition_sizes.extend(size for _, size in rows_of(counts_df))

    with session_settings(spark, {SHARD_ROWS: "2000", HOT_KEY_ROWS: "500"}):
        list_table.start(create_df(spark, rows, "friend_lists"))
        with on_every_write(record_partition_sizes):
            report_df = list_table.merge_export(create_df(spark, rows, "friend_lists"))
    assert 0 < max(partition_sizes) < 4000
    assert rows_of(report_df) == sorted(
        (user, "unchanged", len(ids), 0, 0) for user, ids in rows
    )


def test_k_truss_shuffles_only_triangles_that_may_be_pruned(spark):
    graph = _graph(spark, to_bidirectional_links([(0, ONE), (0, USER_IDS[1])]))
    actual = _run_with_shuffle_limit(
        5 * len(LINKS), spark, lambda: rows_of(cohesion.k_truss(graph))
    )
    assert actual == [
        (*pair, 6) for clique in CLIQUES for pair in combinations(clique, 2)
    ]
