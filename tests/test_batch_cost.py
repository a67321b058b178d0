"""Test that a small incremental batch scans only a small fraction of a large persisted table."""

from itertools import combinations

import pytest

from kithgraph import Graph
from kithgraph.maintenance.ages import FriendAges
from kithgraph.maintenance.mutual import MutualLists
from kithgraph.maintenance.top_pairs import TopPairs
from kithgraph.maintenance.views import FriendCounts
from kithgraph.operators.lookups import LookupIndex
from kithgraph.session import SHARD_ROWS, session_settings
from kithgraph.sources.dataset import SNAPSHOT_DATE
from kithgraph.sources.files import Folder
from tests.support import at, to_bidirectional_links, create_df, rows_of, task_totals

NUM_USERS = 25_000
NUM_LINKS = 4 * NUM_USERS


@pytest.fixture
def ring(spark):
    """Yield a ring lattice linking each user to the two on either side. It spans 128 shards."""
    steps_df = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "explode(array(-2, -1, 1, 2)) AS step"
    )
    friend_id_expr = f"pmod(user_id + step, {NUM_USERS}) AS friend_id"
    with session_settings(spark, {SHARD_ROWS: "800"}):
        yield steps_df.selectExpr(
            "user_id", friend_id_expr, "timestamp(NULL) AS listed_at"
        )


@pytest.fixture
def profiles(spark):
    string_exprs = (
        f"string(id) AS {name}" for name in ("name", "street", "city", "state")
    )
    return spark.range(NUM_USERS).selectExpr(
        "id AS user_id", *string_exprs, "DATE'2019-01-01' AS dob"
    )


def _create_events_df(spark, event_type, pairs, first_id=0):
    rows = [
        (n, *link, event_type, at(), at())
        for n, link in enumerate(to_bidirectional_links(pairs), first_id)
    ]
    return create_df(spark, rows, "friend_events")


def _run_with_scan_limit(spark, func, *args):
    """Call ``func`` and assert that the total rows read are under a quarter of the link count."""
    with task_totals(spark) as totals:
        result = func(*args)
    assert totals["read"] < NUM_LINKS / 4
    return result


def test_friend_counts_update_stays_within_scan_limit(spark, ring, tmp_path):
    view = FriendCounts(Folder(spark, tmp_path))
    view.start(ring)
    _run_with_scan_limit(
        spark, view.apply_events, _create_events_df(spark, "add", [(10, 13)])
    )
    assert rows_of(view.table.read().filter("is_active")) == [
        (10, 5, 5, True),
        (13, 5, 5, True),
    ]


def test_mutual_friends_update_stays_within_scan_limit(spark, ring, tmp_path):
    view = MutualLists(Folder(spark, tmp_path))
    view.start(ring)
    _run_with_scan_limit(
        spark, view.add_links, _create_events_df(spark, "add", [(10, 13)])
    )
    expected = [(10, 11, [9, 12, 13]), (10, 12, [11, 13]), (10, 13, [11, 12])]
    assert rows_of(view.table.read().filter("user_a = 10")) == expected


def test_top_pairs_update_stays_within_scan_limit(spark, ring, tmp_path):
    view = TopPairs(Folder(spark, tmp_path), k=3)
    view.start(ring)
    _run_with_scan_limit(
        spark, view.apply_events, _create_events_df(spark, "add", [(100, 103)])
    )
    assert rows_of(view.best()) == [(1, 100, 101, 3), (2, 102, 103, 3), (3, 0, 1, 2)]


def test_top_pairs_are_recomputed_when_candidate_buffer_is_exhausted(spark, tmp_path):
    large_clique = list(combinations(range(6), 2))
    small_clique = list(combinations(range(10, 14), 2))
    view = TopPairs(Folder(spark, tmp_path), k=1)
    view.start(
        create_df(
            spark,
            [
                (*link, None)
                for link in to_bidirectional_links(large_clique + small_clique)
            ],
            "friend_edges",
        )
    )
    view.apply_events(
        _create_events_df(
            spark, "remove", [pair for pair in large_clique if sum(pair) % 2]
        )
    )
    assert rows_of(view.best()) == [(1, 10, 11, 2)]


def test_friend_ages_update_stays_within_scan_limit(spark, ring, profiles, tmp_path):
    view = FriendAges(Folder(spark, tmp_path), SNAPSHOT_DATE)
    view.start(ring, profiles)
    deletion_df = create_df(
        spark, [(1, 10, True, *[None] * 5, at(), at())], "profile_updates"
    )
    _run_with_scan_limit(spark, view.apply_updates, deletion_df)
    changed_df = view.ranking().filter("avg_friend_age != 1").drop("address")
    assert rows_of(changed_df) == [(user, 0.75) for user in (8, 9, 11, 12)]


def test_lookup_in_reopened_index_stays_within_scan_limit(
    spark, ring, profiles, tmp_path
):
    def run_lookup():
        index = LookupIndex(Folder(spark, tmp_path), Graph(ring), profiles)
        return rows_of(
            index.answers(create_df(spark, [(1, 12, 10, at())], "pair_requests"))
        )

    assert (
        run_lookup()
        == _run_with_scan_limit(spark, run_lookup)
        == [(1, 10, 12, "[11:11]")]
    )
