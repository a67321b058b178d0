"""Tests for incremental merges and refreshes: late data, replays, and parity with recomputation."""

import pytest
from pyspark.sql import functions as F

from kithgraph import Graph, mutual_counts, mutual_friends
from kithgraph.maintenance.ages import FriendAges
from kithgraph.maintenance.links import LinkTable
from kithgraph.maintenance.lists import ListTable
from kithgraph.maintenance.mutual import MutualCounts, MutualLists
from kithgraph.maintenance.profiles import ProfileTable
from kithgraph.operators.ages import friend_age_table
from kithgraph.operators.erasure import UserErasure, ErasureError
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset
from kithgraph.sources.files import Folder
from tests.brute_force import build_friend_sets, lists_of, list_friend_pairs
from tests.support import (
    at,
    create_df,
    rows_of,
)


def test_late_arriving_add_does_not_undo_removal(spark, tmp_path):
    links = LinkTable(Folder(spark, tmp_path))
    initial_edges = [(1, 2, None), (2, 1, at(days=-2)), (2, 1, at(days=-1))]
    links.start(create_df(spark, initial_edges, "friend_edges"))
    removal_batch = [
        (8, 1, 2, "remove", at(hours=2), at(hours=2)),
        (9, 1, 3, "mute", at(), at()),
    ]
    late_batch = [
        (7, 1, 2, "add", at(hours=2), at(days=5)),
        (10, 1, 2, "add", at(hours=1), at(days=5)),
    ]
    for batch in (removal_batch, late_batch, removal_batch):
        links.merge_events(create_df(spark, batch, "friend_events"))
        links.quarantine(create_df(spark, batch, "friend_events"))
    assert rows_of(links.links()) == [(2, 1, at(days=-2))]
    assert links.table.changes_since(1).isEmpty()
    assert rows_of(links.ignored_events.read()) == removal_batch[1:]


def test_late_arriving_update_does_not_restore_deleted_profile(spark, tmp_path):
    profiles = ProfileTable(Folder(spark, tmp_path))
    profiles.start(create_df(spark, [(1, "Ada", "x", "x", "x", None)], "profiles"))

    def merge_update(update_id, name, hour):
        update = (
            update_id,
            1,
            name is None,
            name,
            None,
            None,
            None,
            None,
            at(hours=hour),
            at(),
        )
        profiles.merge_updates(create_df(spark, [update], "profile_updates"))
        return rows_of(profiles.profiles())

    assert merge_update(1, None, hour=2) == []
    assert merge_update(2, "Old", hour=1) == []
    assert merge_update(3, "New", hour=2) == [(1, "New", None, None, None, None, 3)]


def test_merge_export_upserts_whole_lists_idempotently(spark, tmp_path):
    lists = ListTable(Folder(spark, tmp_path))
    lists.start(
        create_df(
            spark, [(1, [1, 2]), (1, [3, None]), (2, [1]), (3, [4])], "friend_lists"
        )
    )
    export_df = create_df(
        spark, [(1, [3]), (1, [4]), (2, []), (5, [5])], "friend_lists"
    )
    assert rows_of(lists.merge_export(export_df)) == [
        (1, "updated", 2, 1, 2),
        (2, "updated", 0, 0, 1),
        (3, "kept", 1, 0, 0),
        (5, "inserted", 1, 1, 0),
    ]
    assert {row.outcome for row in lists.merge_export(export_df).collect()} == {
        "unchanged",
        "kept",
    }
    assert lists.table.changes_since(1).isEmpty()
    assert rows_of(Graph(lists.edges()).adjacency()) == [
        (1, [3, 4]),
        (2, []),
        (3, [4]),
        (5, [5]),
    ]


@pytest.mark.parametrize(
    ("view_type", "compute"),
    [(MutualLists, mutual_friends), (MutualCounts, mutual_counts)],
)
def test_incremental_mutual_friends_match_full_recomputation(
    spark, odd_dir, tmp_path, view_type, compute
):
    tables = Dataset(spark, odd_dir)
    view = view_type(Folder(spark, tmp_path))
    view.start(tables["friend_edges"])
    for batch_filter in (F.col("event_id") < 12, F.col("event_id") < 160, F.lit(True)):
        view.apply_events(tables["friend_events"].filter(batch_filter))
        assert rows_of(view.table.read()) == rows_of(compute(Graph(view.links.links())))


def test_incremental_mutual_counts_are_correct_on_large_scale_code_paths(
    spark, odd_dir, at_scale, tmp_path
):
    tables = Dataset(spark, odd_dir)
    view = MutualCounts(Folder(spark, tmp_path))
    view.start(tables["friend_edges"])
    view.apply_events(tables["friend_events"])
    links = [row[:2] for row in view.links.links().collect()]
    lists = lists_of(links)
    pairs = list_friend_pairs(build_friend_sets(links))
    assert rows_of(view.table.read()) == sorted(
        (a, b, len(lists[a] & lists[b])) for a, b in pairs
    )


def test_signed_links_sum_to_table_state_across_compaction(spark, tmp_path):
    links = LinkTable(Folder(spark, tmp_path), compact_after=2)
    links.start(create_df(spark, [(1, 2, None)], "friend_edges"))
    current_ids = {2}
    for version, (added, removed) in enumerate([(3, 2), (2, 3), (2, 4), (4, 2)], 1):
        changes = [
            (2 * version, 1, added, "add"),
            (2 * version + 1, 1, removed, "remove"),
        ]
        events = [(*change, at(hours=version), at()) for change in changes]
        links.merge_events(create_df(spark, events, "friend_events"))
        previous_ids, current_ids = current_ids, current_ids - {removed} | {added}
        sums = rows_of(
            links.signed(version).groupBy("friend_id").sum("before", "after")
        )
        expected = [
            (friend, friend in previous_ids, friend in current_ids)
            for friend in sorted(previous_ids | current_ids)
        ]
        assert [row for row in sums if any(row[1:])] == expected


def test_incremental_friend_ages_match_full_recomputation(spark, odd_dir, tmp_path):
    tables = Dataset(spark, odd_dir)
    view = FriendAges(Folder(spark, tmp_path), SNAPSHOT_DATE)
    view.start(tables["friend_edges"], tables["profiles"])
    view.apply_updates(tables["profile_updates"])
    view.apply_events(tables["friend_events"])
    view.apply_updates(tables["profile_updates"])
    recomputed_df = friend_age_table(
        Graph(view.links.links()), view.profiles.profiles(), SNAPSHOT_DATE
    )
    assert rows_of(view.ranking()) == rows_of(recomputed_df)
    assert view.table.changes_since(2).isEmpty()


def _format_utc_row(row):
    return str([str(value).removesuffix("+00:00") for value in row])


def test_erasure_verification_detects_id_left_in_friend_list(spark):
    profiles = create_df(spark, [], "profiles")
    edges = create_df(spark, [(1, None, None)], "friend_edges")
    lists = create_df(spark, [(1, [None, 9])], "friend_lists")
    erasure = UserErasure(
        create_df(spark, [(9,)], "user_id BIGINT"), profiles, edges, lists
    )
    erasure.verify(profiles, edges, erasure.cleaned_lists())
    with pytest.raises(ErasureError):
        erasure.verify(profiles, edges, lists)
