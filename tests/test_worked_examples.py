"""Small hand-computed cases for jobs that are otherwise tested only against their reference SQL."""

from datetime import date, timedelta
from itertools import pairwise

from kithgraph.plans import ages, requests, structure
from kithgraph.sources.dataset import SNAPSHOT_DATE
from tests.support import at, to_bidirectional_links, rows_of, write_dataset


def _make_friend_edge_rows(*pairs):
    return [(*link, None) for link in to_bidirectional_links(pairs)]


def test_triadic_closure(spark, tmp_path):
    """Only users 2 and 3 had a prior mutual friend; user 4 befriends 1 and 2 at the same timestamp."""
    day_by_pair = {(1, 2): 0, (1, 3): 1, (1, 4): 35, (2, 4): 35}
    edges = [
        (*link, at(days=day))
        for pair, day in day_by_pair.items()
        for link in to_bidirectional_links([pair])
    ]
    edges += [(2, 3, at()), (3, 2, at(days=31)), (3, 4, None), (4, 3, at(days=40))]
    actual_df = structure.triadic_closure_by_month(
        spark, write_dataset(tmp_path, friend_edges=edges)
    )
    assert rows_of(actual_df) == [
        (date(2020, 1, 1), 2, 0, 0.0),
        (date(2020, 2, 1), 3, 1, 1 / 3),
    ]


def test_connection_degrees(spark, tmp_path):
    edges = [
        *_make_friend_edge_rows(*pairwise([1, 2, 3, 4, 5]), (1, 9), (9, 3)),
        (1, 5, None),
    ]
    requested_pairs = [(7, 7), (2, 1), (1, 3), (4, 1), (1, 5), (1, None)]
    request_rows = [
        (request_id, *pair, at()) for request_id, pair in enumerate(requested_pairs)
    ]
    data_dir = write_dataset(tmp_path, friend_edges=edges, pair_requests=request_rows)
    actual = [
        row[1:] for row in rows_of(requests.request_connection_degree(spark, data_dir))
    ]
    assert actual == [
        (0, None),
        (1, None),
        (2, 2),
        (3, None),
        (None, None),
        (None, None),
    ]


def test_friend_age_stats(spark, tmp_path):
    age_by_user = {2: -1, 3: 20, 4: 50, 5: 50}
    profiles = [
        (user, *[None] * 4, SNAPSHOT_DATE - timedelta(365 * age))
        for user, age in age_by_user.items()
    ]
    edges = _make_friend_edge_rows(*((1, friend) for friend in range(2, 7)))
    data_dir = write_dataset(tmp_path, friend_edges=edges, profiles=profiles)
    assert rows_of(ages.friend_age_spread(spark, data_dir)) == [
        (1, 4, -1.0, 35.0, 50.0, 4)
    ]


def test_circles_of_user_bridging_two_groups(spark, tmp_path):
    edges = _make_friend_edge_rows(
        *((5, friend) for friend in (1, 2, 3, 7, 8, 9)), (1, 2), (2, 7), (8, 9)
    )
    actual_df = structure.split_friends_into_circles(
        spark, write_dataset(tmp_path, friend_edges=edges)
    )
    circle_by_friend = {
        1: (1, 3),
        2: (1, 3),
        3: (3, 1),
        7: (1, 3),
        8: (8, 2),
        9: (8, 2),
    }
    expected = [(2, 1, 1, 3, 1), (2, 5, 1, 3, 1), (2, 7, 1, 3, 1)]
    expected += [(5, friend, *circle, 3) for friend, circle in circle_by_friend.items()]
    assert rows_of(actual_df.filter("user_id IN (2, 5)")) == expected
