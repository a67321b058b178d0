"""Tests for exact adjacency-list intersection without a per-pair shuffle or duplicated links."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from kithgraph.operators.list_blocks import AdjacencyBlocks
from kithgraph.operators.mutual import mutual_counts
from kithgraph.operators.skew import HotKeys
from kithgraph.session import session_settings
from tests.brute_force import build_friend_sets, lists_of, list_friend_pairs
from tests.support import (
    at,
    to_bidirectional_links,
    create_df,
    create_graph,
    rows_of,
    task_totals,
)

USERS = [-(2**63), 2**63 - 1, 2**53 + 1, *range(-3, 22)]
LINKS = random.Random(0).choices(list(product(USERS[:-1], USERS)), k=500)
HOT_KEY_CASES = [HotKeys(), HotKeys(dict.fromkeys([2**63 - 1, 0, 1, USERS[-1]], 2))]


@pytest.mark.parametrize("hubs", HOT_KEY_CASES)
def test_friend_overlap_matches_set_intersection(spark, hubs):
    lists = lists_of(LINKS)
    blocks = AdjacencyBlocks.of(hubs, create_graph(spark, [*LINKS, (None, 1)]).edges)
    expected = [
        (a, b, sorted(lists[a] & lists[b]))
        for a, b in list_friend_pairs(build_friend_sets(LINKS))
    ]
    assert rows_of(blocks.overlap_of_friends().arrays()) == sorted(expected)


@pytest.mark.parametrize("hubs", HOT_KEY_CASES)
def test_weighted_lists_intersect_other_lists_for_each_requested_pair(spark, hubs):
    removed_links = set(LINKS[:60])
    reversed_links = [link[::-1] for link in LINKS]
    weighted_links = [
        *((*link, 1) for link in set(LINKS)),
        *((*link, -1) for link in removed_links),
    ]
    weighted_df = create_df(
        spark, weighted_links, "user_id BIGINT, friend_id BIGINT, weight BIGINT"
    )
    pairs = [(a, b, a % 3 - 1) for a, b in product([*USERS, 99], repeat=2)]
    blocks = AdjacencyBlocks.of(
        hubs, weighted_df, create_graph(spark, reversed_links).edges
    )
    overlap = blocks.overlap(
        create_df(spark, pairs, "user_a BIGINT, user_b BIGINT, mark BIGINT")
    )
    out_neighbors, in_neighbors = (
        defaultdict(set, lists_of(links))
        for links in (set(LINKS) - removed_links, reversed_links)
    )
    expected = [
        (a, b, mark, sorted(out_neighbors[a] & in_neighbors[b])) for a, b, mark in pairs
    ]
    assert rows_of(overlap.arrays()) == sorted(expected)


def test_mutual_counts_avoid_per_pair_shuffle(spark):
    pairs = [
        pair
        for start in range(0, 2400, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), task_totals(spark) as metrics:
        actual = rows_of(
            mutual_counts(create_graph(spark, to_bidirectional_links(pairs)))
        )
    assert actual == [(*pair, 6) for pair in pairs]
    assert metrics["shuffled"] < len(pairs) / 4
