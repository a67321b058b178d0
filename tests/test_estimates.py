"""Tests comparing approximate results with exact results on edge-case and sample data."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from kithgraph import Graph
from kithgraph.operators import estimates as operators
from kithgraph.operators.similarity import find_similar_lists
from kithgraph.operators.triangles import estimate_triangles
from kithgraph.plans import ages, ages_sql, matching, matching_sql
from kithgraph.sources.dataset import Dataset
from tests import brute_force
from tests.support import create_graph, read_rows, rows_of, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def _links(data_dir):
    return read_rows(data_dir, "friend_edges", "user_id", "friend_id")


def _count_triangles(friends):
    return (
        sum(
            len(friends[a] & friends[b])
            for a, b in brute_force.list_friend_pairs(friends)
        )
        // 3
    )


def _states(data_dir):
    rows = read_rows(data_dir, "profiles", "user_id", "state")
    return {user: state for user, state in rows if state}


def test_triangle_estimate_at_low_sample_rate_is_within_four_standard_errors(
    spark, medium_dir
):
    exact = _count_triangles(brute_force.build_friend_sets(_links(medium_dir)))
    estimate = estimate_triangles(
        Graph(Dataset(spark, medium_dir)["friend_edges"]), 0.05
    )
    assert estimate != exact
    assert estimate == pytest.approx(exact, rel=0.2)


def test_approx_friend_age_percentiles_are_within_rank_tolerance(spark, data_dir):
    states = _states(data_dir)
    averages = defaultdict(list)
    for user, _, average in run_sql(ages_sql.FRIEND_AGE_RANKING, data_dir)[1]:
        if user in states:
            averages[states[user]].append(average)
    actual = rows_of(ages.approx_friend_age_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        product(sorted(averages), (10, 25, 50, 75, 90))
    )
    for state, percentile, count, estimate in actual:
        ranked = enumerate(sorted(averages[state]), 1)
        assert count == len(averages[state])
        target_rank, tolerance = count * percentile / 100, count / 100 + 1
        assert estimate in [
            value for rank, value in ranked if abs(rank - target_rank) <= tolerance
        ]


def test_approx_similar_lists_have_high_recall_and_no_false_positives(spark, data_dir):
    _, scored_pairs = run_sql(matching_sql.LIST_SIMILARITIES, data_dir)
    expected = {row for row in scored_pairs if row[-1] >= 0.3}
    actual = rows_of(matching.approx_similar_friend_lists(spark, data_dir))
    assert len(actual) == len(expected.intersection(actual)) >= 0.9 * len(expected)
    assert {row for row in expected if row[-1] == 1} <= set(actual)


def test_finds_all_similar_long_lists_when_rarest_ids_differ(spark):
    rng, lists = random.Random(0), {}
    for user in range(120):
        group = user % 10
        common_ids = range(1000 * group, 1000 * group + 30 * (group + 1))
        lists[user] = {*common_ids, *rng.sample(range(-9000, 0), 20 * (group + 1))}
    overlap_counts = {
        (a, b): len(lists[a] & lists[b]) for a, b in combinations(lists, 2)
    }
    scored_pairs = [
        (a, b, count, count / len(lists[a] | lists[b]))
        for (a, b), count in overlap_counts.items()
    ]
    graph = create_graph(
        spark, [(user, friend) for user, ids in lists.items() for friend in ids]
    )
    expected = [row for row in scored_pairs if row[-1] >= 0.3]
    assert len(expected) == 660 and rows_of(find_similar_lists(graph, 0.3)) == expected


@pytest.mark.parametrize(
    "estimate", [operators.sample_friends, operators.two_hop_reach]
)
def test_estimates_are_independent_of_row_order_and_partitioning(
    spark, medium_dir, estimate
):
    links = _links(medium_dir)
    reordered_graph = Graph(
        create_graph(spark, links[::-1] + links[::7]).edges.repartition(5)
    )
    assert rows_of(estimate(reordered_graph)) == rows_of(
        estimate(create_graph(spark, links))
    )
