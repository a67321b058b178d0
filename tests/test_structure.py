"""Compare the iterative graph algorithms with brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from kithgraph.operators import cohesion, components, pagerank, seeding
from tests import brute_force
from tests.odd_network import CHAIN, make_edge_case_links
from tests.support import to_bidirectional_links, create_graph, rows_of

FRIENDS = brute_force.build_friend_sets(make_edge_case_links())


@pytest.fixture
def graph(spark, at_scale):
    return create_graph(spark, make_edge_case_links())


def _compute_exact_pagerank(links):
    users = {user for link in links for user in link} - {None}
    out_neighbors = {
        user: ids - {user} for user, ids in brute_force.lists_of(links).items()
    }
    return brute_force.pagerank(out_neighbors, dict.fromkeys(users, 0.15))


def test_core_numbers_match_brute_force(graph):
    cores = brute_force.core_numbers(FRIENDS)
    expected = [(user, len(FRIENDS[user]), cores[user]) for user in sorted(FRIENDS)]
    assert rows_of(cohesion.core_numbers(graph)) == expected


@pytest.mark.parametrize("min_support", [3, 50])
def test_k_truss_matches_brute_force(graph, min_support):
    assert rows_of(cohesion.k_truss(graph, min_support)) == brute_force.truss(
        FRIENDS, min_support
    )


def test_k_truss_prunes_cascading_low_support_edges_next_to_large_clique(spark):
    ladder_pairs = [
        (user, user + offset) for user in range(100, 108) for offset in (1, 2)
    ]
    links = to_bidirectional_links(
        [*combinations(range(30), 2), *ladder_pairs, (0, 100), (1, 100), (0, 101)]
    )
    expected = brute_force.truss(brute_force.build_friend_sets(links), 2)
    assert rows_of(cohesion.k_truss(create_graph(spark, links), 2)) == expected


def test_each_long_path_is_one_connected_component(spark):
    permuted_ids = random.Random(0).sample(range(3000, 6000), 3000)
    links = to_bidirectional_links([*pairwise(range(3000)), *pairwise(permuted_ids)])
    actual = rows_of(components.components(create_graph(spark, [*links, (0, 3000)])))
    assert actual == [(user, user // 3000 * 3000, 3000) for user in range(6000)]


def test_pagerank_is_within_tolerance(graph):
    actual = dict(pagerank.compute_pagerank(graph).collect())
    assert actual == pytest.approx(
        _compute_exact_pagerank(make_edge_case_links()), rel=0.001
    )


def test_pagerank_converges_on_directed_cycle(spark):
    links = [(0, 1), (1, 2), (2, 0), (3, 0), (4, 0)]
    actual = dict(
        pagerank.compute_pagerank(create_graph(spark, links), tolerance=0.01).collect()
    )
    assert actual == pytest.approx(_compute_exact_pagerank(links), rel=0.01)


def test_personalized_pagerank_is_within_tolerance(graph):
    source = CHAIN[1]
    expected = brute_force.pagerank(
        FRIENDS, {user: 0.15 * (user == source) for user in FRIENDS}
    )
    actual = pagerank.compute_personalized_pagerank(graph, source).collect()
    scores = {row.user_id: row.score for row in actual}
    assert sum(abs(scores.get(user, 0) - expected[user]) for user in FRIENDS) <= 0.001
    assert scores.keys() <= brute_force.shortest_chains(FRIENDS, source)[0].keys()
    assert min(scores.values()) > 0
    assert {row.user_id for row in actual if row.is_friend} == FRIENDS[source]


@pytest.mark.parametrize(("count", "shortlist_size"), [(50, 3), (4, 500)])
def test_seed_selection_matches_greedy_max_coverage(graph, count, shortlist_size):
    coverage, covered, expected = (
        {user: friends | {user} for user, friends in FRIENDS.items()},
        set(),
        [],
    )
    while len(expected) < count and covered != coverage.keys():
        user = min(
            coverage,
            key=lambda candidate: (-len(coverage[candidate] - covered), candidate),
        )
        marginal_gain, covered = len(coverage[user] - covered), covered | coverage[user]
        expected.append((len(expected) + 1, user, marginal_gain, len(covered)))
    assert rows_of(seeding.select_seeds(graph, count, shortlist_size)) == expected
