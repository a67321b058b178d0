"""Tests for community detection and connected-component splitting without a per-user shuffle."""

import random
from itertools import combinations, pairwise

import pytest

from kithgraph.learning import communities
from kithgraph.operators.blocks import LinkBlocks
from kithgraph.session import HOT_KEY_ROWS, session_settings
from tests.support import (
    to_bidirectional_links,
    create_df,
    create_graph,
    rows_of,
    task_totals,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
USER_IDS = random.Random(0).sample(range(-(2**61), 2**61), 2400)


def test_community_detection_shuffles_fewer_rows_than_user_count(spark):
    cliques = [USER_IDS[start : start + 8] for start in range(0, len(USER_IDS), 8)]
    graph = create_graph(
        spark,
        to_bidirectional_links(
            pair for clique in cliques for pair in combinations(clique, 2)
        ),
    )
    assert graph.degrees.count() == len(USER_IDS)
    with session_settings(spark, NO_BROADCAST_CONF), task_totals(spark) as metrics:
        actual = rows_of(communities.find_communities(graph))
    assert actual == sorted(
        (user, min(clique), 8) for clique in cliques for user in clique
    )
    assert metrics["shuffled"] < len(USER_IDS)


@pytest.mark.parametrize("hot_key_rows", ["20", "100000"])
def test_disconnected_communities_are_split_regardless_of_block_size(
    spark, hot_key_rows
):
    chain, leaves = USER_IDS[:40], USER_IDS[40:70]
    links = to_bidirectional_links(
        [*pairwise(chain), *((chain[0], leaf) for leaf in leaves)]
    )
    second_community = [chain[10], *chain[20:23]]
    components = [
        chain[:10] + leaves,
        chain[10:11],
        chain[11:20],
        chain[20:23],
        chain[23:],
    ]
    labels = [(user, int(user in second_community)) for user in chain + leaves]
    with session_settings(spark, {**NO_BROADCAST_CONF, HOT_KEY_ROWS: hot_key_rows}):
        graph = create_graph(spark, links)
        labels_df = create_df(spark, labels, "user_id BIGINT, community BIGINT")
        with LinkBlocks.of_friendships(graph) as blocks:
            result_df = communities._split_into_components(
                blocks, graph.degrees.join(labels_df, "user_id")
            )
        assert rows_of(result_df) == sorted(
            (user, min(members), len(members))
            for members in components
            for user in members
        )
