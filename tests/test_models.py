"""Tests for ML model quality on held-out sample data and behavior on edge-case data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from kithgraph.learning import acceptance, attributes, communities, segments
from kithgraph.plans import models, structure_sql
from kithgraph.session import session_settings
from kithgraph.sources.dataset import SNAPSHOT_DATE
from tests import brute_force
from tests.odd_network import SPAMMER, make_edge_case_links, make_edge_case_tables
from tests.support import (
    AT_SCALE_CONF,
    at,
    to_bidirectional_links,
    create_df,
    create_graph,
    read_rows,
    rows_of,
    run_sql,
)


def _read_friends(data_dir):
    return brute_force.build_friend_sets(
        read_rows(data_dir, "friend_edges", "user_id", "friend_id")
    )


def _ages(data_dir):
    birth_dates = read_rows(data_dir, "profiles", "user_id", "dob")
    return {user: (SNAPSHOT_DATE - dob).days / 365 for user, dob in birth_dates if dob}


def _compute_auc(positive_scores, negative_scores):
    return np.searchsorted(np.sort(negative_scores), positive_scores).mean() / len(
        negative_scores
    )


def _assert_covers_non_training_users(predictions, labels, data_dir):
    all_users = [user for (user,) in read_rows(data_dir, "profiles", "user_id")]
    expected = [
        (user, user in labels)
        for user in all_users
        if user not in labels or user % 5 == 0
    ]
    assert [
        (user, is_held_out) for user, _, is_held_out in sorted(predictions)
    ] == sorted(expected)


def test_inferred_ages_beat_median_baseline(spark, medium_dir):
    ages = {user: age for user, age in _ages(medium_dir).items() if 0 <= age <= 110}
    predictions = models.infer_user_age(spark, medium_dir).collect()
    _assert_covers_non_training_users(predictions, ages, medium_dir)
    assert all(0 <= row.predicted_age <= 110 for row in predictions)
    median = statistics.median(age for user, age in ages.items() if user % 5)
    held_out = [
        (ages[user], predicted)
        for user, predicted, is_held_out in predictions
        if is_held_out
    ]
    total_abs_error = sum(abs(age - predicted) for age, predicted in held_out)
    assert total_abs_error < 0.7 * sum(abs(age - median) for age, _ in held_out)


def test_inferred_states_beat_majority_class_baseline(spark, medium_dir):
    states = {
        user: s
        for user, s in read_rows(medium_dir, "profiles", "user_id", "state")
        if s
    }
    predictions = models.infer_home_state(spark, medium_dir).collect()
    _assert_covers_non_training_users(predictions, states, medium_dir)
    train_counts = Counter(state for user, state in states.items() if user % 5)
    assert {row.predicted_state for row in predictions} <= train_counts.keys()
    held_out = [
        (states[user], predicted)
        for user, predicted, is_held_out in predictions
        if is_held_out
    ]
    majority_state = max(train_counts, key=train_counts.get)
    accuracy_gains = [
        (state == predicted) - (state == majority_state)
        for state, predicted in held_out
    ]
    assert statistics.mean(accuracy_gains) > 0.4


def test_held_out_labels_do_not_leak_into_predictions(spark, at_scale):
    graph = create_graph(spark, make_edge_case_links())
    profiles = make_edge_case_tables()["profiles"]
    altered_profiles = [
        (
            (row[0], "x", "x", "x", "Atlantis", date(1915, 1, 1))
            if row[0] % 5 == 0
            else row
        )
        for row in profiles
    ]

    def predict(rows):
        profiles_df = create_df(spark, rows, "profiles")
        ages_df = attributes.infer_ages(graph, profiles_df, SNAPSHOT_DATE)
        states_df = attributes.infer_states(graph, profiles_df)
        return [rows_of(df.drop("is_held_out")) for df in (ages_df, states_df)]

    assert predict(altered_profiles) == predict(profiles)


def test_high_degree_friends_contribute_to_predictions(spark):
    group_attributes = {0: ("Ohio", date(1990, 1, 1)), 1: ("Utah", date(1950, 1, 1))}
    pairs = [(a, b) for a, b in combinations(range(520), 2) if a % 2 == b % 2]
    graph = create_graph(spark, to_bidirectional_links(pairs))
    profiles = create_df(
        spark,
        [(n, "x", "x", "x", *group_attributes[n % 2]) for n in range(520)],
        "profiles",
    )
    states = rows_of(attributes.infer_states(graph, profiles))
    assert states == [(n, group_attributes[n % 2][0], True) for n in range(0, 520, 5)]
    ages = rows_of(attributes.infer_ages(graph, profiles, SNAPSHOT_DATE))
    assert [round(age) for _, age, _ in ages] == [30, 70] * 52


def test_predicted_state_is_null_without_training_profiles(spark):
    graph = create_graph(spark, to_bidirectional_links([(5, 10)]))
    profiles = create_df(
        spark, [(5, "x", "x", "x", "Ohio", date(1990, 1, 1))], "profiles"
    )
    assert rows_of(attributes.infer_states(graph, profiles)) == [(5, None, True)]


def test_acceptance_model_meets_auc_and_brier_thresholds_after_cutoff(
    spark, medium_dir
):
    feedback = read_rows(medium_dir, "suggestion_feedback")
    predictions = rows_of(models.predict_suggestion_acceptance(spark, medium_dir))
    held_out = sorted(row for row in feedback if row[3] >= at(days=21))
    assert [row[:3] for row in predictions] == [row[:3] for row in held_out]
    labeled = [
        (row[-1], response[-1])
        for row, response in zip(predictions, held_out)
        if response[-1] is not None
    ]
    probabilities, accepted = map(np.array, zip(*labeled))
    assert _compute_auc(probabilities[accepted], probabilities[~accepted]) > 0.78
    assert np.mean((probabilities - accepted) ** 2) < 0.85 * np.var(accepted)


def test_feedback_after_cutoff_does_not_leak_into_acceptance_model(spark):
    tables = make_edge_case_tables()
    graph = create_graph(spark, make_edge_case_links())

    def predict_probabilities(feedback):
        feedback_df = create_df(spark, feedback, "suggestion_feedback")
        profiles_df = create_df(spark, tables["profiles"], "profiles")
        predictions_df = acceptance.predict_acceptance(
            graph, profiles_df, feedback_df, at(days=21)
        )
        return [row[-1] for row in rows_of(predictions_df)]

    original = tables["suggestion_feedback"]
    flipped = [
        (*row[:4], not row[4]) if row[3] >= at(days=21) else row for row in original
    ]
    held_out = [row for row in original if row[3] >= at(days=21)]
    assert predict_probabilities(flipped) == pytest.approx(
        predict_probabilities(original)
    )
    assert predict_probabilities(held_out) == [0.5] * len(held_out)


def test_communities_are_connected_with_high_modularity(spark, medium_dir):
    friends = _read_friends(medium_dir)
    members = defaultdict(set)
    actual = rows_of(models.friend_communities(spark, medium_dir))
    assert [row[0] for row in actual] == sorted(friends)
    for user, *community in actual:
        members[tuple(community)].add(user)

    total_degree = sum(map(len, friends.values()))
    modularity = 0.0
    for (min_user_id, size), users in members.items():
        subgraph = {user: friends[user] & users for user in users}
        assert (min_user_id, size) == (min(users), len(users))
        assert brute_force.shortest_chains(subgraph, min_user_id)[0].keys() == users
        volume = sum(len(friends[user]) for user in users)
        modularity += (
            sum(map(len, subgraph.values())) / total_degree
            - (volume / total_degree) ** 2
        )
    assert modularity > 0.45


def test_hub_does_not_merge_separate_cliques(spark, at_scale):
    cliques = [range(start, start + 7) for start in (0, 10, 20)]
    pairs = [pair for clique in cliques for pair in combinations([*clique, 99], 2)]
    result_df = communities.find_communities(
        create_graph(spark, [*to_bidirectional_links(pairs), (0, 10), (5, None)])
    )
    assert [row[:2] for row in rows_of(result_df)[:-1]] == [
        (user, c[0]) for c in cliques for user in c
    ]


def test_tuning_settings_do_not_change_communities(spark):
    def compute_labels():
        return rows_of(
            communities.community_labels(create_graph(spark, make_edge_case_links()))
        )

    with session_settings(spark, AT_SCALE_CONF):
        at_scale_labels = compute_labels()
    assert compute_labels() == at_scale_labels


def test_shards_are_balanced_and_colocate_friends(spark, medium_dir, tmp_path):
    links = read_rows(medium_dir, "friend_edges", "user_id", "friend_id")
    friends = brute_force.build_friend_sets(links)
    assignments = rows_of(
        models.assign_users_to_shards(spark, medium_dir, str(tmp_path / "shards"))
    )
    shard_by_user = {user: shard for user, shard, *_ in assignments}
    assert [row[0] for row in assignments] == sorted(
        {user for link in links for user in link} - {None}
    )
    shard_sizes = Counter(shard_by_user.values())
    assert (
        shard_sizes.keys() == set(range(16))
        and max(shard_sizes.values()) < 1.05 * len(shard_by_user) / 16 + 1
    )
    for user, shard, friend_count, local_count in assignments:
        friend_shards = [shard_by_user[friend] for friend in friends.get(user, ())]
        assert (friend_count, local_count) == (
            len(friend_shards),
            friend_shards.count(shard),
        )
    assert sum(row[3] for row in assignments) > 0.55 * sum(
        row[2] for row in assignments
    )
    written_links = (
        spark.read.parquet(str(tmp_path / "shards/links")).drop("listed_at").collect()
    )
    assert Counter(map(tuple, written_links)) == Counter(
        (*link, shard_by_user[link[0]]) for link in links
    )


def test_segments_are_compact_and_features_match_reference(spark, medium_dir):
    friends = _read_friends(medium_dir)
    ages = _ages(medium_dir)
    expected = [
        (
            user,
            degree,
            clustering_coeff,
            statistics.mean(ages[friend] for friend in friends[user] & ages.keys()),
        )
        for user, degree, _, clustering_coeff, _ in run_sql(
            structure_sql.USER_CLUSTERING, medium_dir
        )[1]
        if friends[user] & ages.keys()
    ]
    actual = np.array(rows_of(models.segment_users(spark, medium_dir)))
    assert actual[:, :4] == pytest.approx(np.array(expected), rel=1e-12)

    features = np.column_stack([np.log(actual[:, 1]), actual[:, 2:4]])
    features, labels = (features - features.mean(0)) / features.std(0), actual[
        :, 4
    ].astype(int)
    centroids = np.array([features[labels == label].mean(0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == labels) > 0.95
    assert ((features - centroids[labels]) ** 2).sum() < 0.45 * (features**2).sum()


def test_identical_users_share_one_segment(spark):
    graph = create_graph(spark, to_bidirectional_links(combinations(range(4), 2)))
    profiles = create_df(
        spark, [(n, *[None] * 4, date(1990, 1, 1)) for n in range(4)], "profiles"
    )
    result_df = segments.segment_users(graph, profiles, SNAPSHOT_DATE)
    assert rows_of(result_df.select("user_id", "segment")) == [
        (user, 0) for user in range(4)
    ]


def test_friend_embeddings_are_more_similar_than_random_pairs(spark, medium_dir):
    friends = _read_friends(medium_dir)
    rows = models.embed_users(spark, medium_dir).collect()
    vectors = {row.user_id: np.array(row.embedding) for row in rows}
    rng, users = random.Random(0), list(friends)
    friend_similarities = [
        vectors[a] @ vectors[b] for a, b in brute_force.list_friend_pairs(friends)
    ]
    random_similarities = [
        vectors[a] @ vectors[b] for a, b in (rng.sample(users, 2) for _ in range(20000))
    ]
    assert _compute_auc(friend_similarities, random_similarities) > 0.85


def test_every_user_with_friends_has_unit_norm_embedding(spark, odd_dir, at_scale):
    rows = rows_of(models.embed_users(spark, odd_dir))
    friends = _read_friends(odd_dir)
    assert [row[:2] for row in rows] == [
        (user, len(friends[user])) for user in sorted(friends)
    ]
    vectors = np.array([row[2] for row in rows])
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)


def test_spam_account_has_highest_fake_score(spark, odd_dir, at_scale):
    scores = models.score_fake_accounts(spark, odd_dir).collect()
    assert len({row.user_id for row in scores}) == len(scores)
    assert all((row.fake_score > 0) == (row.main_reason is not None) for row in scores)
    top_account = max(scores, key=lambda row: row.fake_score)
    assert (
        top_account.user_id,
        top_account.listed_count,
        top_account.returned_count,
    ) == (SPAMMER, 14, 0)
