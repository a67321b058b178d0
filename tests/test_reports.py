"""Tests for the five reports on dirty input and for write/read round trips of their layouts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import kithgraph as kg
from kithgraph.functions.dates import today_utc
from kithgraph.session import session_settings
from tests.seven_users import ADJACENCY, AS_OF, MUTUAL_FRIENDS, PROFILES
from tests.support import (
    create_df,
    list_part_files,
    rows_of,
    write_lines,
    read_output_lines,
)


@pytest.fixture
def load(spark, tmp_path):
    def load_network(adjacency=ADJACENCY, profiles=PROFILES):
        adjacency_df = kg.read_adjacency(
            spark, write_lines(tmp_path / "adjacency.txt", adjacency)
        )
        profiles_df = kg.read_profiles(
            spark, write_lines(tmp_path / "profiles.txt", profiles)
        )
        return kg.Graph.from_lists(adjacency_df), profiles_df

    return load_network


def _format_report_lines(df, layout):
    return [row.line for row in layout.sort(df).select(layout.line()).collect()]


def _get_average_friend_ages(network, as_of=AS_OF):
    return dict(kg.friend_age_table(*network, as_of).drop("address").collect())


def _profiles_with_birth_date(user, birth_date):
    return [
        (
            f"{line.rsplit(',', 1)[0]},{birth_date}"
            if line.startswith(f"{user},")
            else line
        )
        for line in PROFILES
    ]


@pytest.mark.parametrize(
    "pair",
    [(0, 10), (1, 1), (3, 4), (1, 99)],
    ids=["strangers", "same", "no_mutual", "unknown"],
)
def test_pair_without_mutual_friends_has_no_profile_row(load, pair):
    assert kg.mutual_friend_profiles(
        *load([*ADJACENCY, "1\t1", "0\t10"]), *pair
    ).isEmpty()


def test_mutual_friend_without_profile_yields_empty_list(load):
    network = load(profiles=[line for line in PROFILES if not line.startswith("2,")])
    assert _format_report_lines(
        kg.mutual_friend_profiles(*network, 10, 1), kg.PAIR_PROFILES
    ) == ["1,10\t[]"]


def test_one_way_link_forms_no_pair_but_counts_toward_target_user_average(load):
    graph, profiles = load([*ADJACENCY, "5\t4", "4\t3,3"])
    assert (
        _format_report_lines(kg.mutual_friends(graph), kg.PAIR_LIST) == MUTUAL_FRIENDS
    )
    averages = _get_average_friend_ages((graph, profiles))
    assert averages[4] == 47.0
    assert 5 not in averages


def test_self_loop_makes_user_their_own_mutual_friend(load):
    graph, profiles = load([*ADJACENCY, "4\t4"])
    assert _format_report_lines(kg.mutual_friends(graph), kg.PAIR_LIST) == [
        *MUTUAL_FRIENDS[:-1],
        "3,4\t4",
    ]
    result_df = kg.mutual_friend_profiles(graph, profiles, 3, 4)
    assert _format_report_lines(result_df, kg.PAIR_PROFILES) == ["3,4\t[Eli:Eugene]"]
    assert _get_average_friend_ages((graph, profiles))[4] == 57.0


def test_user_without_profile_counts_as_age_zero_and_is_not_ranked(load):
    averages = _get_average_friend_ages(load(profiles=_profiles_with_birth_date(4, "")))
    assert averages[3] == 22.25
    assert 4 not in averages


@pytest.mark.parametrize(("written", "average"), [("n/a", 0.0), ("7/1/2021", -1.0)])
def test_unparseable_and_future_birth_dates(load, written, average):
    ages_df = kg.friend_age_table(
        *load(profiles=_profiles_with_birth_date(3, written)), AS_OF
    )
    assert kg.rank_by_age(ages_df).drop("address").collect()[-1] == (4, average)


def test_as_of_date_defaults_to_today(load):
    network = load()
    assert _get_average_friend_ages(network, None) == _get_average_friend_ages(
        network, today_utc()
    )


def test_bottom_k_breaks_ties_in_full_ranking_order(spark):
    ages_df = create_df(
        spark, [(n, 1.0) for n in range(5)], "user_id BIGINT, avg_friend_age DOUBLE"
    )
    assert kg.bottom_by_age(ages_df, 2).collect() == [(1, 3, 1.0), (2, 4, 1.0)]


@pytest.mark.parametrize(
    ("layout", "schema", "rows"),
    [
        (
            kg.PAIR_LIST,
            "user_a BIGINT, user_b BIGINT, mutual_friends ARRAY<BIGINT>",
            [(-(2**63), 1, [-3, 2**63 - 1]), (1, 2, [])],
        ),
        (
            kg.PAIR_COUNT,
            "user_a BIGINT, user_b BIGINT, mutual_count BIGINT",
            [(-1, 2**40, 0), (1, 2, 2**40)],
        ),
        (
            kg.USER_AGE,
            "user_id BIGINT, address STRING, avg_friend_age DOUBLE",
            [(1, ' "a\tb" ,🙂,', -0.25), (2, ",,", 1234.5678)],
        ),
    ],
    ids=["pair_list", "pair_count", "user_age"],
)
def test_report_round_trip_preserves_schema_and_rows(
    spark, tmp_path, layout, schema, rows
):
    original_df = create_df(spark, rows, schema)
    path = str(tmp_path / "report")
    kg.write_report(original_df, path, layout)
    loaded_df = kg.read_report(spark, path, layout)
    assert (loaded_df.dtypes, rows_of(loaded_df)) == (original_df.dtypes, rows)


def test_profile_report_reads_back_as_formatted_text(spark, load, tmp_path):
    path = str(tmp_path / "report")
    kg.write_report(kg.mutual_friend_profiles(*load(), 1, 10), path, kg.PAIR_PROFILES)
    assert rows_of(kg.read_report(spark, path, kg.PAIR_PROFILES)) == [
        (1, 10, "[Cy:Chicago]")
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_report_lines_are_globally_sorted_across_part_files(
    spark, tmp_path, single_file
):
    counts_df = spark.range(3000).select(
        F.col("id"), F.col("id") + 1, F.col("id") * 7919 % 101
    )
    path = Path(tmp_path / "report")
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        report_df = counts_df.toDF("user_a", "user_b", "mutual_count")
        kg.write_report(report_df, str(path), kg.PAIR_COUNT, single_file)
    users = sorted(range(3000), key=lambda user: (-(user * 7919 % 101), user))
    assert read_output_lines(path) == [
        f"{user},{user + 1}\t{user * 7919 % 101}" for user in users
    ]
    assert len(list_part_files(path)) == (1 if single_file else 12)
