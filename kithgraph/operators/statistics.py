"""Exact summary statistics for the whole graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import DAYS_PER_YEAR
from kithgraph.functions.text import has_known_state
from kithgraph.operators.ages import known_ages
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.mutual import mutual_counts
from kithgraph.operators.triangles import count_possible_pairs, find_triangles

UNKNOWN_AGE_BAND = -1
_YEARS_PER_BAND = 10


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(*single_row_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def summarize_graph(graph: Graph) -> DataFrame:
    """Return one row with the graph's size, reciprocity, max degree, triangles and transitivity."""
    totals_df = _combine_single_rows(
        graph.users.agg(F.count("*").alias("user_count")),
        graph.links.agg(
            F.count("*").alias("link_count"),
            F.count_if(F.col("user_id") == F.col("friend_id")).alias("self_link_count"),
        ),
        graph.degrees.agg(
            F.zeroifnull(F.sum("friend_count")).alias("tie_count"),
            F.zeroifnull(F.max("friend_count")).alias("max_friend_count"),
            F.sum(count_possible_pairs(F.col("friend_count"))).alias("wedges"),
        ),
        find_triangles(graph).agg(F.count("*").alias("triangle_count")),
    )
    one_way_count = F.col("link_count") - F.col("self_link_count") - F.col("tie_count")
    return totals_df.select(
        "user_count",
        "link_count",
        "self_link_count",
        one_way_count.alias("one_way_count"),
        F.shiftright("tie_count", 1).alias("friendship_count"),
        "max_friend_count",
        "triangle_count",
        F.try_divide(3 * F.col("triangle_count"), "wedges").alias("transitivity"),
    )


def compute_friend_count_distribution(graph: Graph) -> DataFrame:
    """Return the degree distribution: the user count and mean neighbor degree per friend count.

    The unpartitioned window has one row per distinct friend count, which is at most twice the
    square root of the number of friendships.
    """
    neighbor_degrees_df = graph.degrees.withColumnRenamed("friend_count", "theirs")
    per_user = graph.attach(graph.ties, neighbor_degrees_df, "friend_id").groupBy(
        "user_id"
    )
    per_user = per_user.agg(
        F.count("*").alias("friend_count"), F.avg("theirs").alias("neighbor_friends")
    )
    histogram_df = per_user.groupBy("friend_count").agg(
        F.count("*").alias("user_count"),
        F.avg("neighbor_friends").alias("mean_neighbor_friends"),
        F.count_if(F.col("neighbor_friends") > F.col("friend_count")).alias(
            "outnumbered_count"
        ),
    )
    cumulative_window = Window.orderBy(F.desc("friend_count"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("user_count").over(cumulative_window) / F.sum(
        "user_count"
    ).over(total_window)
    return histogram_df.select(
        "friend_count",
        "user_count",
        cumulative_share.alias("share_at_least"),
        "mean_neighbor_friends",
        "outnumbered_count",
    )


def _age_band(age_days_column: str) -> Column:
    band = (
        F.floor(F.col(age_days_column) / (DAYS_PER_YEAR * _YEARS_PER_BAND))
        * _YEARS_PER_BAND
    )
    return (
        F.when(F.col(age_days_column) >= 0, band)
        .otherwise(UNKNOWN_AGE_BAND)
        .cast("int")
    )


def compute_age_mixing(graph: Graph, profiles_df: DataFrame, as_of: date) -> DataFrame:
    """Count the friends that the users of each ten-year age band have in each band."""
    with_ages_df = graph.attach_both(
        graph.friendships, known_ages(profiles_df, as_of), "left"
    )
    by_bands = with_ages_df.groupBy(
        _age_band("age_days_a").alias("a"), _age_band("age_days_b").alias("b")
    )
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "user_band", "friend_band"
    )
    tie_counts_df = by_bands.count().select(both_directions, "count")
    matrix_df = tie_counts_df.groupBy("user_band", "friend_band").agg(
        F.sum("count").alias("tie_count")
    )
    band_total = F.sum("tie_count").over(Window.partitionBy("user_band"))
    return matrix_df.withColumn("share", F.col("tie_count") / band_total)


def compute_state_connections(graph: Graph, profiles_df: DataFrame) -> DataFrame:
    """Count the friendships per pair of states, also as a share of the possible user pairs."""
    residents_df = profiles_df.filter(has_known_state()).select("user_id", "state")
    state_columns = ["state_a", "state_b"]
    matrix_df = (
        graph.attach_both(graph.friendships, residents_df)
        .groupBy(
            F.least(*state_columns).alias("state_a"),
            F.greatest(*state_columns).alias("state_b"),
        )
        .agg(F.count("*").alias("friendship_count"))
    )
    populations_df = residents_df.groupBy("state").count()
    for side in "ab":
        matrix_df = matrix_df.join(
            populations_df.toDF(f"state_{side}", f"users_{side}"), f"state_{side}"
        )
    same_state_pairs = count_possible_pairs(F.col("users_a"))
    cross_state_pairs = F.col("users_a").cast("double") * F.col("users_b")
    possible_pairs = F.when(
        F.col("state_a") == F.col("state_b"), same_state_pairs
    ).otherwise(cross_state_pairs)
    connectedness = (F.col("friendship_count") / possible_pairs).alias("connectedness")
    return matrix_df.select(*state_columns, "friendship_count", connectedness)


def compute_closeness_by_mutual_count(
    graph: Graph, profiles_df: DataFrame
) -> DataFrame:
    """Return the pair count, same-city share and mean age gap per number of mutual friends.

    ``same_city_share`` covers the pairs where both users have a city and state. ``mean_age_gap``,
    in years, covers those where both have a birth date. Each is null if there are no such pairs.
    """
    location = F.when(
        has_known_state() & (F.col("city") != ""), F.struct("state", "city")
    )
    attributes_df = profiles_df.select("user_id", location.alias("place"), "dob")
    pairs_df = graph.attach_both(mutual_counts(graph), attributes_df, "left")
    return pairs_df.groupBy("mutual_count").agg(
        F.count("*").alias("pair_count"),
        F.avg((F.col("place_a") == F.col("place_b")).cast("int")).alias(
            "same_city_share"
        ),
        (F.avg(F.abs(F.datediff("dob_a", "dob_b"))) / DAYS_PER_YEAR).alias(
            "mean_age_gap"
        ),
    )
