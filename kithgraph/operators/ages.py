"""Friend age statistics and rankings.

A user's average is computed over their *listers* (everyone who lists them), so one-way links and
self-loops are included. A lister with no profile or birth date counts as age 0 and is still
included in the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import DAYS_PER_YEAR, age_days, average_age, today_utc
from kithgraph.functions.text import address, has_known_state
from kithgraph.operators.graph import Graph
from kithgraph.operators.lists import FriendLists
from kithgraph.operators.ordering import top_per_group, top_rows, with_position
from kithgraph.sources.reports import USER_AGE
from kithgraph.sources.scratch import materialize

# Bounds the rank error of an approximate percentile to 1/2000 of the group size.
_PERCENTILE_ACCURACY = 2000


def known_ages(profiles: DataFrame, as_of: date) -> DataFrame:
    """Return ``user_id`` and ``age_days`` for the profiles that have a birth date."""
    with_dob = profiles.filter(F.col("dob").isNotNull())
    return with_dob.select("user_id", age_days(as_of).alias("age_days"))


def attach_age(graph: Graph, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return the listed ``user_id`` and the lister's ``age_days`` (null if unknown) per link.

    Ages are joined to whole friend lists, which have far fewer rows than the individual links.
    """
    lists = FriendLists.build(graph.edges, graph.popular, graph.hubs)
    return lists.send(known_ages(profiles, as_of), "left").select("user_id", "age_days")


def lister_age_totals(graph: Graph, profiles: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each user's listers into ``friend_count``, ``known_count`` and ``total_days``.

    Ages are summed as integer days, so the total is exact for any number of listers.
    """
    listers = attach_age(graph, profiles, as_of).groupBy("user_id")
    return listers.agg(
        F.count("*").alias("friend_count"),
        F.count("age_days").alias("known_count"),
        F.sum(F.zeroifnull("age_days")).alias("total_days"),
    )


def with_average_age(totals: DataFrame) -> DataFrame:
    """Add ``avg_friend_age`` to rows that have ``total_days`` and ``friend_count``."""
    average = average_age(F.col("total_days"), F.col("friend_count"))
    return totals.withColumn("avg_friend_age", average)


def average_friend_ages(graph: Graph, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return each listed user's average friend age, both with and without unknown ages."""
    return with_average_age(lister_age_totals(graph, profiles, as_of)).select(
        "user_id",
        "friend_count",
        (F.col("friend_count") - F.col("known_count")).alias("unknown_count"),
        "avg_friend_age",
        average_age(F.col("total_days"), F.col("known_count")).alias("avg_known_age"),
    )


def attach_address(averages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``user_id, address, avg_friend_age`` for the users who have a profile."""
    return averages.join(profiles, "user_id").select(
        "user_id", address(), "avg_friend_age"
    )


def friend_age_table(
    graph: Graph, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the unsorted rows of the friend-age ranking. ``as_of`` defaults to today (UTC)."""
    return attach_address(
        average_friend_ages(graph, profiles, as_of or today_utc()), profiles
    )


def rank_by_age(table: DataFrame) -> DataFrame:
    """Sort by ``avg_friend_age`` descending, breaking ties by ascending ``user_id``."""
    return USER_AGE.sort(table)


def bottom_by_age(table: DataFrame, k: int = 15) -> DataFrame:
    """Return the last ``k`` rows of ``rank_by_age``, in the same order, without a full sort."""
    bottom_k = table.orderBy("avg_friend_age", F.desc("user_id")).limit(k)
    return top_rows(bottom_k, USER_AGE.order(), k)


def rank_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return each user's position and average in two rankings, null where the user is absent."""

    def rank_with_prefix(table: DataFrame, prefix: str) -> DataFrame:
        averages = materialize(table.select("user_id", "avg_friend_age"))
        ranked = with_position(averages, USER_AGE.order())
        return ranked.toDF(f"{prefix}_position", "user_id", f"{prefix}_avg")

    return rank_with_prefix(earlier, "earlier").join(
        rank_with_prefix(later, "later"), "user_id", "full"
    )


def bottom_per_state(
    averages: DataFrame, profiles: DataFrame, k: int = 15
) -> DataFrame:
    """Return the bottom ``k`` users in each known state, ordered as in ``bottom_by_age``."""
    with_state = averages.join(profiles.filter(has_known_state()), "user_id")
    bottom_k = top_per_group(
        with_state, "state", ["avg_friend_age", F.desc("user_id")], k
    )
    ranked = top_per_group(bottom_k, "state", USER_AGE.order(), k)
    return ranked.select("state", "position", "user_id", address(), "avg_friend_age")


def summarize_by_place(averages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up the count, mean, min and max of the averages by city, by state and overall."""
    location_columns = ["state", "city"]
    with_location = averages.join(profiles.fillna("", location_columns), "user_id")
    level = F.lit(["city", "state", "all"])[F.grouping("state") + F.grouping("city")]
    summary = with_location.rollup(*location_columns).agg(
        level.alias("level"),
        F.count("*").alias("user_count"),
        F.avg("avg_friend_age").alias("mean_age"),
        F.min("avg_friend_age").alias("min_age"),
        F.max("avg_friend_age").alias("max_age"),
    )
    return summary.fillna("", location_columns).select(
        "level", *location_columns, "user_count", "mean_age", "min_age", "max_age"
    )


def percentiles_by_state(
    averages: DataFrame,
    profiles: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of the averages in each known state, using mergeable sketches."""
    with_state = averages.join(profiles.filter(has_known_state()), "user_id")
    fractions = [percent / 100 for percent in percents]
    percentiles = with_state.groupBy("state").agg(
        F.count("*").alias("user_count"),
        F.percentile_approx("avg_friend_age", fractions, _PERCENTILE_ACCURACY).alias(
            "ages"
        ),
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), "ages")
    return percentiles.select(
        "*", F.explode(by_percent).alias("percent", "age_estimate")
    ).select("state", "percent", "user_count", "age_estimate")


def friend_age_stats(graph: Graph, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return the minimum, exact median and maximum known age of each user's friends.

    Friends are pre-aggregated by birth date, so even for the highest-degree user the median's
    window partition has at most one row per distinct date.
    """
    friend_ages = graph.attach(graph.ties, known_ages(profiles, as_of), "friend_id")
    per_day = friend_ages.groupBy("user_id", "age_days").agg(
        F.count("*").alias("friends"), F.min("friend_id").alias("first_id")
    )
    user_window = Window.partitionBy("user_id")
    cumulative_window = user_window.orderBy("age_days").rowsBetween(
        Window.unboundedPreceding, 0
    )
    midpoint_offset = 2 * F.sum("friends").over(cumulative_window) - F.sum(
        "friends"
    ).over(user_window)
    ranked = per_day.withColumn("past_half", midpoint_offset)
    age = F.col("age_days") / DAYS_PER_YEAR
    lower_median = F.min(F.when(F.col("past_half") >= 0, age))
    upper_median = F.min(F.when(F.col("past_half") > 0, age))
    return ranked.groupBy("user_id").agg(
        F.sum("friends").alias("known_count"),
        F.min(age).alias("min_age"),
        ((lower_median + upper_median) / 2).alias("median_age"),
        F.max(age).alias("max_age"),
        F.max_by("first_id", "age_days").alias("oldest_friend_id"),
    )
