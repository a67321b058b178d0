"""Data quality checks for records that the reports would drop or silently distort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_days, parse_birth_date, is_date_rolled_over
from kithgraph.operators.edges import (
    PAIR_COLUMNS,
    to_bidirectional_edges,
    canonical_pairs,
    drop_self_loops,
    is_friendship,
    link_counts,
    user_lists_friend,
)
from kithgraph.operators.graph import Graph
from kithgraph.sources.exports import filter_valid_lines
from kithgraph.sources.scratch import materialize


def validate_files(parsed: DataFrame) -> DataFrame:
    """Count parsed lines per ``source`` and ``file_name``, and report whether all are valid."""
    is_invalid = F.col("reason").isNotNull()
    file_stats = parsed.groupBy("source", "file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_invalid).alias("invalid_count"),
        F.count_distinct(F.when(~is_invalid, F.col("user_id"))).alias("user_count"),
        F.min(F.when(is_invalid, F.col("line_id"))).alias("first_invalid_line_id"),
    )
    return file_stats.withColumn("passes_strict", F.col("invalid_count") == 0)


def find_suspect_birth_dates(parsed: DataFrame, as_of: date) -> DataFrame:
    """Find valid profile lines whose date is ``unreadable``, ``rolled`` over or ``future``."""
    dob_text, dob = F.col("dob_text"), F.col("dob")
    finding = (
        F.when(dob.isNull(), "unreadable")
        .when(is_date_rolled_over(dob_text, dob), "rolled")
        .when(age_days(as_of) < 0, "future")
    )
    with_dob = filter_valid_lines(parsed).withColumn(
        "dob", F.explode(F.array(parse_birth_date(dob_text)))
    )
    findings = with_dob.select(
        "line_id", "user_id", "dob_text", "dob", finding.alias("finding")
    )
    return findings.filter(F.col("finding").isNotNull())


def find_profile_mismatches(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Reconcile the graph with the profiles and return a ``finding`` for each mismatched id."""
    dob_flags = profiles.select("user_id", F.col("dob").isNotNull().alias("has_dob"))
    users = link_counts(graph.links).join(dob_flags, "user_id", "full").fillna(0)
    is_missing_profile = F.col("has_dob").isNull()
    finding = (
        F.when(is_missing_profile & (F.col("lists_count") == 0), "unknown_user")
        .when(is_missing_profile, "no_profile")
        .when(F.col("listed_by_count") == 0, "never_listed")
        .when(~F.col("has_dob"), "no_birth_date")
    )
    findings = users.select(
        "user_id", finding.alias("finding"), "lists_count", "listed_by_count"
    )
    return findings.filter(F.col("finding").isNotNull())


def link_directions(timed_edges: DataFrame) -> DataFrame:
    """Return each linked pair with its ``direction`` and earliest ``listed_at`` timestamp."""
    pairs = canonical_pairs(timed_edges, F.min("listed_at").alias("first_listed_at"))
    direction = (
        F.when(is_friendship(), "both")
        .when(F.col("a_to_b"), "a_to_b")
        .otherwise("b_to_a")
    )
    return pairs.select(*PAIR_COLUMNS, direction.alias("direction"), "first_listed_at")


def _aggregate_per_lister(pairs: DataFrame, *aggregates: Column) -> DataFrame:
    links_by_user = (
        to_bidirectional_edges(pairs).filter(user_lists_friend()).groupBy("user_id")
    )
    reciprocated_count = F.count_if(is_friendship()).alias("returned_count")
    return links_by_user.agg(
        F.count("*").alias("listed_count"), reciprocated_count, *aggregates
    )


def _count_with_mutual_friends() -> Column:
    return F.count_if(F.col("mutual_count") > 0).alias("with_mutual_count")


def reciprocity_counts(graph: Graph) -> DataFrame:
    """Count outgoing (``listed_count``) and reciprocated (``returned_count``) links per user.

    Only users who list at least one other user are included.
    """
    return _aggregate_per_lister(canonical_pairs(graph.edges))


def reciprocity_and_mutual_counts(graph: Graph) -> DataFrame:
    """Return ``reciprocity_counts`` with an additional ``with_mutual_count`` column.

    It counts the listed users who have a mutual friend with the lister. Self-loops are ignored.
    """
    pairs = materialize(canonical_pairs(graph.edges))
    lists = Graph(drop_self_loops(graph.edges), graph.hubs).lists
    return _aggregate_per_lister(
        lists.overlap(pairs).counts(), _count_with_mutual_friends()
    )


def find_low_reciprocity_users(graph: Graph, min_listed: int = 10) -> DataFrame:
    """Find users who list at least ``min_listed`` others, fewer than half of whom reciprocate.

    Returns the same columns as ``reciprocity_and_mutual_counts``, but intersects friend lists only
    for the few flagged users.
    """
    listed_count = F.col("listed_count")
    reciprocated_count = F.col("returned_count")
    is_flagged = (listed_count >= min_listed) & (2 * reciprocated_count < listed_count)
    flagged = materialize(reciprocity_counts(graph).filter(is_flagged))
    loop_free_graph = Graph(drop_self_loops(graph.edges), graph.hubs)
    flagged_links = materialize(
        loop_free_graph.lists_of(flagged).links.toDF(*PAIR_COLUMNS)
    )
    pair_counts = (
        loop_free_graph.lists_of(flagged_links, PAIR_COLUMNS)
        .lists.overlap(flagged_links)
        .counts()
    )
    per_lister = pair_counts.groupBy(F.col("user_a").alias("user_id")).agg(
        _count_with_mutual_friends()
    )
    return flagged.join(per_lister, "user_id")
