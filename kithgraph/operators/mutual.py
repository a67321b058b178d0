"""Mutual friends: the intersection of the friend lists of two users who list each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.text import wrap_in_brackets, has_known_state, name_city
from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    to_bidirectional_edges,
    filter_by_user_ids,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.list_blocks import AdjacencyBlocks
from kithgraph.operators.ordering import top_per_group, top_rows
from kithgraph.sources.reports import PAIR_COUNT
from kithgraph.sources.scratch import materialize, materialize_with_metrics

# Number of longest friend lists to search in the first pass, per requested top pair.
_LISTS_PER_TOP_PAIR = 100


def mutual_friends(graph: Graph) -> DataFrame:
    """Return every friend pair with a ``mutual_friends`` array, ascending and possibly empty."""
    return graph.lists.overlap_of_friends().arrays()


def mutual_counts(graph: Graph) -> DataFrame:
    """Return every friend pair with its ``mutual_count``, which may be 0."""
    return AdjacencyBlocks.of(graph.hubs, graph.edges).overlap_of_friends().counts()


def compute_list_overlaps(graph: Graph) -> DataFrame:
    """Return ``mutual_counts`` with both list sizes and their Jaccard similarity as ``overlap``."""
    with_sizes = graph.attach_both(mutual_counts(graph), graph.lists.sizes("size"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("mutual_count")
    overlap = (F.col("mutual_count") / union_size).alias("overlap")
    return with_sizes.select(*PAIR_COLUMNS, "size_a", "size_b", "mutual_count", overlap)


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` pairs with the highest ``mutual_count``, breaking ties by smaller id."""
    return top_rows(counts, PAIR_COUNT.order(), k)


def top_mutual_pairs(graph: Graph, k: int = 10) -> DataFrame:
    """Return the ``top_pairs`` of the graph, computing ``mutual_counts`` only for candidates."""
    sizes = graph.edges.groupBy("user_id").agg(F.count("*").alias("size"))
    return top_pairs_by_list_size(graph, sizes, k)


def top_pairs_by_list_size(graph: Graph, sizes: DataFrame, k: int) -> DataFrame:
    """Return the exact ``top_mutual_pairs``, given an upper bound on list ``size`` per ``user_id``.

    A pair's mutual count cannot exceed the size of its shorter list. The top pairs among the
    longest lists therefore give a threshold that prunes most, and usually all, other lists.
    """
    sizes = materialize(sizes)

    def top_pairs_with_min_size(min_size: int) -> DataFrame:
        users = materialize(sizes.filter(F.col("size") >= min_size))
        edges = materialize(graph.attach(graph.edges, users, how="left_semi"))
        return top_pairs(mutual_counts(Graph(edges)), k)

    longest = sizes.orderBy(F.desc("size")).limit(k * _LISTS_PER_TOP_PAIR)
    cutoff = longest.agg(F.zeroifnull(F.min("size"))).first()[0]
    top_k, metrics = materialize_with_metrics(
        top_pairs_with_min_size(cutoff), bar=F.min("mutual_count")
    )
    threshold = metrics["bar"] if metrics["rows"] == k else 0
    return (
        top_k.orderBy("position").limit(k)
        if threshold >= cutoff
        else top_pairs_with_min_size(threshold)
    )


def join_mutual_profiles(
    graph: Graph, mutuals: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add the ``name_city`` of each row's ``mutual_id``, or null if it has no profile."""
    return graph.attach(
        mutuals, profiles.select("user_id", name_city()), "mutual_id", "left"
    )


def collect_profiles(mutual_profiles: DataFrame) -> DataFrame:
    """Aggregate the output of ``join_mutual_profiles`` into one row per pair.

    ``mutual_count`` counts all mutual friends and ``matched_count`` counts those with a profile.
    ``profiles`` formats the matched ones as ``[name:city,name:city]``, by ascending id.
    """
    labels = F.expr("listagg(name_city, ',') WITHIN GROUP (ORDER BY mutual_id)")
    return mutual_profiles.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("mutual_count"),
        F.count("name_city").alias("matched_count"),
        wrap_in_brackets(labels).alias("profiles"),
    )


def collect_all_mutual_profiles(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Run ``collect_profiles`` for every friend pair with at least one mutual friend."""
    mutuals = graph.lists.overlap_of_friends().members()
    return collect_profiles(join_mutual_profiles(graph, mutuals, profiles))


def mutual_friend_profiles(
    graph: Graph, profiles: DataFrame, first_id: int, second_id: int
) -> DataFrame:
    """Return ``user_a, user_b, profiles`` for two users, given in either order.

    The result is empty unless the two are friends and have a mutual friend. Only their two lists
    are read, and the profiles are filtered to the mutual friends before aggregation.
    """
    user_a, user_b = sorted((first_id, second_id))
    src, dst = F.col("user_id"), F.col("friend_id")
    is_mutual = (F.min(src) < F.max(src)).alias("is_mutual")
    is_partner = F.max(dst.isin(first_id, second_id) & (dst != src))
    neighbors = materialize(
        filter_by_user_ids(graph.edges, [first_id, second_id])
        .groupBy("friend_id")
        .agg(is_mutual, is_partner.alias("is_partner"))
    )
    mutual_ids = neighbors.filter("is_mutual").select(
        F.col("friend_id").alias("user_id")
    )
    mutual_profiles = profiles.join(mutual_ids, "user_id", "left_semi")
    mutual_profiles = mutual_profiles.select(
        F.struct("user_id", "name", "city").alias("profile")
    )
    result = union_by_name(neighbors, mutual_profiles).agg(
        ((F.count_if("is_partner") == 2) & F.bool_or("is_mutual")).alias("has_answer"),
        F.sort_array(F.collect_list("profile")).alias("profiles"),
    )
    return result.filter("has_answer").select(
        F.lit(user_a).cast("bigint").alias("user_a"),
        F.lit(user_b).cast("bigint").alias("user_b"),
        "profiles",
    )


def find_closest_friends(graph: Graph, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` friends by mutual count, flagging reciprocal selections."""
    order = [F.desc("mutual_count"), "friend_id"]
    closest = materialize(
        top_per_group(to_bidirectional_edges(mutual_counts(graph)), "user_id", order, k)
    )
    reversed_links = closest.select("friend_id", "user_id", F.lit(True)).toDF(
        *LINK_COLUMNS, "is_returned"
    )
    return (
        closest.join(reversed_links, LINK_COLUMNS, "left")
        .fillna({"is_returned": False})
        .select(*LINK_COLUMNS, "position", "mutual_count", "is_returned")
    )


def top_pairs_per_state(graph: Graph, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` friend pairs by mutual count, where both users live there."""
    residents = profiles.filter(has_known_state())
    with_states = graph.attach_both(
        graph.friendships, residents.select("user_id", "state")
    )
    same_state = with_states.filter("state_a = state_b").select(
        *PAIR_COLUMNS, F.col("state_a").alias("state")
    )
    counts = graph.lists.overlap(materialize(same_state)).counts()
    top_k = top_per_group(counts, "state", PAIR_COUNT.order(), k)
    with_names = graph.attach_both(top_k, residents.select("user_id", "name"))
    return with_names.select(
        "state", "position", *PAIR_COLUMNS, "name_a", "name_b", "mutual_count"
    )
