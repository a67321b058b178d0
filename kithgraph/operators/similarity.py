"""Set similarity joins that find users, friends or not, with overlapping friend lists.

A naive self-join on the listed id would pair up all users who list a hub. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) avoids that without losing a pair: with all ids ordered by
ascending frequency, two lists that share ``t`` ids still share one after the last ``t - 1`` are
dropped from each. Only these candidate pairs are verified against their full lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import shuffled
from kithgraph.operators.edges import PAIR_COLUMNS, canonical_pair_columns
from kithgraph.operators.frames import columns_except
from kithgraph.operators.graph import Graph
from kithgraph.operators.ordering import GroupedWindow, top_per_group
from kithgraph.operators.skew import HotKeys
from kithgraph.session import get_list_limit, get_shuffle_partitions
from kithgraph.sources.scratch import materialize, materialize_with_count

# Floating-point tolerance, so that a bound such as 0.3 * 10 never evaluates to slightly above 3.
_EPSILON = 1e-9
# A hub's list is ranked in 4,096 buckets per popularity level.
_BUCKET_SHIFT = 64 - 12


def compute_in_degrees(links_df: DataFrame) -> DataFrame:
    """Return the in-degree (``listers``) of each listed ``user_id``. Links must be distinct."""
    return links_df.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count("*").alias("listers")
    )


def generate_candidate_pairs(
    entries_df: DataFrame,
    keys: Sequence[str] = ("friend_id",),
    may_lead: Column | None = None,
) -> DataFrame:
    """Self-join ``entries_df`` on ``keys``, returning a ``user_a, user_b`` row per ordered pair.

    ``entries_df`` must be materialized and already filtered to the ids worth joining on. Only rows
    that satisfy ``may_lead`` become ``user_a``. Other columns get the suffixes ``_a`` and ``_b``.
    Large groups are split into blocks, so that a task joins at most about the list limit of users
    on each side.
    """
    spark = entries_df.sparkSession
    side_filters = {
        "a": F.lit(True) if may_lead is None else may_lead,
        "b": F.lit(True),
    }
    block_counts = [
        F.ceil(F.count_if(condition) / get_list_limit(spark)).alias(f"blocks_{side}")
        for side, condition in side_filters.items()
    ]
    large_groups_df, _ = materialize_with_count(
        entries_df.groupBy(*keys).agg(*block_counts).filter("blocks_b > 1")
    )
    with_blocks_df = entries_df.join(large_groups_df, list(keys), "left").fillna(
        1, ["blocks_a", "blocks_b"]
    )
    value_columns = columns_except(entries_df, [*keys, "user_id"])
    join_keys = [*keys, "block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        side_df = with_blocks_df.filter(
            side_filters[side] & (F.col("blocks_a") > 0)
        ).select(
            *keys,
            F.pmod(shuffled("user_id"), f"blocks_{side}").alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other_side}") - 1)).alias(
                f"block_{other_side}"
            ),
            F.col("user_id").alias(f"user_{side}"),
            *(F.col(name).alias(f"{name}_{side}") for name in value_columns),
        )
        return side_df.repartition(get_shuffle_partitions(spark), *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .drop("block_a", "block_b")
    )


def _drop_most_popular(graph: Graph, entries_df: DataFrame, count: int) -> DataFrame:
    """Drop the ``count`` ids with the highest in-degree (``listers``) from each user's entries."""
    most_popular_df = top_per_group(
        entries_df, "user_id", [F.desc("listers"), "friend_id"], count
    )
    dropped_df = most_popular_df.groupBy("user_id").agg(
        F.collect_list("friend_id").alias("dropped")
    )
    is_dropped = F.array_contains("dropped", F.col("friend_id")).eqNullSafe(True)
    return (
        graph.attach(entries_df, dropped_df, how="left")
        .filter(~is_dropped)
        .drop("dropped")
    )


def count_shared_ids(graph: Graph, candidates_df: DataFrame) -> DataFrame:
    """Deduplicate the candidate pairs and add the exact ``shared_count`` of their two lists."""
    return graph.lists.overlap(materialize(candidates_df.distinct())).counts(
        "shared_count"
    )


def find_overlapping_pairs(
    graph: Graph,
    entries_df: DataFrame,
    min_shared: int,
    keys: Sequence[str] = ("friend_id",),
) -> DataFrame:
    """Return the pairs ``user_a < user_b`` whose ``shared_count`` is at least ``min_shared``.

    ``entries_df`` is a materialized table of the graph's links with the ``listers`` count of their
    ``keys``. Keys in addition to ``friend_id`` restrict the pairs to users in the same group.
    """
    prefixes_df = materialize(_drop_most_popular(graph, entries_df, min_shared - 1))
    candidates_df = (
        generate_candidate_pairs(prefixes_df, keys)
        .filter("user_a < user_b")
        .select(*PAIR_COLUMNS)
    )
    return count_shared_ids(graph, candidates_df).filter(
        F.col("shared_count") >= min_shared
    )


def _with_list_stats(graph: Graph) -> DataFrame:
    """Return each link with its friend's ``listers`` and its list's ``size`` and ``fingerprint``.

    The fingerprint is a 64-bit bitmap in which each id on the list sets one bit.
    """
    lists = graph.lists
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("friend_id"), 64)
    )
    list_stats = lists.links().groupBy("user_id")
    list_stats = list_stats.agg(
        F.count("*").alias("size"), F.bit_or(bit).alias("fingerprint")
    )
    entries_df = lists.send(list_stats).toDF(
        "friend_id", "user_id", "size", "fingerprint"
    )
    return materialize(
        graph.attach(entries_df, compute_in_degrees(lists.links()), "friend_id")
    )


def _build_prefix_entries(
    graph: Graph, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return each list's prefix: the entries that can be the rarest id shared with a similar list.

    ``remaining`` counts the entry itself and the more popular ids on its list.
    """
    popularity_level = F.floor(4 * F.log2("listers"))
    popularity_window = GroupedWindow(
        keys=["user_id"],
        order=[F.desc("level"), "draw", "friend_id"],
        stretch=F.struct(-F.col("level"), F.shiftright("draw", _BUCKET_SHIFT)),
        hot=graph.hubs,
    )
    entries_df = _with_list_stats(graph).filter(
        (F.col("size") >= min_shared) & (popularity_level > 0)
    )
    entries_df = entries_df.withColumns(
        {"level": popularity_level, "draw": shuffled("friend_id")}
    )
    ranked_df = popularity_window.sum_before(entries_df, F.lit(1), "more_popular")
    remaining = (F.col("more_popular") + 1).alias("remaining")
    min_overlap = F.greatest(
        F.col("size") * (min_similarity - _EPSILON), F.lit(min_shared)
    )
    with_remaining_df = ranked_df.select(
        "user_id", "friend_id", "size", "fingerprint", remaining
    )
    return with_remaining_df.filter(F.col("remaining") >= min_overlap)


def _find_similar_pairs(
    graph: Graph, prefixes_df: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Self-join ``prefixes_df`` and return the qualifying pairs with their exact scores.

    The shorter list of a pair is side ``a`` of the join. It must share a larger fraction of its
    ids, so a shorter prefix is enough (Xiao, Wang, Lin and Yu, 2008). Every bit in which two
    fingerprints differ implies an id that is on only one list (Sandes, Teodoro and Melo, 2020).
    These bounds prune most candidates before they are shuffled.
    """

    def required_overlap(total_size: Column) -> Column:
        fraction = min_similarity / (1 + min_similarity) - _EPSILON
        return F.greatest(total_size * fraction, F.lit(min_shared))

    in_short_prefix = F.col("remaining") >= required_overlap(2 * F.col("size"))
    pairs_df = generate_candidate_pairs(
        materialize(prefixes_df), may_lead=in_short_prefix
    )
    pairs_df = pairs_df.filter(
        "size_a < size_b OR (size_a = size_b AND user_a < user_b)"
    )
    total_size = F.col("size_a") + F.col("size_b")
    shared_count = F.col("shared_count")
    hamming_distance = F.bit_count(
        F.col("fingerprint_a").bitwiseXOR(F.col("fingerprint_b"))
    )
    max_overlap = F.least(
        "remaining_a", "remaining_b", (total_size - hamming_distance) / 2
    )
    candidates_df = pairs_df.filter(max_overlap >= required_overlap(total_size)).select(
        *PAIR_COLUMNS, "size_a", "size_b"
    )

    similarity = (shared_count / (total_size - shared_count)).alias("similarity")
    scored_df = count_shared_ids(graph, candidates_df).select(
        *canonical_pair_columns(*PAIR_COLUMNS), shared_count, similarity
    )
    return scored_df.filter(
        (shared_count >= min_shared) & (F.col("similarity") >= min_similarity)
    )


def find_similar_lists(
    graph: Graph, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all pairs whose lists reach ``min_shared`` ids and a Jaccard ``min_similarity``."""
    prefixes_df = _build_prefix_entries(graph, min_similarity, min_shared)
    return _find_similar_pairs(graph, prefixes_df, min_similarity, min_shared)


def _find_duplicate_candidates(profiles_df: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the accounts with a repeated name and birth date hash (``person``), and its hot keys."""
    normalized_df = profiles_df.select(
        "user_id", F.lower(F.trim("name")).alias("name"), "dob"
    )
    normalized_df = normalized_df.filter(
        (F.col("name") != "") & F.col("dob").isNotNull()
    )
    normalized_df = materialize(
        normalized_df.withColumn("person", F.xxhash64("name", "dob"))
    )
    duplicate_keys_df = (
        normalized_df.groupBy("person").count().filter(F.col("count") > 1)
    )
    hot_keys = HotKeys.find(normalized_df, "person")
    return (
        materialize(
            hot_keys.join(normalized_df, duplicate_keys_df, "person", "left_semi")
        ),
        hot_keys,
    )


def find_duplicate_accounts(
    graph: Graph, profiles_df: DataFrame, min_shared: int = 2
) -> DataFrame:
    """Return account pairs with the same name and birth date and at least ``min_shared`` shared ids.

    Names are trimmed and compared case-insensitively.
    """
    accounts_df, hot_keys = _find_duplicate_candidates(profiles_df)
    candidate_graph = graph.lists_of(accounts_df)
    keys = ["person", "friend_id"]
    entries_df = graph.attach(
        candidate_graph.lists.links(), accounts_df.select("user_id", "person")
    )
    in_degrees_df = entries_df.groupBy(*keys).agg(F.count("*").alias("listers"))
    entries_df = materialize(
        (hot_keys | graph.hubs).join(entries_df, in_degrees_df, keys)
    )

    pairs_df = find_overlapping_pairs(candidate_graph, entries_df, min_shared, keys)
    is_same_person = (F.col("name_a") == F.col("name_b")) & (
        F.col("dob_a") == F.col("dob_b")
    )
    return (
        graph.attach_both(pairs_df, accounts_df)
        .filter(is_same_person)
        .select(*PAIR_COLUMNS, F.col("dob_a").alias("dob"), "shared_count")
    )
