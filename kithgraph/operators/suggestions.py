"""Friend suggestions ("people you may know") and link prediction scores for suggested pairs.

Every common friend is counted, however popular, and the cost stays near linear with several hubs:

* Friends of an *ordinary* user are paired by a self-join; the list limit bounds their number.
* Users with the same set of *popular* friends form a *group* (the ``circle`` column) and are
  processed together.
* Two groups are matched on the least popular friend that they share. If a group has only a few
  friends more popular than that one, each subset of them is used as a join key. Candidates who
  share the same subset tie, and the smaller id wins, so only the first few per subset are needed.
* Groups are compared pairwise only where there would be more subsets than groups to compare.

Throughout, ``popular_graph`` is the subgraph in which each user lists only their popular friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    to_bidirectional_edges,
    user_lists_friend,
    canonical_pair_columns,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.lookups import PairLookups
from kithgraph.operators.ordering import GroupedWindow, top_per_group
from kithgraph.operators.similarity import (
    generate_candidate_pairs,
    compute_in_degrees,
    count_shared_ids,
)
from kithgraph.operators.skew import HotKeys
from kithgraph.session import get_list_limit, get_shuffle_partitions
from kithgraph.sources.scratch import materialize, materialize_with_count

# Keeps the subsets of one link within one small array. Above this, groups are compared pairwise.
_MAX_SUBSET_BITS = 16


def _candidates_via_ordinary_friends(graph: Graph, popular_graph: Graph) -> DataFrame:
    """Return a row with ``ordinary`` = 1 per pair and ordinary common friend, with ``popular`` counts.

    Each user's popular friends are carried through the join as an array. For the few users who
    have too many for that, the counts are computed separately and appended as extra rows.
    """
    entries_df = graph.attach(graph.ties, graph.popular, "friend_id", "left_anti")
    entries_df = materialize(
        popular_graph.lists.with_short_list(entries_df, "user_id", "popular")
    )
    # The self-join multiplies the rows, so its small input partitions must not be coalesced.
    partitioned_df = entries_df.select(*LINK_COLUMNS, "popular").repartition(
        get_shuffle_partitions(graph.spark), LINK_COLUMNS[1]
    )
    left_df, right_df = (
        partitioned_df.toDF(f"user_{side}", "friend_id", f"popular_{side}")
        for side in "ab"
    )
    joined_df = left_df.join(right_df, "friend_id").filter("user_a < user_b")
    popular_count = (
        F.size(F.array_intersect("popular_a", "popular_b"))
        .cast("bigint")
        .alias("popular")
    )
    candidates_df = joined_df.select(
        *PAIR_COLUMNS, F.lit(1).alias("ordinary"), popular_count
    )

    oversized_df = graph.attach(
        entries_df.select(*LINK_COLUMNS), popular_graph.popular, how="left_semi"
    )
    partners_df = oversized_df.join(
        entries_df.select(*LINK_COLUMNS).toDF("partner", "friend_id"), "friend_id"
    )
    pairs_df, _ = materialize_with_count(
        partners_df.select(*canonical_pair_columns("user_id", "partner")).distinct()
    )
    return union_by_name(
        candidates_df, popular_graph.lists.overlap(pairs_df).counts("popular")
    )


def _group_by_popular_friends(
    graph: Graph, popular_graph: Graph, min_common: int
) -> DataFrame:
    """Group the users who have at least ``min_common`` popular friends by their set of them.

    Returns ``user_id``, list ``size`` and ``circle``, the group id, which is the smallest member
    id. A user with a long list forms a singleton group. ``stretch`` is a range partition id that
    splits the users into ascending id ranges of about equal size.
    """
    eligible_df = popular_graph.lists.sizes("popular").filter(
        F.col("popular") >= min_common
    )
    list_sizes = graph.lists_of(eligible_df).links.groupBy("user_id")
    list_sizes = materialize(list_sizes.agg(F.count("*").alias("size")))
    is_long = F.col("size") > get_list_limit(graph.spark)
    hashed_df = popular_graph.lists.bounded_rows().join(
        list_sizes.filter(~is_long), "user_id"
    )
    hashed_df, row_count = materialize_with_count(
        hashed_df.withColumn("digest", F.xxhash64("friends"))
    )
    group_ids = hashed_df.groupBy("digest", F.col("friends").alias("circle_friends"))
    group_ids = group_ids.agg(F.min("user_id").alias("circle"))
    joined_df = HotKeys.find(hashed_df, "digest", row_count=row_count).join(
        hashed_df, group_ids, "digest"
    )
    grouped_df = joined_df.filter(F.col("friends") == F.col("circle_friends"))
    singletons_df = list_sizes.filter(is_long).withColumn("circle", F.col("user_id"))
    members_df = materialize(
        grouped_df.select(*singletons_df.columns).unionByName(singletons_df)
    )
    partitioned_df = members_df.repartitionByRange("user_id")
    return materialize(partitioned_df.withColumn("stretch", F.spark_partition_id()))


def _build_group_prefixes(group_graph: Graph, min_common: int) -> DataFrame:
    """Return the links on which a group can match another with ``min_common`` popular friends.

    ``above`` holds the group's friends who are more popular than the linked one. It is null if
    they have more subsets than there are groups listing that friend.
    """
    links_df = group_graph.lists.links()
    entries_df = group_graph.attach(links_df, compute_in_degrees(links_df), "friend_id")
    order = [F.desc("listers"), F.asc("friend_id")]
    preceding_window = (
        Window.partitionBy("user_id").orderBy(*order).rowsBetween(-_MAX_SUBSET_BITS, -1)
    )
    most_popular_df = top_per_group(entries_df, "user_id", order, _MAX_SUBSET_BITS + 1)
    most_popular_df = most_popular_df.withColumn(
        "above", F.collect_list("friend_id").over(preceding_window)
    )
    has_few_subsets = F.pow(F.lit(2), F.size("above")) <= F.col("listers")
    prefixes_df = links_df.join(most_popular_df, LINK_COLUMNS, "left")
    prefixes_df = prefixes_df.filter(
        F.col("position").isNull() | (F.col("position") >= min_common)
    )
    return materialize(
        prefixes_df.select(
            *LINK_COLUMNS, F.when(has_few_subsets, F.col("above")).alias("above")
        )
    )


def _match_by_subsets(
    prefixes_df: DataFrame,
    candidates_df: DataFrame,
    depths_df: DataFrame,
    hot_groups: HotKeys,
    min_common: int,
) -> DataFrame:
    """Return ``circle, friend_id, common_count`` for the first ``depth`` candidates per subset."""
    subset_mask = F.explode(F.expr("sequence(0, shiftleft(1, size(above)) - 1)"))
    subset = F.expr(
        "filter(above, (one, place) -> bit_get(choice, place) = 1) || array(friend_id)"
    )
    subsets_df = (
        prefixes_df.dropna()
        .withColumn("choice", subset_mask)
        .withColumn("shared", subset)
    )
    subsets_df, subset_count = materialize_with_count(
        subsets_df.filter(F.bit_count("choice") + 1 >= min_common).select(
            F.col("user_id").alias("circle"),
            "shared",
            F.xxhash64("shared").alias("digest"),
        )
    )
    subset_keys = ["digest", "shared"]
    postings_df, posting_count = materialize_with_count(
        hot_groups.join_many(
            candidates_df, subsets_df.withColumnRenamed("circle", "other"), ["other"]
        )
    )
    hot_subsets = HotKeys.find(postings_df, "digest", row_count=posting_count)
    id_window = GroupedWindow(subset_keys, ["friend_id"], F.col("stretch"), hot_subsets)
    lookups_df = subsets_df.join(depths_df, "circle")
    max_depths_df = materialize(
        lookups_df.groupBy(*subset_keys).agg(F.max("depth").alias("deepest"))
    )
    ranked_df = hot_subsets.join(
        id_window.sum_before(postings_df, F.lit(1), "place"), max_depths_df, subset_keys
    )

    # Join each posting list in pages of doubling size, so that no group reads far past its depth.
    page = F.floor(F.log2(F.col("place") + 1)).alias("page")
    requested_pages = F.explode(F.sequence(F.lit(0), F.floor(F.log2("depth")))).alias(
        "page"
    )
    ranked_df = materialize(
        ranked_df.filter("place < deepest").select(
            *subset_keys, page, "place", "friend_id"
        )
    )
    hot_keys = hot_subsets | HotKeys.find(subsets_df, "digest", row_count=subset_count)
    matches_df = hot_keys.join_many(
        lookups_df.select("*", requested_pages), ranked_df, [*subset_keys, "page"]
    ).filter("place < depth")
    return matches_df.select(
        "circle", "friend_id", F.size("shared").cast("bigint").alias("common_count")
    )


def _match_pairwise(
    group_graph: Graph, prefixes_df: DataFrame, min_common: int
) -> DataFrame:
    """Return ``circle, other, common_count`` for the group pairs where one has too many subsets."""
    flagged_df = prefixes_df.select(
        *LINK_COLUMNS, F.col("above").isNull().alias("leads")
    )
    candidates_df = generate_candidate_pairs(
        flagged_df, may_lead=F.col("leads")
    ).filter("user_a != user_b")
    pairs_df = count_shared_ids(
        group_graph, candidates_df.select(*canonical_pair_columns(*PAIR_COLUMNS))
    )
    matches_df = to_bidirectional_edges(
        pairs_df.filter(F.col("shared_count") >= min_common)
    )
    self_pairs_df = group_graph.lists.sizes("size").select("user_id", "user_id", "size")
    return materialize(
        matches_df.union(self_pairs_df).toDF("circle", "other", "common_count")
    )


def _candidates_via_popular_friends(
    graph: Graph, popular_graph: Graph, k: int, min_common: int
) -> DataFrame:
    """Return candidates scored by popular friends only, including all that can reach a top ``k``.

    A user skips at most themselves and the ids on their list, which bounds the ``depth`` to which
    any list of tied candidates has to be read.
    """
    list_limit = get_list_limit(graph.spark)
    depth = F.col("size") + k + 1
    members_df = _group_by_popular_friends(graph, popular_graph, min_common)
    group_graph = popular_graph.lists_of(
        members_df.filter(F.col("user_id") == F.col("circle"))
    )
    prefixes_df = _build_group_prefixes(group_graph, min_common)
    hot_groups = HotKeys.find(members_df, "circle")
    candidates_df = members_df.selectExpr(
        "circle AS other", "user_id AS friend_id", "stretch"
    )
    depths_df = members_df.groupBy("circle").agg(F.max(depth).alias("depth"))
    subset_matches_df = _match_by_subsets(
        prefixes_df, candidates_df, depths_df, hot_groups, min_common
    )
    pairwise_matches_df = _match_pairwise(group_graph, prefixes_df, min_common)

    max_depth = k + 1 + list_limit
    first_members_df = top_per_group(candidates_df, "other", ["friend_id"], max_depth)
    matches_df = union_by_name(
        subset_matches_df, pairwise_matches_df.join(first_members_df, "other")
    )
    scored_df = matches_df.groupBy("circle", "friend_id").agg(
        F.max("common_count").alias("common_count")
    )
    ranked_df = top_per_group(
        scored_df, "circle", [F.desc("common_count"), "friend_id"], max_depth
    )
    short_list_matches_df = hot_groups.join(
        members_df.filter(F.col("size") <= list_limit), ranked_df, "circle"
    )

    long_list_users_df = members_df.filter(F.col("size") > list_limit).select(
        "user_id", "circle"
    )
    return union_by_name(
        short_list_matches_df.filter(F.col("position") <= depth),
        subset_matches_df.join(long_list_users_df, "circle"),
        hot_groups.join(
            candidates_df,
            pairwise_matches_df.join(long_list_users_df, "circle"),
            "other",
        ),
    ).select(*LINK_COLUMNS, "common_count")


def suggest_friends(graph: Graph, k: int = 10, min_common: int = 2) -> DataFrame:
    """Return each user's exact top ``k`` candidates by common friends, excluding listed users.

    A candidate needs at least ``min_common`` common friends. Ties are broken by the smaller id.
    """
    popular_graph = Graph(
        graph.attach(graph.ties, graph.popular, "friend_id", "left_semi"), graph.hubs
    )
    popular_candidates_df = _candidates_via_popular_friends(
        graph, popular_graph, k, min_common
    )
    # Existing edges go through the same aggregation, which avoids an anti-join on all candidates.
    combined_df = union_by_name(
        _candidates_via_ordinary_friends(graph, popular_graph),
        popular_candidates_df.select(
            *canonical_pair_columns(), F.col("common_count").alias("popular")
        ),
        graph.edges.select(
            *canonical_pair_columns(),
            (F.col("user_id") < F.col("friend_id")).alias("ascending"),
        ),
    )
    per_pair = combined_df.filter(F.col("user_a") < F.col("user_b")).groupBy(
        *PAIR_COLUMNS
    )
    per_pair = per_pair.agg(
        (F.count("ordinary") + F.max("popular")).alias("common_count"),
        F.max("ascending").alias("a_to_b"),
        F.max(~F.col("ascending")).alias("b_to_a"),
    )
    candidates_df = to_bidirectional_edges(
        per_pair.filter(F.col("common_count") >= min_common)
    )
    unlisted_df = candidates_df.filter(~user_lists_friend()).withColumnRenamed(
        "friend_id", "candidate_id"
    )
    top_k_df = top_per_group(
        unlisted_df, "user_id", [F.desc("common_count"), "candidate_id"], k
    )
    return top_k_df.select("user_id", "candidate_id", "position", "common_count")


def compute_link_scores(graph: Graph, pairs_df: DataFrame) -> DataFrame:
    """Compute common-neighbor link prediction scores for a materialized table of distinct pairs.

    Adds ``common_count``, ``jaccard``, ``adamic_adar`` and both users' ``friend_count``.
    """
    subgraph = Graph(graph.ties, graph.hubs).lists_of(pairs_df, PAIR_COLUMNS)
    common_friends_df = graph.attach(
        subgraph.lists.overlap(pairs_df).members(), graph.degrees, "mutual_id"
    )
    totals_df = common_friends_df.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("common_count"),
        F.sum(1 / F.log("friend_count")).alias("adamic_adar"),
    )
    scored_df = graph.attach_both(
        pairs_df.join(totals_df, PAIR_COLUMNS, "left"), graph.degrees, "left"
    ).fillna(0)
    union_size = (
        F.col("friend_count_a") + F.col("friend_count_b") - F.col("common_count")
    )
    return scored_df.withColumn(
        "jaccard", F.zeroifnull(F.try_divide("common_count", union_size))
    )


def score_suggestions(graph: Graph, suggestions_df: DataFrame) -> DataFrame:
    """Add the ``compute_link_scores`` columns where ``user_id`` and ``candidate_id`` differ."""
    lookups = PairLookups(suggestions_df, "user_id", "candidate_id")
    return lookups.with_answers(
        compute_link_scores(lookups.prepare(graph), lookups.pairs)
    )


def compute_acceptance_rates(scored_df: DataFrame) -> DataFrame:
    """Count the shown, answered and accepted suggestions per ``common_count``.

    ``acceptance_rate`` is accepted divided by answered, or null if none were answered.
    """
    counts_df = scored_df.groupBy("common_count").agg(
        F.count("*").alias("shown_count"),
        F.count("accepted").alias("answered_count"),
        F.count_if("accepted").alias("accepted_count"),
    )
    return counts_df.withColumn(
        "acceptance_rate", F.try_divide("accepted_count", "answered_count")
    )
