"""Point-in-time lookups against the graph as of each request's timestamp.

A *timeline* has at most one ``is_listed`` value per link and timestamp ``at``, where a null
timestamp marks the initial state. An id that both users of a pair list at some point is counted
in one of three ways:

* If neither of its two links ever changes, it is counted once for all requests for the pair.
* If the pair is requested far more often than the links change, the changes are replayed into a
  running count for the pair, which the requests then read.
* Otherwise both links are resolved for each request with an as-of join.

This avoids a cross product of requests and changes for both frequently requested pairs and
frequently changing links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import epoch_minute
from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    stack_user_ids,
    order_pair_columns,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.logs import get_latest_link_changes, filter_link_changes
from kithgraph.operators.lookups import PairLookups
from kithgraph.operators.ordering import GroupedWindow
from kithgraph.operators.skew import HotKeys
from kithgraph.session import get_list_limit
from kithgraph.sources.scratch import (
    prepare_semi_join_keys,
    materialize,
    materialize_with_count,
)


def _order_groups_by_time(
    df: DataFrame, keys: list[str], tie_breaker: Column
) -> tuple[DataFrame, GroupedWindow]:
    """Materialize ``df`` and return it with a window partitioned by ``keys``, ordered by ``at``."""
    materialized, row_count = materialize_with_count(df)
    hot_keys = HotKeys.find(materialized, *keys, row_count=row_count)
    order = [F.asc_nulls_first("at"), tie_breaker]
    return materialized, GroupedWindow(keys, order, epoch_minute("at"), hot_keys)


def join_link_state_as_of(queries: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add ``is_listed`` to rows of ``user_id, friend_id, at``: whether the link existed at ``at``.

    This as-of join unions the queries with the changes and sorts them together, so the cost per
    link is the sum of the two row counts rather than their product.
    """
    is_query = F.col("is_listed").isNull()
    combined, link_window = _order_groups_by_time(
        union_by_name(queries, timeline), LINK_COLUMNS, is_query
    )
    change = F.when(~is_query, F.struct("at", "is_listed"))
    resolved = link_window.max_before(combined, change, "standing").filter(is_query)
    is_listed = F.col("standing.is_listed").eqNullSafe(True).alias("is_listed")
    return resolved.select(*queries.columns, is_listed)


def _explode_pair_links(df: DataFrame) -> DataFrame:
    """Explode each row into both users' links to ``mutual_id``, or to each other if it is null."""
    sides = df.withColumn("is_of_a", F.explode(F.lit([True, False])))
    links = sides.select("*", *order_pair_columns(F.col("is_of_a"), *LINK_COLUMNS))
    return links.withColumn("friend_id", F.coalesce("mutual_id", "friend_id"))


def _find_historical_mutuals(
    timeline: DataFrame, pairs: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Return each ``mutual_id`` both users of a pair ever list, with its links' ``change_count``."""
    change_counts = (
        timeline.filter(F.col("at").isNotNull()).groupBy(*LINK_COLUMNS).count()
    )
    mutuals = Graph(timeline.filter("is_listed"), hubs).lists.overlap(pairs).members()
    for user_column in PAIR_COLUMNS:
        counts = change_counts.toDF(user_column, "mutual_id", f"{user_column}_changes")
        mutuals = hubs.join(mutuals, counts, [user_column, "mutual_id"], "left")
    total_changes = F.zeroifnull("user_a_changes") + F.zeroifnull("user_b_changes")
    return materialize(
        mutuals.select(*pairs.columns, "mutual_id", total_changes.alias("change_count"))
    )


def _count_by_as_of_join(
    mutuals: DataFrame, timeline: DataFrame, lookups: PairLookups
) -> DataFrame:
    """Return a ``were_friends`` row per request, plus a 0 or 1 ``term`` per id in ``mutuals``."""
    candidates = union_by_name(lookups.with_answers(mutuals, "inner"), lookups.valid)
    queries = _explode_pair_links(candidates).select(
        "request_id", "mutual_id", "at", *LINK_COLUMNS
    )
    grouped = join_link_state_as_of(queries, timeline).groupBy(
        "request_id", "mutual_id"
    )
    both_exist = F.bool_and("is_listed")
    is_direct_link = F.col("mutual_id").isNull()
    return grouped.agg(
        (both_exist & is_direct_link).alias("were_friends"),
        (both_exist & ~is_direct_link).cast("bigint").alias("term"),
    )


def _count_by_event_replay(
    mutuals: DataFrame, timeline: DataFrame, lookups: PairLookups, hubs: HotKeys
) -> DataFrame:
    """Return each request with ``term``, the number of ``mutuals`` both users list at that time."""
    is_side_a = F.col("is_of_a")
    is_request = F.col("request_id").isNotNull()
    changes = hubs.join_many(timeline, _explode_pair_links(mutuals), LINK_COLUMNS)
    changes, mutual_window = _order_groups_by_time(
        changes, [*PAIR_COLUMNS, "mutual_id"], is_side_a
    )
    for name, is_side in (("a", is_side_a), ("b", ~is_side_a)):
        changes = mutual_window.max_before(
            changes, F.when(is_side, F.struct("at", "is_listed")), name
        )
    a_listed, b_listed = (F.col(f"{side}.is_listed").eqNullSafe(True) for side in "ab")
    is_mutual = F.col("is_listed") & F.when(is_side_a, b_listed).otherwise(a_listed)
    delta = (is_mutual.cast("int") - (a_listed & b_listed).cast("int")).alias("step")

    requests = lookups.with_answers(
        prepare_semi_join_keys(mutuals.select(*PAIR_COLUMNS)), "left_semi"
    )
    combined = union_by_name(changes.select(*PAIR_COLUMNS, "at", delta), requests)
    combined, pair_window = _order_groups_by_time(combined, PAIR_COLUMNS, is_request)
    return pair_window.sum_before(combined, F.col("step"), "term").filter(is_request)


def compute_mutual_counts_as_of(
    graph: Graph, events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``were_friends`` and ``mutual_count`` for each request as of its ``requested_at``."""
    lookups = PairLookups(requests.withColumnRenamed("requested_at", "at"))
    hubs = lookups.prepare(graph).hubs | HotKeys.find(events, *LINK_COLUMNS)
    changes = get_latest_link_changes(filter_link_changes(events), "event_at")
    timeline = union_by_name(
        changes.select(*LINK_COLUMNS, F.col("event_at").alias("at"), "is_listed"),
        graph.links.withColumn("is_listed", F.lit(True)),
    )
    requested_users = prepare_semi_join_keys(
        stack_user_ids(lookups.pairs, PAIR_COLUMNS)
    )
    timeline = materialize(hubs.join(timeline, requested_users, "user_id", "left_semi"))
    mutuals = _find_historical_mutuals(timeline, lookups.counted_pairs, hubs)

    change_count = F.col("change_count")
    is_hot_pair = F.col("times_asked") > F.greatest(
        change_count, F.lit(get_list_limit(graph.spark))
    )
    static_counts = (
        mutuals.filter(change_count == 0)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("term"))
    )
    changing = mutuals.filter(change_count > 0)
    as_of_counts = _count_by_as_of_join(
        changing.filter(~is_hot_pair), timeline, lookups
    )
    partial_counts = union_by_name(
        as_of_counts, lookups.with_answers(static_counts, "inner")
    )
    to_replay, replay_count = materialize_with_count(changing.filter(is_hot_pair))
    if replay_count:
        partial_counts = union_by_name(
            partial_counts, _count_by_event_replay(to_replay, timeline, lookups, hubs)
        )
    return partial_counts.groupBy("request_id").agg(
        F.bool_or("were_friends").alias("were_friends"),
        F.sum("term").alias("mutual_count"),
    )
