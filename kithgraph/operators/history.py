"""Historical views of the network, built from snapshot diffs and change log replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import epoch_minute, utc_day
from kithgraph.operators.edges import (
    PAIR_COLUMNS,
    canonical_pairs,
    drop_self_loops,
    is_friendship,
    canonical_pair_columns,
)
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.logs import (
    get_latest_link_changes,
    get_latest_profile_updates,
    filter_link_changes,
)
from kithgraph.operators.ordering import GroupedWindow
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize, materialize_with_metrics

_ADDRESS_COLUMNS = ["street", "city", "state"]


def diff_friendships(earlier: Graph, later: Graph) -> DataFrame:
    """Return friendships that ``formed`` or ``ended``, with their earlier mutual friend count."""
    is_earlier = F.col("is_earlier")
    is_a_to_b = F.col("user_id") < F.col("friend_id")
    edges = earlier.edges.withColumn("is_earlier", F.lit(True)).unionByName(
        later.edges.withColumn("is_earlier", F.lit(False))
    )
    pairs = canonical_pairs(
        edges,
        (F.max(is_earlier & is_a_to_b) & F.max(is_earlier & ~is_a_to_b)).alias(
            "before"
        ),
        (F.max(~is_earlier & is_a_to_b) & F.max(~is_earlier & ~is_a_to_b)).alias(
            "after"
        ),
    )
    outcome = F.when(F.col("after"), "formed").otherwise("ended").alias("outcome")
    changed_pairs = materialize(
        pairs.filter(F.col("before") != F.col("after")).select(*PAIR_COLUMNS, outcome)
    )
    return earlier.lists.overlap(changed_pairs).counts("earlier_mutual_count")


def _daily_friendship_deltas(
    snapshot_pairs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``day`` and ``flip`` per pair and day with changes: 1 formed, -1 ended, else 0."""
    is_a_to_b = F.col("user_id") < F.col("friend_id")
    daily_changes = materialize(
        get_latest_link_changes(drop_self_loops(changes), "day")
        .groupBy(*canonical_pair_columns(), "day")
        .agg(
            F.max(F.when(is_a_to_b, F.col("is_listed"))).alias("a_to_b"),
            F.max(F.when(~is_a_to_b, F.col("is_listed"))).alias("b_to_a"),
        )
    )
    timeline = union_by_name(
        daily_changes, snapshot_pairs.join(daily_changes, PAIR_COLUMNS, "left_semi")
    )
    pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy(F.asc_nulls_first("day"))
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(pair_window)
        for name in ("a_to_b", "b_to_a")
    }
    are_friends = is_friendship().eqNullSafe(True).cast("int")
    delta = are_friends - F.lag(are_friends, default=0).over(pair_window)
    return timeline.withColumns(forward_filled).select("day", delta.alias("flip"))


def compute_daily_friendship_totals(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the end-of-day total, formed and ended friendship counts for each UTC day of the log.

    Events are first aggregated to one row per pair and day, so both the per-pair window and the
    unpartitioned calendar window hold at most one row per day.
    """
    changes = filter_link_changes(events).withColumn("day", utc_day("event_at"))
    friendship_count = F.count_if(is_friendship())
    snapshot_pairs, metrics = materialize_with_metrics(
        canonical_pairs(edges), friendships=friendship_count
    )
    initial_count = metrics["friendships"]
    daily_counts = (
        _daily_friendship_deltas(snapshot_pairs, changes)
        .groupBy("day")
        .agg(
            F.count_if(F.col("flip") > 0).alias("formed_count"),
            F.count_if(F.col("flip") < 0).alias("ended_count"),
        )
    )
    epoch_day = F.unix_date("day")
    day_range = changes.agg(F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("all"))
    calendar = day_range.select(F.explode("all").alias("day"))
    calendar = calendar.select(F.date_from_unix_date("day").alias("day"))
    cumulative_delta = F.sum(F.col("formed_count") - F.col("ended_count")).over(
        Window.orderBy("day")
    )
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .select(
            "day",
            (cumulative_delta + initial_count).alias("friendship_count"),
            "formed_count",
            "ended_count",
        )
    )


def build_address_history(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history of numbered ``valid_from`` to ``valid_to`` periods.

    The snapshot address has a null ``valid_from`` and the current address a null ``valid_to``.
    An update that leaves the address unchanged does not open a period; a deletion closes one.
    """
    address = F.struct(*_ADDRESS_COLUMNS)
    deduplicated_updates = get_latest_profile_updates(
        updates.drop("name", "dob", "received_at"), "changed_at"
    )
    new_address = F.when(~F.col("is_deleted"), address).alias("home")
    versions = union_by_name(
        deduplicated_updates.select(
            "user_id", F.col("changed_at").alias("valid_from"), new_address
        ),
        profiles.select("user_id", address.alias("home")),
    )

    hot_keys = HotKeys.find(updates, "user_id")
    materialize_if_skewed = materialize if hot_keys else lambda df: df
    minute = epoch_minute("valid_from")
    asc_window = GroupedWindow(
        ["user_id"], [F.asc_nulls_first("valid_from")], minute, hot_keys
    )
    desc_window = GroupedWindow(
        ["user_id"], [F.desc_nulls_last("valid_from")], -minute, hot_keys
    )

    with_previous = asc_window.max_before(
        materialize_if_skewed(versions), F.struct("valid_from", "home"), "previous"
    )
    address_changes = materialize_if_skewed(
        with_previous.filter(~F.col("home").eqNullSafe(F.col("previous.home"))).drop(
            "previous"
        )
    )
    with_end_time = desc_window.max_before(
        address_changes, -F.unix_micros("valid_from"), "negated_end"
    )
    periods = materialize_if_skewed(with_end_time.filter(F.col("home").isNotNull()))
    return asc_window.sum_before(periods, F.lit(1), "earlier").select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("period"),
        "home.*",
        "valid_from",
        F.timestamp_micros(-F.col("negated_end")).alias("valid_to"),
    )
