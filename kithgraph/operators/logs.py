"""Filtering and deduplication for the two change logs: friend events and profile updates.

Both use last-write-wins by event time, regardless of arrival order. Timestamp ties are broken by
the event or update id, and rows with the same id are redelivered duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.frames import columns_except

PROFILE_FIELDS = ["name", "street", "city", "state", "dob"]


def is_link_change_event() -> Column:
    """Return whether a friend event adds or removes a link. All other events are no-ops."""
    return (
        F.col("kind").isin("add", "remove") & F.col("friend_id").isNotNull()
    ).eqNullSafe(True)


def filter_link_changes(events: DataFrame) -> DataFrame:
    """Return link add and remove events; ``is_listed`` is whether the link exists afterwards."""
    is_listed = (F.col("kind") == "add").alias("is_listed")
    return events.filter(is_link_change_event()).select(
        "user_id", "friend_id", "event_at", "event_id", is_listed
    )


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side aggregation."""
    value_columns = columns_except(df, keys)
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def get_latest_link_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest ``filter_link_changes`` row per link and any ``extra_keys``."""
    return latest(
        changes, ["user_id", "friend_id", *extra_keys], ["event_at", "event_id"]
    )


def get_latest_profile_updates(updates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest profile update per user and any ``extra_keys``."""
    return latest(updates, ["user_id", *extra_keys], ["changed_at", "update_id"])
