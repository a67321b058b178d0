"""Versioned table of friend lists. A newer export replaces each list it contains in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LINK_COLUMNS
from kithgraph.operators.skew import HotKeys, group_by_balanced
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize, materialize_with_count
from kithgraph.sources.versioned import IS_REMOVED, KeyedTable

_KEY_COLUMNS = [*LINK_COLUMNS, "is_member"]


def _entries(lists: DataFrame) -> DataFrame:
    """Explode each list into one row per id, plus a sentinel row that preserves empty lists."""
    ids = F.concat(F.array("user_id"), F.coalesce("friends", F.array()))
    rows = lists.select(
        "user_id", F.posexplode(ids).alias("place", "friend_id")
    ).dropna()
    return rows.select(*LINK_COLUMNS, (F.col("place") > 0).alias("is_member"))


class ListTable:
    """Friend lists stored as one row per entry, so that no list has to fit in a single task."""

    def __init__(self, folder: Folder):
        schema = "user_id BIGINT, friend_id BIGINT, is_member BOOLEAN"
        self.table = KeyedTable(folder / "lists", schema, _KEY_COLUMNS)

    def start(self, lists: DataFrame) -> None:
        """Write the initial ``user_id, friends`` snapshot, unless the table already exists."""
        self.table.commit_grouped(0, _entries(lists))

    def edges(self) -> DataFrame:
        """Return ``user_id, friend_id`` per entry, plus a row with null ``friend_id`` per list."""
        friend_id = F.when(F.col("is_member"), F.col("friend_id")).alias("friend_id")
        return self.table.read().select("user_id", friend_id)

    def merge_export(self, exported: DataFrame) -> DataFrame:
        """Replace the lists of the users in ``exported`` and return a merge report for all users.

        ``outcome`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the user is not in
        the export. Only changed entries are written.
        """
        is_stored = F.col("is_stored")
        is_exported = F.col("is_exported")
        exported = materialize(exported.select("user_id", "friends"))
        combined = (
            self.table.read()
            .withColumn("is_new", F.lit(False))
            .unionByName(_entries(exported).withColumn("is_new", F.lit(True)))
        )
        entries = group_by_balanced(
            combined, _KEY_COLUMNS, combined.count(), "user_id"
        ).agg(
            F.bool_or(~F.col("is_new")).alias("is_stored"),
            F.bool_or("is_new").alias("is_exported"),
        )
        comparison, row_count = materialize_with_count(
            entries.select(*_KEY_COLUMNS, is_stored, is_exported)
        )
        report = materialize(_report(comparison))
        changed_users = report.filter(
            F.col("outcome").isin("inserted", "updated")
        ).select("user_id")
        hot_keys = HotKeys.find(comparison, "user_id", row_count=row_count)
        changes = hot_keys.join(
            comparison.filter(is_stored != is_exported),
            changed_users,
            "user_id",
            "left_semi",
        )
        self.table.commit(
            self.table.version + 1, changes.withColumn(IS_REMOVED, is_stored)
        )
        return report


def _report(comparison: DataFrame) -> DataFrame:
    is_stored = F.col("is_stored")
    is_exported = F.col("is_exported")
    is_member = F.col("is_member")
    per_user = comparison.groupBy("user_id").agg(
        F.count_if(is_member & is_stored).alias("stored_count"),
        F.count_if(is_member & is_exported & ~is_stored).alias("added_count"),
        F.count_if(is_member & is_stored & ~is_exported).alias("missing_count"),
        F.bool_or(is_stored).alias("has_stored"),
        F.bool_or(is_exported).alias("has_export"),
    )
    removed_count = F.when(F.col("has_export"), F.col("missing_count")).otherwise(0)
    outcome = (
        F.when(~F.col("has_stored"), "inserted")
        .when(~F.col("has_export"), "kept")
        .when(F.col("added_count") + removed_count == 0, "unchanged")
        .otherwise("updated")
    )
    return per_user.select(
        "user_id",
        outcome.alias("outcome"),
        (F.col("stored_count") + F.col("added_count") - removed_count).alias(
            "friend_count"
        ),
        "added_count",
        removed_count.alias("removed_count"),
    )
