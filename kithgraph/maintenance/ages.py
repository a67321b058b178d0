"""Average friend ages, maintained incrementally from friend events and profile updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_days
from kithgraph.functions.text import address
from kithgraph.maintenance.links import LinkTable
from kithgraph.maintenance.profiles import ProfileTable
from kithgraph.operators.ages import known_ages, lister_age_totals, with_average_age
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize
from kithgraph.sources.versioned import IS_REMOVED, KeyedTable

_SCHEMA = "user_id BIGINT, address STRING, friend_count BIGINT, total_days BIGINT, avg_friend_age DOUBLE"
_TOTAL_COLUMNS = ["friend_count", "total_days"]


def _sum_per_listed_user(deltas: DataFrame) -> DataFrame:
    """Sum deltas per user. Input columns are the listed user's id, then ``_TOTAL_COLUMNS``."""
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return materialize(
        deltas.toDF("user_id", *_TOTAL_COLUMNS).groupBy("user_id").agg(*sums)
    )


class FriendAges:
    """Maintains each user's ``address`` and ``avg_friend_age``, with its exact count and sum.

    The address is null if the user has no profile, and the average is null if nobody lists the
    user as a friend. Batches only apply deltas to the totals, so a hub's incoming links are never
    re-aggregated. Links and profiles share one version sequence, and each version changes one of
    the two tables.
    """

    def __init__(self, folder: Folder, as_of: date):
        self.links = LinkTable(folder)
        self.profiles = ProfileTable(folder)
        self.table = KeyedTable(folder / "friend_ages", _SCHEMA, ["user_id"])
        self._as_of = as_of

    def start(self, timed_edges: DataFrame, profiles: DataFrame) -> None:
        """Write the initial links, profiles and averages, unless a previous run already did."""
        self.links.start(timed_edges)
        self.profiles.start(profiles)
        self._catch_up()

    def apply_events(self, events: DataFrame) -> None:
        """Merge a batch of friend events and update the averages."""
        self.links.merge_events(events, self._source_version + 1)
        self._catch_up()

    def apply_updates(self, updates: DataFrame) -> None:
        """Merge a batch of profile updates and update the addresses and averages."""
        self.profiles.merge_updates(updates, self._source_version + 1)
        self._catch_up()

    def ranking(self) -> DataFrame:
        """Return ``user_id, address, avg_friend_age`` for listed users who have a profile."""
        return self.table.read().select("user_id", "address", "avg_friend_age").dropna()

    @property
    def _source_version(self) -> int:
        return max(self.links.table.version, self.profiles.table.version)

    def _catch_up(self) -> None:
        is_removed = (F.col("friend_count") == 0) & F.col("address").isNull()
        for version in range(self.table.version + 1, self._source_version + 1):
            if version == 0:
                rows = self._first_rows()
            elif version in self.links.table.versions:
                rows = self._after_flipped_links(version)
            else:
                rows = self._after_changed_profiles(version)
            self.table.commit(
                version, with_average_age(rows).withColumn(IS_REMOVED, is_removed)
            )

    def _first_rows(self) -> DataFrame:
        profiles = self.profiles.profiles(0)
        totals = lister_age_totals(Graph(self.links.links(0)), profiles, self._as_of)
        return totals.join(
            profiles.select("user_id", address()), "user_id", "full"
        ).fillna(0)

    def _after_flipped_links(self, version: int) -> DataFrame:
        link_changes = self.links.flips(version)
        sign = F.col("flip")
        ages = known_ages(self.profiles.profiles(version, link_changes), self._as_of)
        with_ages = Graph(link_changes).attach(link_changes, ages, how="left")
        deltas = _sum_per_listed_user(
            with_ages.select("friend_id", sign, sign * F.zeroifnull("age_days"))
        )
        return self.table.plus(deltas, _TOTAL_COLUMNS).withColumnRenamed(
            "stored_address", "address"
        )

    def _after_changed_profiles(self, version: int) -> DataFrame:
        profile_changes = self.profiles.table.changes(version)
        new_age = age_days(self._as_of)
        old_age = age_days(self._as_of, "replaced_dob")
        age_deltas = profile_changes.withColumn(
            "shift", F.zeroifnull(new_age) - F.zeroifnull(old_age)
        )
        age_deltas = materialize(
            age_deltas.filter(F.col("shift") != 0).select("user_id", "shift")
        )
        links = self.links.weighted(version, age_deltas.select("user_id"))
        affected_links = Graph(links).attach(links, age_deltas)
        deltas = _sum_per_listed_user(
            affected_links.selectExpr("friend_id", "0", "weight * shift")
        )

        is_deleted = F.col("is_deleted")
        merged = self.table.plus(
            union_by_name(
                deltas, profile_changes.select("user_id", is_deleted, address())
            ),
            _TOTAL_COLUMNS,
            F.max(is_deleted).alias("is_deleted"),
            F.max("address").alias("address"),
        )
        current_address = F.when(is_deleted, None).otherwise(
            F.coalesce("address", "stored_address")
        )
        return merged.withColumn("address", current_address)
