"""Versioned table of user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.logs import PROFILE_FIELDS
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.files import Folder
from kithgraph.sources.versioned import KeyedTable

_SCHEMA = (
    f"{SCHEMAS['profiles']}, is_deleted BOOLEAN, changed_at TIMESTAMP, update_id BIGINT, "
    "replaced_dob DATE"
)


class ProfileTable:
    """Profiles and the latest update applied to each. Version 0 is the initial snapshot.

    A deleted profile is kept as a tombstone, so an older, late-arriving update cannot restore it.
    ``replaced_dob`` is the birth date before the update, which age totals need to retract.
    """

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "profiles", _SCHEMA, ["user_id"])

    def start(self, profiles: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        null_columns = dict.fromkeys(
            ["changed_at", "update_id", "replaced_dob"], F.lit(None)
        )
        self.table.commit(
            0, profiles.withColumns({"is_deleted": F.lit(False), **null_columns})
        )

    def merge_updates(self, updates: DataFrame, version: int | None = None) -> None:
        """Upsert the latest update for each user, unless a newer one is already stored."""
        version = self.table.version + 1 if version is None else version
        sort_key = F.struct("changed_at", "update_id")
        update = F.struct("changed_at", "update_id", "is_deleted", *PROFILE_FIELDS)
        merged = self.table.with_stored(
            updates, F.max_by(update, sort_key).alias("latest")
        )
        is_newer = F.col("stored_update_id").isNull() | (
            sort_key > F.struct("stored_changed_at", "stored_update_id")
        )
        upserts = merged.select("*", "latest.*").filter(is_newer)
        profile_columns = {
            name: F.when(~F.col("is_deleted"), F.col(name)) for name in PROFILE_FIELDS
        }
        self.table.commit(
            version,
            upserts.withColumns(
                {**profile_columns, "replaced_dob": upserts.stored_dob}
            ),
        )

    def profiles(
        self, version: int | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return non-deleted profiles with ``last_update_id``, optionally only for ``users``."""
        rows = (
            self.table.read(version)
            if users is None
            else self.table.lookup(users, version)
        )
        return rows.filter(~F.col("is_deleted")).select(
            "user_id", *PROFILE_FIELDS, F.col("update_id").alias("last_update_id")
        )
