"""Versioned table of directed links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    drop_self_loops,
    stack_user_ids,
    canonical_pair_columns,
)
from kithgraph.operators.logs import is_link_change_event, filter_link_changes
from kithgraph.operators.sieve import BloomFilter, apply_bloom_filter
from kithgraph.session import fits_broadcast
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize, materialize_with_count
from kithgraph.sources.versioned import COMPACT_AFTER, KeyedTable

_SCHEMA = (
    "user_id BIGINT, friend_id BIGINT, is_listed BOOLEAN, decided_at TIMESTAMP, "
    "decided_by BIGINT, flip INT"
)


class LinkTable:
    """Directed links and the latest event applied to each. Version 0 is the initial snapshot.

    A removed link is kept as a tombstone, so an older, late-arriving add cannot restore it. A
    row's ``flip`` is 1 if it added the link, -1 if it removed it, and 0 if it was a no-op.
    """

    def __init__(self, folder: Folder, compact_after: int = COMPACT_AFTER):
        self.table = KeyedTable(folder / "links", _SCHEMA, LINK_COLUMNS, compact_after)
        # Reverse index by ``friend_id``, without timestamps. Only ``index_listers`` writes to it.
        self._listers = KeyedTable(
            folder / "listers", _SCHEMA, LINK_COLUMNS[::-1], compact_after
        )
        self.ignored_events = KeyedTable(
            folder / "ignored_events", SCHEMAS["friend_events"], ["event_id"]
        )

    def start(self, timed_edges: DataFrame, dated: bool = True) -> None:
        """Write the initial snapshot, unless the table already exists.

        If ``dated``, each link keeps its earliest timestamp. Either way, any event takes
        precedence over a link from the snapshot.
        """
        links = timed_edges.filter(F.col("friend_id").isNotNull())
        self._add(0, links, F.min("listed_at") if dated else F.lit(None))

    def merge_events(self, events: DataFrame, version: int | None = None) -> None:
        """Upsert the latest event for each link, unless a newer one is already stored."""
        version = self.table.version + 1 if version is None else version
        latest = F.max(F.struct("event_at", "event_id", "is_listed")).alias("latest")
        merged = self.table.with_stored(filter_link_changes(events), latest).select(
            "*", "latest.*"
        )
        is_newer = F.col("stored_decided_by").isNull() | (
            F.struct("event_at", "event_id")
            > F.struct("stored_decided_at", "stored_decided_by")
        )
        event_columns = {
            "decided_at": F.col("event_at"),
            "decided_by": F.col("event_id"),
            "flip": F.expr("INT(is_listed) - zeroifnull(INT(stored_is_listed))"),
        }
        self.table.commit(version, merged.filter(is_newer).withColumns(event_columns))

    def quarantine(self, events: DataFrame) -> None:
        """Deduplicate and quarantine the events that neither add nor remove a link."""
        ignored = events.filter(~is_link_change_event()).distinct()
        self.ignored_events.commit(self.ignored_events.version + 1, ignored)

    def add_links(self, edges: DataFrame) -> None:
        """Insert links without timestamps, skipping any that already have a row or tombstone."""
        version = self.table.version + 1
        existing = self.table.unmerged(version, edges.select("user_id")).select(
            *LINK_COLUMNS
        )
        new_links = edges.select(*LINK_COLUMNS)
        existing, existing_count = materialize_with_count(
            apply_bloom_filter(existing, edges.select("user_id"))
        )
        if existing_count:
            bloom_filter = BloomFilter(existing, existing_count)
            false_positives = materialize(
                bloom_filter.passed(new_links)
                .distinct()
                .join(existing, LINK_COLUMNS, "left_anti")
            )
            new_links = bloom_filter.failed(new_links).unionByName(false_positives)
        self._add(version, new_links, F.lit(None))

    def _add(self, version: int, edges: DataFrame, decided_at: Column) -> None:
        defaults = {
            "is_listed": F.lit(True),
            "flip": F.lit(1),
            "decided_by": F.lit(None),
        }
        self.table.commit_grouped(version, edges, decided_at=decided_at, **defaults)

    def index_listers(self) -> None:
        """Apply any missing versions to the reverse index used for lookups by ``friend_id``."""
        aggregates = {"is_listed": F.max("is_listed"), "flip": F.max("flip")}
        null_columns = {"decided_at": F.lit(None), "decided_by": F.lit(None)}
        for version in sorted({*self.table.versions} - {*self._listers.versions}):
            self._listers.commit_grouped(
                version, self.table.changes(version), **aggregates, **null_columns
            )

    def links(
        self, version: int | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return ``user_id, friend_id, listed_at`` as of ``version`` (default: latest).

        If ``users`` is given, only their friend lists are read.
        """
        rows = (
            self.table.read(version)
            if users is None
            else self.table.lookup(users, version)
        )
        return rows.filter("is_listed").select(
            *LINK_COLUMNS, F.col("decided_at").alias("listed_at")
        )

    def flips(self, version: int) -> DataFrame:
        """Return the links added (``flip`` = 1) or removed (``flip`` = -1) in ``version``."""
        return (
            self.table.changes(version)
            .filter(F.col("flip") != 0)
            .select(*LINK_COLUMNS, "flip")
        )

    def weighted(self, version: int, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the links as of ``version`` as rows with a ``weight``, without a shuffle.

        A link may have several rows. Their weights sum to 1 if it exists and to 0 otherwise, so
        summing products of weights across joins gives correct results. ``lookup_keys`` has one
        column, ``user_id`` or ``friend_id``; if given, only matching links are guaranteed to have
        all of their rows.
        """
        by_friend = lookup_keys is not None and lookup_keys.columns == ["friend_id"]
        table = (
            self._listers
            if by_friend and self._listers.version >= version
            else self.table
        )
        weight = F.when(F.col("is_base"), F.col("is_listed").cast("int")).otherwise(
            F.col("flip")
        )
        rows = table.unmerged(version, lookup_keys).select(
            *LINK_COLUMNS, weight.alias("weight")
        )
        return rows.filter(F.col("weight") != 0)

    def signed(self, version: int, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Like ``weighted``, but return separate weights ``before`` and ``after`` the version."""
        previous = self.weighted(version - 1, lookup_keys).select(
            *LINK_COLUMNS, "weight", "weight"
        )
        deltas = self.flips(version).select(*LINK_COLUMNS, F.lit(0), "flip")
        return previous.union(deltas).toDF(*LINK_COLUMNS, "before", "after")

    def friendship_flips(self, version: int) -> DataFrame:
        """Return the friendships added (``flip`` = 1) or removed (-1) in ``version``."""
        is_forward = F.col("user_id") < F.col("friend_id")

        def friendship_indicator(weight: Column) -> Column:
            return F.sum(F.when(is_forward, weight)) * F.sum(
                F.when(~is_forward, weight)
            )

        affected_pairs = drop_self_loops(self.flips(version)).select(
            *canonical_pair_columns()
        )
        links = self.signed(
            version, stack_user_ids(affected_pairs, PAIR_COLUMNS)
        ).select("*", *canonical_pair_columns())
        if not fits_broadcast(affected_pairs):
            links = apply_bloom_filter(links, affected_pairs)
        links = links.join(affected_pairs, PAIR_COLUMNS, "left_semi")
        delta = friendship_indicator(F.col("after")) - friendship_indicator(
            F.col("before")
        )
        return (
            links.groupBy(*PAIR_COLUMNS)
            .agg(delta.alias("flip"))
            .filter(F.col("flip") != 0)
        )
