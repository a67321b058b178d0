"""Versioned Parquet tables with atomic batch commits.

Each batch is written to its own folder and becomes visible only once it is marked finished.
Committed data is never overwritten, renamed or deleted, so a crash at any point leaves the table at
its last committed version. Once an instance has written to a table, it must remain the only writer.

Large layers of a keyed table are hash-partitioned into shards by the first key column, so key
lookups read only the matching partitions.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.operators.sieve import BloomFilter, apply_bloom_filter
from kithgraph.operators.skew import group_by_balanced
from kithgraph.session import fits_broadcast, get_shard_rows
from kithgraph.sources.files import Folder, OwnedFolder
from kithgraph.sources.scratch import (
    prepare_semi_join_keys,
    materialize_with_count,
    save_with_metrics,
)

_LOG = logging.getLogger(__name__)

IS_REMOVED = "is_removed"
COMPACT_AFTER = 16
# Layer kinds: a single batch, a compaction of all batches since the last snapshot, the full table.
_CHANGES = "changes"
_BUNDLE = "bundle"
_SNAPSHOT = "snapshot"
_LAYOUT_FILE = "_layout.json"
_MAX_SHARDS = 1 << 16


@dataclass(frozen=True)
class _Layer:
    """A committed folder. ``shard_count`` is a power of two; ``filled`` lists non-empty shards."""

    kind: str
    version: int
    path: str
    rows: int
    shard_count: int = 1
    filled: Sequence[int] = ()

    def paths(self, shards: Collection[int] | None) -> list[str]:
        """Return the paths to read for ``shards``, or for the whole layer if it is ``None``.

        The shard ids must come from a partitioning at least as fine as this layer's.
        """
        if shards is None or self.shard_count == 1:
            return [self.path]
        matching_shards = {shard % self.shard_count for shard in shards}.intersection(
            self.filled
        )
        return [f"{self.path}/shard={shard}" for shard in sorted(matching_shards)]


class BatchLog:
    """An append-only table of versioned batches. Commits are idempotent per version."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._known: dict[str, _Layer] = {}
        self._is_writer = False

    @property
    def versions(self) -> list[int]:
        """The committed versions, in ascending order."""
        return [layer.version for layer in self._listed(_CHANGES)]

    @property
    def version(self) -> int:
        """The latest committed version, or -1 for a new table."""
        return max(self.versions, default=-1)

    def commit(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` as batch ``version``, unless that version is already committed."""
        if version not in self.versions:
            self._write(_CHANGES, version, rows)

    def read(self, version: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``version``."""
        return self._scan(self._listed(_CHANGES, version))

    def batch(self, version: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan(
            [{layer.version: layer for layer in self._listed(_CHANGES)}[version]]
        )

    def _write(self, kind: str, version: int, rows: DataFrame) -> None:
        self._finish(
            kind, version, *self._save(self._typed(rows), f"{kind}-{version:010d}")
        )

    def _typed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            *extra_columns,
        )

    def _finish(
        self, kind: str, version: int, attempt: OwnedFolder, layout: dict
    ) -> None:
        attempt.write_note(_LAYOUT_FILE, json.dumps(layout))
        attempt.mark_finished()
        self._known[attempt.path] = _Layer(kind, version, attempt.path, **layout)
        self._is_writer = True
        _LOG.info("committed %s", attempt.path)

    def _attempt(self, prefix: str) -> OwnedFolder:
        return OwnedFolder(
            self._folder.spark, (self._folder / f"{prefix}-{uuid.uuid4().hex}").path
        )

    def _save(self, rows: DataFrame, prefix: str) -> tuple[OwnedFolder, dict]:
        attempt = self._attempt(prefix)
        return attempt, save_with_metrics(rows, attempt)[1]

    def _listed(self, kind: str, max_version: int | None = None) -> list[_Layer]:
        """Return the committed layers of one kind, oldest first.

        The writer skips the directory listing because its cache already holds every layer.
        """
        for name in [] if self._is_writer else self._folder.names():
            if (
                folder := self._folder / name
            ).path not in self._known and folder.is_finished():
                layer_kind, version, _ = name.split("-")
                layout = json.loads(folder.read_note(_LAYOUT_FILE))
                self._known[folder.path] = _Layer(
                    layer_kind, int(version), folder.path, **layout
                )
        layers = (layer for layer in self._known.values() if layer.kind == kind)
        visible = (
            layer
            for layer in layers
            if max_version is None or layer.version <= max_version
        )
        return sorted(visible, key=lambda layer: layer.version)

    def _scan(
        self, layers: Sequence[_Layer], shards: Collection[int] | None = None
    ) -> DataFrame:
        paths = [path for layer in layers for path in layer.paths(shards)]
        reader = self._folder.spark.read.schema(self._schema)
        return reader.parquet(*paths, recursiveFileLookup=True)


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, where each batch upserts or deletes keys.

    Keys must not be null. Batches are compacted whenever a read would otherwise have to merge
    more than ``compact_after`` layers.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(folder, f"{schema}, {IS_REMOVED} BOOLEAN, _version BIGINT")
        self._keys = list(keys)
        self._columns = self._schema.names[:-2]
        self._compact_after = compact_after

    def commit(self, version: int, rows: DataFrame) -> None:
        """Upsert ``rows``, one per key. Rows where ``is_removed`` is true delete their key."""
        super().commit(version, self._stamped(rows, version))
        self._compact(version)

    def commit_grouped(self, version: int, rows: DataFrame, **values: Column) -> None:
        """Group ``rows`` by key and commit the result, with aggregates or literals as ``values``.

        A large batch is grouped and partitioned in a single shuffle and written once. The first
        key must be an id. ``rows`` is evaluated more than once, so it should be cheap to compute.
        """
        if version in self.versions:
            return
        max_rows = rows.count()
        shard_count = self._shard_count(max_rows)
        exprs = [
            expr.alias(name)
            for name, expr in {IS_REMOVED: F.lit(False), **values}.items()
        ]
        if shard_count == 1:
            self.commit(version, rows.groupBy(*self._keys).agg(*exprs))
            return
        sharded_df = rows.withColumn("shard", self._shard(self._keys[0], shard_count))
        grouped_df = group_by_balanced(sharded_df, self._keys, max_rows, "shard").agg(
            *exprs
        )
        attempt = self._attempt(f"{_CHANGES}-{version:010d}")
        written_shards = self._write_shards(
            self._typed(self._stamped(grouped_df, version), "shard"), attempt
        )
        row_count = (
            attempt.spark.read.schema(self._schema).parquet(attempt.path).count()
        )
        layout = {
            "rows": row_count,
            "shard_count": shard_count,
            "filled": written_shards,
        }
        self._finish(_CHANGES, version, attempt, layout)
        self._compact(version)

    def _compact(self, version: int) -> None:
        base, *deltas = self._layers(version)
        if len(deltas) < self._compact_after or deltas[-1].kind == _BUNDLE:
            return
        # Write a full snapshot only once the cumulative cost of re-bundling the deltas matches it.
        unbundled_rows = sum(layer.rows for layer in deltas if layer.kind == _CHANGES)
        if sum(layer.rows for layer in deltas) ** 2 >= 2 * base.rows * max(
            unbundled_rows, 1
        ):
            self._write(_SNAPSHOT, version, self._stamped(self.read(version), version))
        else:
            self._write(_BUNDLE, version, self._scan(deltas))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of ``version``."""
        layers = self._layers(version)
        rows = self._scan(layers[:1])
        delta_df = self._scan(layers[1:])
        if len(layers) > 1:
            unchanged_df = self._without(
                rows, delta_df, sum(layer.rows for layer in layers[1:])
            )
            rows = unchanged_df.unionByName(self._newest(delta_df, layers[1:]))
        return self._live(rows)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of ``read`` matching ``keys``, which must have the first key column."""
        layers = self._layers(version)
        keys = keys.select(*(name for name in self._keys if name in keys.columns))
        return self._live(self._newest(self._matching(layers, keys), layers))

    def lookup_where(
        self, keys: DataFrame, condition: Column, version: int
    ) -> DataFrame:
        """Return the rows of ``lookup`` that satisfy a highly selective ``condition``.

        A small key set is broadcast. For a large one, only keys that satisfy the condition in some
        batch are shuffled, at the cost of a second scan. ``keys`` is evaluated more than once.
        """
        if fits_broadcast(keys):
            return self.lookup(keys, version).filter(condition)
        key_columns = [name for name in self._keys if name in keys.columns]
        stored_df = self.unmerged(version, keys.select(self._keys[0]))
        candidate_keys, count = materialize_with_count(
            stored_df.filter(condition).select(*key_columns)
        )
        return self.lookup(
            BloomFilter(candidate_keys, count).passed(keys), version
        ).filter(condition)

    def with_stored(
        self, rows: DataFrame, *aggregates: Column, keys: DataFrame | None = None
    ) -> DataFrame:
        """Group ``rows`` by key and return the ``aggregates`` alongside the stored values.

        Stored values are named ``stored_<column>`` and are null for new keys. ``rows`` is
        re-evaluated to select the stored rows, unless ``keys`` provides a cheaper DataFrame of
        the leading key columns.
        """
        keys = rows.select(*self._keys) if keys is None else keys
        value_columns = [name for name in self._columns if name not in self._keys]
        stored_values = {
            f"stored_{name}": F.when(~F.col(IS_REMOVED), F.col(name))
            for name in value_columns
        }
        matched_df = self._matching(self._layers(None), keys)
        stored_df = matched_df.withColumns(stored_values).select(
            *self._keys, *stored_values, "_version"
        )
        grouped = rows.unionByName(stored_df, allowMissingColumns=True).groupBy(
            *self._keys
        )
        return grouped.agg(
            *aggregates,
            *(F.max_by(name, "_version").alias(name) for name in stored_values),
        )

    def plus(
        self,
        increments: DataFrame,
        counters: Sequence[str],
        *aggregates: Column,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``with_stored``, but add the summed ``increments`` to the stored ``counters``."""
        sums = [F.sum(name).alias(name) for name in counters]
        totals = {
            name: F.zeroifnull(f"stored_{name}") + F.zeroifnull(name)
            for name in counters
        }
        return self.with_stored(increments, *sums, *aggregates, keys=keys).withColumns(
            totals
        )

    def unmerged(
        self, version: int, partition_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that ``read`` merges; ``is_base`` flags the snapshot or first batch.

        ``partition_keys``, a single column of values of the first key, enables partition pruning.
        """
        layers = self._layers(version)
        rows = self._scan(
            layers,
            None if partition_keys is None else self._shards_of(partition_keys, layers),
        )
        is_base = F.col("_version") == (layers[0].version if layers else -1)
        return rows.withColumn("is_base", is_base).drop("_version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in batch ``version``, including the ``is_removed`` flag."""
        return self.batch(version).drop("_version")

    def changes_since(self, version: int) -> DataFrame:
        """Return the latest change for each key modified after ``version``."""
        newer_layers = [
            layer for layer in self._listed(_CHANGES) if layer.version > version
        ]
        return self._newest(self._scan(newer_layers), newer_layers).drop("_version")

    def _save(self, rows: DataFrame, prefix: str) -> tuple[OwnedFolder, dict]:
        """Write ``rows`` unpartitioned, then rewrite them by shard if they need more than one."""
        unpartitioned, layout = super()._save(rows, prefix)
        shard_count = self._shard_count(layout["rows"])
        if shard_count == 1:
            return unpartitioned, layout
        attempt = self._attempt(prefix)
        saved_df = unpartitioned.spark.read.schema(self._schema).parquet(
            unpartitioned.path
        )
        sharded_df = saved_df.withColumn(
            "shard", self._shard(self._keys[0], shard_count)
        )
        # The rebalance hint splits a hot key's partition across several tasks.
        written_shards = self._write_shards(
            sharded_df.hint("rebalance", "shard"), attempt
        )
        unpartitioned.remove()
        return attempt, {**layout, "shard_count": shard_count, "filled": written_shards}

    def _shard_count(self, row_count: int) -> int:
        min_shards = max(-(-row_count // get_shard_rows(self._folder.spark)), 1)
        return min(1 << (min_shards - 1).bit_length(), _MAX_SHARDS)

    def _write_shards(self, sharded_df: DataFrame, attempt: OwnedFolder) -> list[int]:
        """Write rows already clustered by ``shard`` and return the ids of the non-empty shards."""
        sorted_df = sharded_df.sortWithinPartitions("shard", *self._keys)
        sorted_df.write.partitionBy("shard").parquet(attempt.path)
        return [
            int(name[len("shard=") :])
            for name in attempt.names()
            if name.startswith("shard=")
        ]

    def _shard(self, column: str, shard_count: int) -> Column:
        key = F.col(column).cast(self._schema[self._keys[0]].dataType)
        return F.pmod(F.xxhash64(key), F.lit(shard_count))

    def _shards_of(
        self, partition_keys: DataFrame, layers: Sequence[_Layer]
    ) -> list[int] | None:
        """Collect the shard ids (at most ``_MAX_SHARDS``) for the first column of ``partition_keys``."""
        max_shard_count = max((layer.shard_count for layer in layers), default=1)
        if max_shard_count == 1:
            return None
        shards_df = partition_keys.select(
            self._shard(partition_keys.columns[0], max_shard_count).alias("shard")
        )
        return shards_df.agg(F.collect_set("shard")).first()[0]

    def _matching(self, layers: Sequence[_Layer], keys: DataFrame) -> DataFrame:
        keys = prepare_semi_join_keys(keys)
        rows = self._scan(layers, self._shards_of(keys.select(self._keys[0]), layers))
        if not fits_broadcast(keys):
            rows = apply_bloom_filter(rows, keys)
        return rows.join(keys, keys.columns, "left_semi")

    def _without(
        self, rows: DataFrame, delta_df: DataFrame, delta_count: int
    ) -> DataFrame:
        """Anti-join ``rows`` against the keys in ``delta_df``, shuffling only possible matches."""
        keys = delta_df.select(*self._keys)
        if fits_broadcast(keys, delta_count):
            return rows.join(keys, self._keys, "left_anti")
        bloom_filter = BloomFilter(keys, delta_count)
        false_positives_df = bloom_filter.passed(rows).join(
            keys, self._keys, "left_anti"
        )
        return bloom_filter.failed(rows).unionByName(false_positives_df)

    def _layers(self, version: int | None) -> list[_Layer]:
        """Return the base layer (latest snapshot, else first batch) followed by its deltas."""
        batches = self._listed(_CHANGES, version)
        layers = self._listed(_SNAPSHOT, version)[-1:] or batches[:1]
        for candidates in (self._listed(_BUNDLE, version)[-1:], batches):
            layers += [
                layer for layer in candidates if layer.version > layers[-1].version
            ]
        return layers

    def _newest(self, rows: DataFrame, layers: Sequence[_Layer]) -> DataFrame:
        if len(layers) <= 1 and all(layer.kind != _BUNDLE for layer in layers):
            return rows
        value_columns = [name for name in rows.columns if name not in self._keys]
        latest_values = [
            F.max_by(name, "_version").alias(name) for name in value_columns
        ]
        return rows.groupBy(*self._keys).agg(*latest_values)

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(IS_REMOVED)).select(*self._columns)

    @staticmethod
    def _stamped(rows: DataFrame, version: int) -> DataFrame:
        is_removed = (
            F.col(IS_REMOVED).eqNullSafe(True)
            if IS_REMOVED in rows.columns
            else F.lit(False)
        )
        return rows.withColumns({IS_REMOVED: is_removed, "_version": F.lit(version)})
