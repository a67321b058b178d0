"""Intersect adjacency lists that are partitioned into blocks once and shuffled as packed arrays.

Each pair is routed through the blocks of its two users to find the shorter list. That *near* list
is sent to the block of the *far* list, once for all of its pairs there, and probed against it. The
cost per pair is thus bounded by its shorter list, at a few bytes per id, for any partition count.

A hub's list is hash-partitioned across all blocks by friend id, as are the ids probed against it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.blocks import (
    choose_block_layout,
    pack,
    iter_column_chunks,
    unpack_arrays,
)
from kithgraph.operators.edges import LINK_COLUMNS, PAIR_COLUMNS
from kithgraph.operators.frames import columns_except, union_by_name
from kithgraph.operators.lists import ListIntersection
from kithgraph.operators.parcels import (
    MESSAGE_SCHEMA,
    build_message_batch,
    group_indices_by_block,
    unpack_columns,
    pack_columns,
)
from kithgraph.operators.skew import HotKeys

_LOOKUP_BATCH_SIZE = 500_000
# The ``side`` value for message rows. Adjacency rows carry the index of their input side instead.
_MESSAGE_SIDE = -1
# Placeholder for the size of a hub's list, which no single block can compute.
_HUB_SIZE_SENTINEL = np.iinfo(np.int32).max


class _BlockPartitioner(NamedTuple):
    """Hash partitioner that assigns each edge to one of ``count`` blocks."""

    count: int
    hubs: np.ndarray

    def is_hub(self, users: np.ndarray) -> np.ndarray:
        return np.isin(users, self.hubs)

    def home(self, owners: np.ndarray, ids: np.ndarray) -> np.ndarray:
        hashes = np.where(self.is_hub(owners), ids, owners).astype(np.uint64)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ hashes >> 31) * np.uint64(multiplier)
        return (hashes >> 32).astype(np.int64) % self.count


def _ranks(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


class _AdjacencyBlock:
    """An in-memory index of the edges in one block that have a positive total weight."""

    def __init__(self, owners: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        self.owners, owners = np.unique(owners, return_inverse=True)
        self._ids, ids = np.unique(ids, return_inverse=True)
        # Reserve one code per owner so that an unknown id (rank -1) cannot collide with an edge.
        self._width = len(self._ids) + 1
        codes, edge_indices = np.unique(owners * self._width + ids, return_inverse=True)
        self._codes = codes[np.bincount(edge_indices, weights) > 0]

    def bounds(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each owner's list."""
        base_codes = _ranks(self.owners, owners) * self._width
        starts, ends = np.searchsorted(
            self._codes, [base_codes, base_codes + self._width]
        )
        return starts, ends - starts

    def of(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each owner's list and the concatenated lists."""
        starts, sizes = self.bounds(owners)
        return (
            sizes,
            self._ids[self._codes[_concat_ranges(starts, sizes)] % self._width],
        )

    def coded(
        self, owners: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode owners and ids so that an owner code plus an id code gives their edge's code."""
        return _ranks(self.owners, owners) * self._width, _ranks(self._ids, ids)

    def has(self, codes: np.ndarray) -> np.ndarray:
        return _ranks(self._codes, codes) >= 0


_SideLoader = Callable[[int], _AdjacencyBlock]
_RecordBatches = Iterator[pa.RecordBatch]


def _get_list_sizes(
    place: _BlockPartitioner, adjacency: _AdjacencyBlock, users: np.ndarray
) -> np.ndarray:
    return np.where(place.is_hub(users), _HUB_SIZE_SENTINEL, adjacency.bounds(users)[1])


def _emit_candidate_pairs(
    place: _BlockPartitioner, sides: _SideLoader, _mail: pa.Array
) -> _RecordBatches:
    """Route each edge ``a < b``, with the size of a's list, to the block of its reverse edge."""
    sizes, b = sides(0).of(sides(0).owners)
    a = np.repeat(sides(0).owners, sizes)
    a, b = a[a < b], b[a < b]
    yield pack_columns(place.home(b, a), a, b, _get_list_sizes(place, sides(0), a))


def _attach_list_sizes(
    width: int, place: _BlockPartitioner, sides: _SideLoader, mail: pa.Array
) -> _RecordBatches:
    """Append the first user's list size to each pair and route it to the second user's block."""
    a, b, *extra_columns = unpack_columns(mail, width)
    yield pack_columns(
        place.home(b, a), a, b, *extra_columns, _get_list_sizes(place, sides(0), a)
    )


def _orient_pairs(
    width: int,
    only_friends: bool,
    place: _BlockPartitioner,
    sides: _SideLoader,
    mail: pa.Array,
) -> _RecordBatches:
    """Route each pair to its shorter list's block as ``near, far``, extra columns, near's side."""
    pairs = unpack_columns(mail, width + 1)
    if only_friends:
        pairs = pairs[:, sides(1).has(np.add(*sides(1).coded(pairs[1], pairs[0])))]
    pairs[-1] = _get_list_sizes(place, sides(1), pairs[1]) < pairs[-1]
    pairs[:2] = np.where(pairs[-1], pairs[1::-1], pairs[:2])
    near_is_hub = place.is_hub(pairs[0])
    non_hub_pairs = pairs[:, ~near_is_hub]
    hub_pairs = pairs[:, near_is_hub]
    yield pack_columns(place.home(*non_hub_pairs[:2]), *non_hub_pairs)
    for block in range(place.count if hub_pairs.size else 0):
        yield pack_columns(np.full(hub_pairs.shape[1], block), *hub_pairs)


def _serialize_lists(
    side: int, pairs: np.ndarray, owners: np.ndarray, *list_arrays: np.ndarray
) -> bytes:
    """Serialize the list sizes and ids of ``owners`` with their slice of the sorted ``pairs``."""
    starts, ends = (
        np.searchsorted(pairs[0], owners, bound) for bound in ("left", "right")
    )
    pair_columns = pairs[1:, _concat_ranges(starts, ends - starts)]
    return pack(
        np.array([side]),
        np.diff(owners, prepend=0),
        ends - starts,
        *list_arrays,
        *pair_columns,
    )


def _send_lists(
    width: int,
    to_hubs: bool,
    place: _BlockPartitioner,
    sides: _SideLoader,
    mail: pa.Array,
) -> _RecordBatches:
    """Send near lists to the blocks of their far users: hubs if ``to_hubs``, else non-hubs."""
    requested_pairs = unpack_columns(mail, width + 1)
    requested_pairs = requested_pairs[:, place.is_hub(requested_pairs[1]) == to_hubs]
    for side, side_indices in group_indices_by_block(
        requested_pairs[-1], requested_pairs[0]
    ):
        pairs = requested_pairs[:-1].take(side_indices, axis=1)
        adjacency = sides(side)
        for block, indices in group_indices_by_block(place.home(pairs[1], pairs[0])):
            owners = np.unique(pairs[0, indices])
            # Send each hub pair once without ids so that it gets a row even if nothing matches.
            payload = (
                (np.zeros_like(owners), owners[:0]) if to_hubs else adjacency.of(owners)
            )
            yield build_message_batch(
                {block: _serialize_lists(side, pairs[:, indices], owners, *payload)}
            )
        if to_hubs:
            sizes, ids = adjacency.of(owners := np.unique(pairs[0]))
            owners = np.repeat(owners, sizes)
            for block, indices in group_indices_by_block(place.home(ids, ids)):
                payload = np.unique(owners[indices], return_counts=True)
                yield build_message_batch(
                    {block: _serialize_lists(side, pairs, *payload, ids[indices])}
                )


def _intersect_lists(
    keys: list[str],
    in_hubs: bool,
    _place: _BlockPartitioner,
    sides: _SideLoader,
    mail: pa.Array,
) -> _RecordBatches:
    """Yield each received pair with the received near ids that are also in its far list."""
    for message in mail:
        arrays = (array.astype(np.int64) for array in unpack_arrays(message.as_py()))
        (side,), owner_deltas, pair_counts, sizes, ids, far, *extra_columns = arrays
        near, starts, sizes = np.repeat(
            [owner_deltas.cumsum(), sizes.cumsum() - sizes, sizes], pair_counts, 1
        )
        pairs = np.array([*((far, near) if side else (near, far)), *extra_columns])
        adjacency = sides(1 - side)
        far_codes, id_codes = adjacency.coded(far, ids)
        for _, indices in group_indices_by_block(
            sizes.cumsum() // _LOOKUP_BATCH_SIZE, pairs[0]
        ):
            probes = _concat_ranges(starts[indices], sizes[indices])
            is_mutual = adjacency.has(
                np.repeat(far_codes[indices], sizes[indices]) + id_codes[probes]
            )
            offsets = np.append(0, is_mutual.cumsum())[
                np.append(0, sizes[indices].cumsum())
            ]
            mutual_friends = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids[probes[is_mutual]]
            )
            batch = pa.record_batch(
                [*pairs.take(indices, axis=1), mutual_friends],
                [*keys, "mutual_friends"],
            )
            yield (
                batch.filter((np.diff(offsets) > 0) | (sizes[indices] == 0))
                if in_hubs
                else batch
            )


def _pack_by_link_block(
    df: DataFrame, place: _BlockPartitioner, side: int
) -> DataFrame:
    """Pack rows into messages for the block of the edge given by their first two columns."""

    # Add the side inside the UDF: a literal would be constant-folded into some steps, which would
    # prevent them from reusing the same shuffle.
    def pack_batches(batches: _RecordBatches) -> _RecordBatches:
        for columns in iter_column_chunks(batches):
            messages = pack_columns(place.home(*columns[:2]), *columns)
            yield messages.append_column("side", pa.repeat(side, len(messages)))

    bigint_columns = (F.col(name).cast("bigint") for name in df.columns)
    return df.select(*bigint_columns).mapInArrow(
        pack_batches, f"{MESSAGE_SCHEMA}, side BIGINT"
    )


@dataclass(frozen=True)
class AdjacencyBlocks:
    """Block-partitioned adjacency lists, shuffled once for all steps of an intersection."""

    table: DataFrame
    side_count: int
    place: _BlockPartitioner
    partitions: int

    @classmethod
    def of(cls, hubs: HotKeys, *sides: DataFrame) -> AdjacencyBlocks:
        """Build blocks from ``user_id, friend_id`` edges. The inputs are read more than once.

        With two ``sides``, a pair's first user is looked up in the first and its second user in
        the second. If there is a ``weight`` column, only edges with a positive total are kept.
        """
        edge_count = sum(edges.count() for edges in sides)
        block_count, num_partitions = choose_block_layout(
            sides[0].sparkSession, edge_count
        )
        partitioner = _BlockPartitioner(
            block_count, np.array(list(hubs.task_counts), np.int64)
        )
        packed_sides = []
        for side, edges in enumerate(sides):
            weight = (
                F.col("weight")
                if "weight" in edges.columns
                else F.lit(1).alias("weight")
            )
            packed_sides.append(
                _pack_by_link_block(
                    edges.select(*LINK_COLUMNS, weight).dropna(), partitioner, side
                )
            )
        table = union_by_name(*packed_sides).repartition(num_partitions, "block")
        return cls(table, len(sides), partitioner, num_partitions)

    def overlap_of_friends(self) -> ListIntersection:
        """Intersect the lists of every pair of distinct users who link to each other."""
        return self._intersect(
            PAIR_COLUMNS, self._visit(None, _emit_candidate_pairs), only_friends=True
        )

    def overlap(self, pairs: DataFrame) -> ListIntersection:
        """Intersect the lists of the given distinct ``user_a, user_b`` pairs.

        Any extra columns must be non-null integers. All rows and columns are preserved; a missing
        list is treated as empty.
        """
        keys = [*PAIR_COLUMNS, *columns_except(pairs, PAIR_COLUMNS)]
        packed_pairs = _pack_by_link_block(
            pairs.select(keys), self.place, _MESSAGE_SIDE
        )
        pairs_with_sizes = self._visit(
            packed_pairs, partial(_attach_list_sizes, len(keys))
        )
        return self._intersect(keys, pairs_with_sizes, only_friends=False)

    def _intersect(
        self, keys: list[str], pairs_with_sizes: DataFrame, only_friends: bool
    ) -> ListIntersection:
        oriented_pairs = self._visit(
            pairs_with_sizes, partial(_orient_pairs, len(keys), only_friends)
        )
        schema = (
            "".join(f"{name} BIGINT, " for name in keys)
            + "mutual_friends ARRAY<BIGINT>"
        )

        def find_mutual_friends(in_hubs: bool) -> DataFrame:
            near_lists = self._visit(
                oriented_pairs, partial(_send_lists, len(keys), in_hubs)
            )
            return self._visit(
                near_lists, partial(_intersect_lists, keys, in_hubs), schema
            )

        non_hub_results = find_mutual_friends(in_hubs=False)
        hub_partials = (
            find_mutual_friends(in_hubs=True)
            if len(self.place.hubs)
            else non_hub_results.limit(0)
        )
        probed = hub_partials.select(
            *keys, F.explode_outer("mutual_friends").alias("mutual_id")
        )
        return ListIntersection(keys, non_hub_results, probed)

    def _visit(
        self, mail: DataFrame | None, block_func: Callable, schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``block_func`` to each block's adjacency lists and its messages from ``mail``."""
        partitioner = self.place
        last_side = self.side_count - 1

        # Spark needs these ``typing.Iterator`` hints to consume the results batch by batch.
        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_table = pa.Table.from_batches(batches)

            def get_payloads(side: int) -> pa.Array:
                return block_table["body"].filter(
                    block_table["side"].to_numpy() == side
                )

            load_side = cache(
                lambda side: _AdjacencyBlock(*unpack_columns(get_payloads(side), 3))
            )
            yield from block_func(
                partitioner,
                lambda side: load_side(min(int(side), last_side)),
                get_payloads(_MESSAGE_SIDE),
            )

        df = self.table
        if mail is not None:
            messages = mail.withColumn("side", F.lit(_MESSAGE_SIDE)).repartition(
                self.partitions, "block"
            )
            df = df.unionByName(messages)
        return df.groupBy("block").applyInArrow(process_block, schema)
