"""Iterative neighbor aggregation, implemented as a block-partitioned sparse matrix product.

Users are hash-partitioned into blocks, and the links are assigned to the blocks once, as in the
in- and out-blocks of Spark's ALS. Each pair of blocks then shares a fixed order of message *slots*,
so a step shuffles one packed numeric array per block pair, with no ids or adjacency lists.

A slot carries one user's values to all of their out-neighbors in another block. Values sent to a
hub are pre-aggregated into one slot before the shuffle, so no single block holds all of a hub's
incoming or outgoing links.

A *state* is a table with one matrix per block and team: a column per user and a row, or *lane*, per
user feature. A *team* is one of several independent computations over the same links.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.edges import LINK_COLUMNS
from kithgraph.operators.frames import columns_except, union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize

_LINKS_PER_BLOCK = 500_000
# Graphs that need fewer blocks are split further for parallelism, down to the two sizes below.
_DEFAULT_BLOCK_COUNT = 32
_LINKS_PER_MESSAGE = 100
_LINKS_PER_TASK = 150_000
# Lanes at least this long are packed separately, each in its smallest lossless dtype.
_LONG_LANE_THRESHOLD = 1000
# A row's ``origin`` is the sending block, or one of these sentinels for a block's local matrices.
OWN, _BESIDE = -1, -2
_STATE_SCHEMA = "block BIGINT, team BIGINT, origin BIGINT, body BINARY, measure DOUBLE"
_STATE_ARROW_SCHEMA = pa.schema(
    {
        "block": "int64",
        "team": "int64",
        "origin": "int64",
        "body": "binary",
        "measure": "float64",
    }
)
_HEADER = struct.Struct("<cII")


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Downcast an array to the smallest dtype that represents every value exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in (np.uint8, np.int16, np.int32, np.float32):
            if np.array_equal(
                (downcast := numbers.astype(dtype)).astype(numbers.dtype), numbers
            ):
                return downcast
    return numbers


def _byte_plane_count(dtype: np.dtype) -> int:
    """Return the number of byte planes. Byte shuffling aids compression, but barely for doubles."""
    return 1 if dtype == np.float64 else dtype.itemsize


def pack(*arrays: np.ndarray) -> bytes:
    """Flatten and serialize the arrays with lossless compression."""
    chunks = []
    for array in map(_downcast, arrays):
        planes = (
            array.ravel().view(np.uint8).reshape(-1, _byte_plane_count(array.dtype)).T
        )
        compressed = pa.compress(planes.tobytes(), "zstd", asbytes=True)
        chunks += [
            _HEADER.pack(array.dtype.char.encode(), array.nbytes, len(compressed)),
            compressed,
        ]
    return b"".join(chunks)


def unpack_arrays(payload: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays serialized by ``pack``, each in its downcast dtype."""
    offset = 0
    while offset < len(payload):
        type_code, raw_size, length = _HEADER.unpack_from(payload, offset)
        dtype = np.dtype(type_code.decode())
        offset = offset + _HEADER.size + length
        planes = np.frombuffer(
            pa.decompress(payload[offset - length : offset], raw_size, "zstd"), np.uint8
        )
        yield planes.reshape(_byte_plane_count(dtype), -1).T.ravel().view(dtype)


class SparseColumnMatrix(NamedTuple):
    """A sparse matrix that stores ``values`` at the sorted column indices ``places``."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, matrix: np.ndarray, indices: np.ndarray | None = None
    ) -> SparseColumnMatrix:
        """Keep the non-zero columns of a full matrix, or of a submatrix with column ``indices``."""
        nonzero = np.flatnonzero(matrix.any(axis=0))
        return cls(
            nonzero if indices is None else indices[nonzero],
            matrix.take(nonzero, axis=1),
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> SparseColumnMatrix:
        index, *lanes = unpack_arrays(payload)
        index = index.astype(np.int64)
        values = np.concatenate(lanes)
        return cls(index[1:].cumsum(), values.reshape(index[0], len(index) - 1))

    def packed(self) -> bytes:
        index = np.concatenate(
            [[len(self.values)], self.places[:1], np.diff(self.places)]
        )
        return pack(
            index,
            *(
                self.values
                if len(self.places) >= _LONG_LANE_THRESHOLD
                else [self.values]
            ),
        )

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((len(self.values), width))
        matrix[:, self.places] = self.values
        return matrix

    def summed(
        self, width: int, sources: np.ndarray, targets: np.ndarray
    ) -> SparseColumnMatrix:
        """Sum each ``sources`` column into its matching ``targets`` column; targets must be sorted."""
        lookup = np.full(width, -1)
        lookup[self.places] = np.arange(len(self.places))
        positions = lookup[sources]
        positions, targets = positions[positions >= 0], targets[positions >= 0]
        is_first = np.diff(targets, prepend=-1) > 0
        group_ids = is_first.cumsum() - 1
        sums = np.zeros((len(self.values), is_first.sum()))
        for lane in np.flatnonzero(self.values.any(axis=1)):
            sums[lane] = np.bincount(group_ids, self.values[lane].take(positions))
        return SparseColumnMatrix(targets[is_first], sums)


class Block(NamedTuple):
    """A block's sorted ``users`` and the routing tables for their outgoing and incoming slots.

    ``out_starts`` and ``in_starts`` hold the offset of the slots shared with each peer block. The
    outgoing ``hub_slots`` are addressed to the corresponding ``hub_ids``.
    """

    users: np.ndarray
    out_starts: np.ndarray
    out_slots: np.ndarray
    senders: np.ndarray
    in_starts: np.ndarray
    in_slots: np.ndarray
    receivers: np.ndarray
    hub_slots: np.ndarray
    hub_ids: np.ndarray

    def send(self, outgoing: SparseColumnMatrix) -> Iterator[tuple[int, bytes]]:
        """Yield ``(block_id, message)`` for each block that receives part of ``outgoing``."""
        slots, values = outgoing.summed(len(self.users), self.senders, self.out_slots)
        offsets = np.searchsorted(slots, self.out_starts)
        for peer in np.flatnonzero(np.diff(offsets)).tolist():
            segment = slice(offsets[peer], offsets[peer + 1])
            yield peer, SparseColumnMatrix(
                slots[segment] - self.out_starts[peer], values[:, segment]
            ).packed()

    def receive(
        self,
        messages: dict[int, bytes],
        update_fn: Callable,
        *states: SparseColumnMatrix,
    ) -> SparseColumnMatrix:
        """Return the updated matrix, skipping users whose state and messages are all zero."""
        inputs = [states[0], self._sums(messages), *states[1:]]
        is_active = np.zeros_like(self.users)
        for sparse in inputs:
            is_active[sparse.places] = 1
        active = np.flatnonzero(is_active)
        ranks = is_active.cumsum() - 1
        matrices = (
            SparseColumnMatrix(ranks[sparse.places], sparse.values).dense(len(active))
            for sparse in inputs
        )
        return SparseColumnMatrix.of(update_fn(*matrices), active)

    def _sums(self, messages: dict[int, bytes]) -> SparseColumnMatrix:
        if not messages:
            return SparseColumnMatrix.of(np.zeros((1, 0)))
        parts = {
            peer: SparseColumnMatrix.unpacked(payload)
            for peer, payload in messages.items()
        }
        indices = np.concatenate(
            [part.places + self.in_starts[peer] for peer, part in parts.items()]
        )
        slots = SparseColumnMatrix(
            indices, np.hstack([part.values for part in parts.values()])
        )
        return slots.summed(self.in_starts[-1], self.in_slots, self.receivers)


def iter_column_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the batches as NumPy columns, in chunks of about ``_LINKS_PER_BLOCK`` rows."""
    batches = iter(batches)
    for first_batch in batches:
        chunk, row_count = [first_batch], len(first_batch)
        while (
            row_count < _LINKS_PER_BLOCK and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
            row_count += len(batch)
        yield [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]


def _pack_endpoints(
    batches: Iterator[pa.RecordBatch], block_count: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate link endpoints and pack them per block as ``route, key, member``.

    A route encodes the peer block, whether the slot belongs to a hub, and whether this endpoint is
    the sender. The route and key identify a slot. Links are processed in chunks of bounded size.
    """
    for sender, receiver, src_block, dst_block, is_hub in iter_column_chunks(batches):
        forward = src_block * block_count + dst_block
        reverse = dst_block * block_count + src_block
        routes = np.concatenate(
            [forward * 4 + is_hub * 2 + 1, reverse * 4 + is_hub * 2]
        )
        keys = np.tile(np.where(is_hub, receiver, sender), 2)
        endpoints = np.array([routes, keys, np.concatenate([sender, receiver])])
        endpoints = endpoints[:, np.lexsort(endpoints[::-1])]
        endpoints = endpoints[:, np.diff(endpoints, prepend=-1).any(axis=0)]
        block_ids, offsets = np.unique(
            endpoints[0] // (4 * block_count), return_index=True
        )
        payloads = [
            pack(routes % (4 * block_count), np.diff(keys, prepend=0), members)
            for routes, keys, members in np.split(endpoints, offsets, axis=1)[1:]
        ]
        yield pa.record_batch(
            {"block": block_ids, "body": pa.array(payloads, pa.binary())}
        )


def _build_block(endpoints: pa.Table, block_count: int) -> pa.Table:
    """Build a packed ``Block`` from the ``_pack_endpoints`` rows of one block."""
    parts = (
        [array.astype(np.int64) for array in unpack_arrays(payload.as_py())]
        for payload in endpoints["body"]
    )
    routes, keys, members = np.hstack(
        [[route, deltas.cumsum(), user_ids] for route, deltas, user_ids in parts]
    )
    users, members = np.unique(members, return_inverse=True)
    unique_keys, keys = np.unique(keys, return_inverse=True)
    slot_ids = routes // 2 * len(unique_keys) + keys
    arrays = [users]
    for is_outgoing in (True, False):
        unique_slot_ids, slots = np.unique(
            slot_ids[routes % 2 == is_outgoing], return_inverse=True
        )
        user_indices = members[routes % 2 == is_outgoing]
        sort_keys = (
            slots * len(users) + user_indices
            if is_outgoing
            else user_indices * len(unique_slot_ids) + slots
        )
        _, first_indices = np.unique(sort_keys, return_index=True)
        offsets = np.searchsorted(
            unique_slot_ids, np.arange(block_count + 1) * 2 * len(unique_keys)
        )
        arrays += [offsets, slots[first_indices], user_indices[first_indices]]
        if is_outgoing:
            hub_slots = np.flatnonzero(unique_slot_ids // len(unique_keys) % 2)
            hub_ids = unique_keys[unique_slot_ids[hub_slots] % len(unique_keys)]
    return pa.table(
        {"number": endpoints["block"][:1], "links": [pack(*arrays, hub_slots, hub_ids)]}
    )


def block_id_of(id_column: str, block_count: int) -> Column:
    """Hash the user id in ``id_column`` to a block id."""
    return F.pmod(F.xxhash64(F.col(id_column).cast("bigint")), F.lit(block_count))


def choose_block_layout(spark: SparkSession, link_count: int) -> tuple[int, int]:
    """Return the block count and partition count for about ``link_count`` links."""
    min_blocks = -(-link_count // _LINKS_PER_BLOCK)
    block_count = max(
        min_blocks,
        min(_DEFAULT_BLOCK_COUNT, math.isqrt(link_count // _LINKS_PER_MESSAGE) + 1),
    )
    target_tasks = min(block_count, link_count // _LINKS_PER_TASK + 1)
    return block_count, max(
        min_blocks // 2, min(target_tasks, spark.sparkContext.defaultParallelism)
    )


def to_state_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``block, team, origin, body, measure`` state and message rows."""
    return pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct(_STATE_ARROW_SCHEMA))
    )


@dataclass(frozen=True)
class LinkBlocks:
    """Links split into ``count`` blocks and cached across ``partitions`` partitions."""

    table: DataFrame
    count: int
    partitions: int
    hubs: HotKeys

    @classmethod
    @contextmanager
    def cached(
        cls, links: DataFrame, link_count: int, hubs: HotKeys
    ) -> Iterator[LinkBlocks]:
        """Cache deduplicated blocks built from about ``link_count`` ``user_id, friend_id`` rows."""
        block_count, partitions = choose_block_layout(links.sparkSession, link_count)
        block_columns = [
            block_id_of(name, block_count).alias(f"{name}_block")
            for name in LINK_COLUMNS
        ]
        routed = links.select(
            *LINK_COLUMNS, *block_columns, hubs.contains("friend_id").alias("is_pooled")
        )
        endpoints = routed.mapInArrow(
            lambda batches: _pack_endpoints(batches, block_count),
            "block BIGINT, body BINARY",
        )
        grouped = endpoints.repartition(partitions, "block").groupBy("block")
        table = grouped.applyInArrow(
            lambda group: _build_block(group, block_count),
            "number BIGINT, links BINARY",
        )
        table = materialize(table).repartition(partitions, "number").persist()
        try:
            # The planner only uses a cached table's partitioning once the cache is populated.
            table.count()
            yield cls(table, block_count, partitions, hubs)
        finally:
            table.unpersist()

    @classmethod
    def of_friendships(cls, graph: Graph) -> AbstractContextManager[LinkBlocks]:
        """Build and cache blocks for both directions of every friendship."""
        return cls.cached(graph.ties, 2 * graph.friendships.count(), graph.hubs)

    def state_of(
        self,
        user_features: DataFrame,
        split_teams: Callable[[np.ndarray], Iterable[np.ndarray]] = lambda matrix: [
            matrix
        ],
        derived: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Build a state with a lane for each column other than ``user_id``.

        ``split_teams`` maps each block's matrix to one matrix per team. Users without a row default
        to zero. Every user with a row must be an endpoint of some link.
        The ``derived`` columns are additional lanes, computed after the shuffle.
        """
        partitioned = self.dealt_by_user(user_features).withColumns(derived or {})
        lane_columns = columns_except(partitioned, ["user_id", "block"])

        def encode_state(block_id: int, block: Block, rows: pa.Table) -> pa.Table:
            matrix = np.zeros((len(lane_columns), len(block.users)))
            if len(rows):
                indices = np.searchsorted(block.users, rows["user_id"].to_numpy())
                matrix[:, indices] = [rows[name].to_numpy() for name in lane_columns]
            return to_state_table(
                (block_id, team, OWN, SparseColumnMatrix.of(team_matrix).packed(), None)
                for team, team_matrix in enumerate(split_teams(matrix))
            )

        return self.each(partitioned, encode_state)

    def rows_of(self, state: DataFrame, column_names: Sequence[str]) -> DataFrame:
        """Decode a state into one row per team and ``user_id``.

        The leading lanes become ``column_names``. Rows where all of those are zero are omitted.
        """

        def decode_state(_block_id: int, block: Block, rows: pa.Table) -> pa.Table:
            tables = []
            for payload in rows["body"].to_pylist():
                indices, values = SparseColumnMatrix.unpacked(payload)
                nonzero, values = SparseColumnMatrix.of(
                    values[: len(column_names)].astype(float)
                )
                tables.append(
                    pa.table(
                        [block.users[indices[nonzero]], *values],
                        ["user_id", *column_names],
                    )
                )
            return pa.concat_tables(tables)

        value_schema = ", ".join(f"{name} DOUBLE" for name in column_names)
        return self.each(
            self.dealt(state), decode_state, f"user_id BIGINT, {value_schema}"
        )

    def advance(
        self,
        state: DataFrame,
        message_fn: Callable[[np.ndarray], np.ndarray],
        update_fn: Callable[..., np.ndarray],
        steps: int = 1,
        measure: Callable[[np.ndarray], float] = np.count_nonzero,
        side_input: DataFrame | None = None,
        delivery: type[Block] = Block,
    ) -> DataFrame:
        """Run ``steps`` supersteps and return the state, with each matrix's ``measure`` as a column.

        In each step, users send their column of ``message_fn(matrix)`` to their out-neighbors, and
        the matrix becomes ``update_fn(matrix, received_sums)``. If a ``side_input`` state is given,
        its matrix is passed as a third argument.
        All-zero users may be omitted from these matrices, so both functions must map zeros to zeros.
        For an aggregation other than sum, pass a subclass of ``Block`` as ``delivery``.
        """

        def run_superstep(
            input_df: DataFrame, should_receive: bool, should_send: bool
        ) -> DataFrame:
            def process_block(
                block_id: int, block: Block, rows: pa.Table
            ) -> Iterator[tuple]:
                block = delivery(*block)
                payloads_by_team = defaultdict(dict)
                for row in rows.select(["team", "origin", "body"]).to_pylist():
                    payloads_by_team[row["team"]][row["origin"]] = row["body"]
                for team, payloads in payloads_by_team.items():
                    local_payloads = [
                        payloads.pop(origin)
                        for origin in (OWN, _BESIDE)
                        if origin in payloads
                    ]
                    current, *side_inputs = map(
                        SparseColumnMatrix.unpacked, local_payloads
                    )
                    if should_receive:
                        current = block.receive(
                            dict(sorted(payloads.items())),
                            update_fn,
                            current,
                            *side_inputs,
                        )
                    matrix = np.asarray(current.values, float)
                    payload = current.packed()
                    yield block_id, team, OWN, payload, (
                        None if should_send else float(measure(matrix))
                    )
                    if should_send:
                        for peer, message in block.send(
                            SparseColumnMatrix.of(message_fn(matrix), current.places)
                        ):
                            yield peer, team, block_id, message, None

            return self.each(
                self.dealt(input_df), lambda *args: to_state_table(process_block(*args))
            )

        state = run_superstep(state, should_receive=False, should_send=steps > 0)
        for steps_left in reversed(range(steps)):
            if side_input is not None:
                state = union_by_name(
                    state, side_input.withColumn("origin", F.lit(_BESIDE))
                )
            state = run_superstep(
                state, should_receive=True, should_send=steps_left > 0
            )
        return state

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by ``block`` to match the partitioning of the cached links."""
        return df.repartition(self.partitions, "block")

    def dealt_by_user(self, df: DataFrame) -> DataFrame:
        """Derive ``block`` from ``user_id`` and repartition by it."""
        return self.dealt(df.withColumn("block", block_id_of("user_id", self.count)))

    def each(
        self,
        partitioned: DataFrame,
        func: Callable[[int, Block, pa.Table], pa.Table],
        schema: str = _STATE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each block and its ``partitioned`` rows without shuffling the links."""

        def apply_to_block(rows, block_table):
            arrays = (
                array.astype(np.int64)
                for array in unpack_arrays(block_table["links"][0].as_py())
            )
            return func(block_table["number"][0].as_py(), Block(*arrays), rows)

        blocks = self.table.toDF("number", "links").groupBy("number")
        return (
            partitioned.groupBy("block")
            .cogroup(blocks)
            .applyInArrow(apply_to_block, schema)
        )
