"""Count and aggregate the values of each user's neighbors over the blocks of a symmetric graph.

Values are sent as packed arrays and counted in the receiver's block. A hub can receive any number
of distinct values, so these are emitted as rows in the senders' blocks for a regular ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.blocks import (
    OWN,
    Block,
    LinkBlocks,
    block_id_of,
    pack,
    to_state_table,
    unpack_arrays,
)
from kithgraph.operators.frames import columns_except
from kithgraph.operators.parcels import unpack_columns, pack_rows


def _extract_sorted_columns(
    block: Block, rows: pa.Table, column_names: Sequence[str]
) -> list[np.ndarray]:
    user_ids, *columns = unpack_columns(rows["body"], 1 + len(column_names))
    order = np.argsort(user_ids)
    if not np.array_equal(user_ids[order], block.users):
        raise ValueError("a poll needs exactly one row for every user who has a friend")
    return [column[order] for column in columns]


def _send_to_neighbors(
    offered: list[str], kept: list[str], number: int, block: Block, rows: pa.Table
):
    columns = _extract_sorted_columns(block, rows, [*offered, *kept])
    senders = block.senders[np.diff(block.out_slots, prepend=-1) > 0]
    messages = [(number, 0, OWN, pack(*columns), None)]
    for peer in np.flatnonzero(np.diff(block.out_starts)).tolist():
        indices = senders[block.out_starts[peer] : block.out_starts[peer + 1]]
        messages.append(
            (
                peer,
                0,
                number,
                pack(*(column[indices] for column in columns[: len(offered)])),
                None,
            )
        )
    return to_state_table(messages)


def _count(
    offered: list[str], kept: list[str], _number: int, block: Block, mail: pa.Table
):
    bodies = dict(zip(mail["origin"].to_pylist(), mail["body"].to_pylist()))
    local, *received = (
        [column.astype(np.int64) for column in unpack_arrays(bodies[origin])]
        for origin in sorted(bodies)
    )
    slot_columns = [np.concatenate(parts) for parts in zip(*received)]
    unique_values, codes = np.unique(slot_columns[0], return_inverse=True)
    group_keys = block.receivers * len(unique_values) + codes[block.in_slots]
    _, first_indices, counts = np.unique(
        group_keys, return_index=True, return_counts=True
    )
    fields = [
        *(column[block.in_slots[first_indices]] for column in slot_columns),
        counts,
    ]
    offsets = np.searchsorted(
        block.receivers[first_indices], np.arange(len(block.users) + 1)
    )
    value_counts = pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        pa.StructArray.from_arrays(fields, [*offered, "count"]),
    )
    return pa.table(
        [block.users, *local, value_counts], ["user_id", *offered, *kept, "heard"]
    )


def _send_to_hubs(
    offered: list[str], kept: list[str], _number: int, block: Block, rows: pa.Table
):
    is_hub_link = np.isin(block.out_slots, block.hub_slots)
    hub_ids = block.hub_ids[
        np.searchsorted(block.hub_slots, block.out_slots[is_hub_link])
    ]
    columns = _extract_sorted_columns(block, rows, [*offered, *kept])[: len(offered)]
    sent_columns = (column[block.senders[is_hub_link]] for column in columns)
    return pa.table([hub_ids, *sent_columns], ["user_id", *offered])


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


def _gather_neighbor_values(
    blocks: LinkBlocks, vertices: DataFrame, offered: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return neighbor value counts as a ``heard`` array per non-hub and ``choice`` rows per hub."""
    local_columns = columns_except(vertices, ["user_id", *offered])
    is_hub = blocks.hubs.contains("user_id")
    block_id = block_id_of("user_id", blocks.count)
    partitioned = blocks.dealt(
        pack_rows(vertices, block_id, ["user_id", *offered, *local_columns])
    )
    messages = blocks.dealt(
        blocks.each(partitioned, partial(_send_to_neighbors, offered, local_columns))
    )
    counts_field = f"heard ARRAY<STRUCT<{_bigint_schema(*offered, 'count')}>>"
    schema = f"{_bigint_schema('user_id', *offered, *local_columns)}, {counts_field}"
    non_hub_counts = blocks.each(
        messages, partial(_count, offered, local_columns), schema
    ).filter(~is_hub)

    hub_messages = blocks.each(
        partitioned,
        partial(_send_to_hubs, offered, local_columns),
        _bigint_schema("user_id", *offered),
    )
    hub_counts = hub_messages.groupBy("user_id", *offered).count()
    hub_counts = hub_counts.select(
        "user_id", F.struct(*offered, "count").alias("choice")
    )
    return non_hub_counts, hub_counts.join(
        F.broadcast(vertices.filter(is_hub)), "user_id"
    )


def explode_neighbor_values(
    blocks: LinkBlocks, vertices: DataFrame, offered: list[str]
) -> DataFrame:
    """Return one row per vertex and ``choice``, the struct ``aggregate_neighbor_max`` scores."""
    non_hub_counts, hub_counts = _gather_neighbor_values(blocks, vertices, offered)
    non_hubs = non_hub_counts.withColumn("choice", F.explode("heard")).drop("heard")
    return non_hubs.unionByName(hub_counts) if blocks.hubs else non_hubs


def aggregate_neighbor_max(
    blocks: LinkBlocks,
    vertices: DataFrame,
    offered: list[str],
    **score_fns: Callable[[Column], Column],
) -> DataFrame:
    """Add to each vertex the maximum of each of the ``score_fns`` over its neighbors' values.

    ``vertices`` must have one row of integers for every user with a friend. The first ``offered``
    column is the value sent to neighbors, and any others are attributes of that value. Each score
    function receives a struct of these columns and the ``count`` of neighbors with that value; it
    may also reference the vertex's own columns.
    """
    non_hub_counts, hub_counts = _gather_neighbor_values(blocks, vertices, offered)
    max_scores = {
        name: F.array_max(F.transform("heard", score_fn))
        for name, score_fn in score_fns.items()
    }
    non_hubs = non_hub_counts.withColumns(max_scores).drop("heard")
    if not blocks.hubs:
        return non_hubs

    per_hub = hub_counts.groupBy(*vertices.columns)
    hub_max_scores = (
        F.max(score_fn(F.col("choice"))).alias(name)
        for name, score_fn in score_fns.items()
    )
    return non_hubs.unionByName(per_hub.agg(*hub_max_scores))
