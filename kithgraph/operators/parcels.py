"""Shuffle integer rows in a packed columnar format, at under half the size of Spark's rows.

Each *message* holds rows for one destination block, sorted so that the first column
delta-encodes well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kithgraph.operators.blocks import pack, iter_column_chunks, unpack_arrays

MESSAGE_SCHEMA = "block BIGINT, body BINARY"


def group_indices_by_block(
    block_ids: np.ndarray, *sort_keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block id with its row indices, ordered by ``sort_keys``."""
    indices = np.lexsort([*sort_keys[::-1], block_ids])
    unique_ids, starts = np.unique(block_ids[indices], return_index=True)
    return zip(unique_ids.tolist(), np.split(indices, starts[1:]))


def build_message_batch(bodies: dict[int, bytes]) -> pa.RecordBatch:
    """Build a record batch with the columns ``block, body``."""
    columns = [
        pa.array(bodies.keys(), pa.int64()),
        pa.array(bodies.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "body"])


def pack_columns(
    block_ids: np.ndarray, first_column: np.ndarray, *other_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the given columns into one message per distinct block id."""
    bodies = {
        block_id: pack(
            np.diff(first_column[indices], prepend=0),
            *(column[indices] for column in other_columns),
        )
        for block_id, indices in group_indices_by_block(block_ids, first_column)
    }
    return build_message_batch(bodies)


def pack_rows(
    df: DataFrame, block_id: Column, column_names: Sequence[str]
) -> DataFrame:
    """Pack non-null integer columns, chunk by chunk, into messages for each row's ``block_id``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack_columns(*columns) for columns in iter_column_chunks(batches))

    return df.select(block_id.alias("_block"), *column_names).mapInArrow(
        pack_batches, MESSAGE_SCHEMA
    )


def unpack_columns(bodies: Iterable[pa.Scalar], column_count: int) -> np.ndarray:
    """Decode and concatenate message bodies into an array of shape ``(column_count, rows)``."""
    parts = [np.zeros((column_count, 0), np.int64)]
    for body in bodies:
        deltas, *other_columns = (
            column.astype(np.int64) for column in unpack_arrays(body.as_py())
        )
        parts.append([deltas.cumsum(), *other_columns])
    return np.hstack(parts)
