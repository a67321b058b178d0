"""Helpers for running vectorized code on size-bounded slices of Arrow batches in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that fit in ``budget``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def lists_of(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets. Strings must be non-null."""
    _, offsets, data = (strings := strings.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes. ``offsets`` must fall on character boundaries."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert to a Python list like ``to_pylist``, but without creating Arrow scalars."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes, recursing into nested types."""
    if pa.types.is_struct(values.type):
        return sum(estimate_byte_sizes(field) for field in values.flatten())
    if pa.types.is_nested(values.type):
        return 8 + segment_sums(
            estimate_byte_sizes(values.flatten()), list_offsets(values)
        )
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return 8 + pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS. A long-lived worker would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class _PickleByValue:
    """Wrapper that serializes a value and its code with cloudpickle, and unpickles as the value."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model. Each worker deserializes it once and caches it across tasks.

    The JVM and the worker each hold copies of an Arrow batch, so batches are limited to two slices
    unless the session sets its own limit. Evaluation is lazy, so the setting cannot be restored.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., Any],
    result_type: str,
    budget: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function that takes Arrow arrays and returns one result per row as an Arrow UDF.

    ``func`` is called on slices with at most ``budget`` bytes in the first argument. Rows are
    never split, so an oversized row gets its own slice.
    """
    broadcast_func = broadcast_model(spark, func)

    def apply_in_slices(*columns):
        results = [
            broadcast_func.value(*(column[row_slice] for column in columns))
            for row_slice in slice_by_budget(estimate_byte_sizes(columns[0]), budget)
        ]
        release_memory()
        return pa.chunked_array(results).combine_chunks()

    return F.arrow_udf(apply_in_slices, result_type)
