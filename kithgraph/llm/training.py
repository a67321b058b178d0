"""Size-limited sampling of labelled rows, and the optimiser used to train models on them."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import EllipsisType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.batches import estimate_byte_sizes, release_memory, slice_by_budget

_SLICE_BYTES = 1 << 18
# Maximum fraction of a sample's byte budget that a single row may use.
_MAX_ROW_BYTES_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total size of the untruncated texts in a training sample."""

    rows: int = 10_000
    text_bytes: int = 32 << 20


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``label`` per ``doc_id``. Drops other values; 1 wins conflicts."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a random sample of ``docs`` joined to ``labels``, with one row per ``doc_id``.

    Ids are sampled first, by hash, so text outside the sample is never shuffled and the result
    does not depend on how the tables are partitioned.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = docs.join(
        F.broadcast(matched_labels.orderBy(*sort_keys).limit(limits.rows)), "doc_id"
    )
    row_bytes = sum(
        F.octet_length(name) for name, dtype in docs.dtypes if dtype == "string"
    )
    deduplicated = (
        sampled.filter(row_bytes <= limits.text_bytes * _MAX_ROW_BYTES_FRACTION)
        .groupBy("doc_id")
        .agg(F.max(F.struct(*sampled.columns)).alias("row"))
        .select("row.*")
        .withColumn("bytes_so_far", F.sum(row_bytes).over(Window.orderBy(*sort_keys)))
    )
    return deduplicated.filter(F.col("bytes_so_far") <= limits.text_bytes)


def fit_weights(
    sample: DataFrame, fit: Callable[[pa.Table], list[np.ndarray]]
) -> list[np.ndarray]:
    """Run ``fit`` on a size-limited sample in one executor task and collect only the weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            np.savez_compressed(
                buffer := io.BytesIO(), *fit(pa.Table.from_batches(all_batches))
            )
            release_memory()
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    weight_rows = (
        sample.coalesce(1).mapInArrow(train_partition, "weights BINARY").collect()
    )
    if not weight_rows:
        return fit(sample.limit(0).toArrow())
    return list(np.load(io.BytesIO(weight_rows[0].weights)).values())


def iter_sample_batches(sample: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of a sample, sized by a byte budget on the ``text`` column."""
    for batch in sample.to_batches():
        yield from (
            batch[chunk]
            for chunk in slice_by_budget(
                estimate_byte_sizes(batch["text"]), _SLICE_BYTES
            )
        )


def iter_minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` minibatches of row indices, reshuffling the rows every epoch."""
    indices = np.empty(0, np.int64)
    for _ in range(steps if num_rows else 0):
        if len(indices) < batch_size:
            indices = np.concatenate([indices, rng.permutation(num_rows)])
        yield indices[:batch_size]
        indices = indices[batch_size:]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in double precision, avoiding overflow."""
    return np.exp(-np.logaddexp(0.0, -logits.astype(np.float64)))


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``row_indices`` and the sum of the vectors in ``values`` for each."""
    unique_rows, inverse = np.unique(row_indices, return_inverse=True)
    return unique_rows, np.stack(
        [np.bincount(inverse, column) for column in values.T], axis=1
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a single array in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float, floor: float = 1e-8):
        self._weights = weights
        self._rate = learning_rate
        self._floor = floor
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, rows: np.ndarray | EllipsisType = ...) -> None:
        """Apply one update to all weights, or only to ``rows``, which must be unique."""
        self._steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = second_moment = (
            0.999 * self._square[rows] + 0.001 * gradient**2
        )
        scale = np.sqrt(second_moment / (1 - 0.999**self._steps)) + self._floor
        self._weights[rows] -= (
            self._rate / (1 - 0.9**self._steps) * first_moment / scale
        )
