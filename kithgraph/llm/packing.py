"""Pack documents into training sequences using best-two-fit bin packing.

The heuristic is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Each sequence is filled greedily, longest chunk first. Its smallest chunk is then replaced if two
unpacked chunks would fill the resulting gap more tightly.

These decisions depend only on the number of remaining chunks of each length. Spark therefore
computes a length histogram, one global plan is built from at most ``capacity`` counts, and each
chunk is placed by its rank among chunks of the same length. No packing efficiency is lost at
partition boundaries. Placements are computed on narrow rows; the token ids are only streamed
through the final join, and are never sorted or buffered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    SLICE_BYTES,
    estimate_byte_sizes,
    list_offsets,
    sizes_to_offsets,
    positions_within_segments,
    release_memory,
    broadcast_model,
    slice_by_budget,
    sanitize_text,
)
from kithgraph.llm.vocabulary import ID_BYTES, Vocabulary, WordEncoder
from kithgraph.session import get_shuffle_partitions
from kithgraph.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]
# Placements are the build side of a hash join, which cannot spill; this many take about 100 MB.
_PLACEMENTS_PER_TASK = 1_000_000


def _chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = list_offsets(token_ids)
    tokens = np.insert(token_ids.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = positions_within_segments(chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (sizes_to_offsets(ends - starts) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into chunks of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with the ids as little-endian 32-bit integers.
    Only a document's first chunk can be short. A null or empty text encodes to just ``eos_id``.
    Duplicate rows and rows with null ids each get their own chunks, and other columns are ignored.
    """
    tokenizer_bc = broadcast_model(
        docs.sparkSession, (vocabulary.pre_tokens, WordEncoder(vocabulary.merge))
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenize, encode = tokenizer_bc.value
        for doc_ids, texts in (batch.columns for batch in batches):
            for span in slice_by_budget(estimate_byte_sizes(texts), SLICE_BYTES):
                yield _chunk_batch(
                    doc_ids[span], encode(pre_tokenize(texts[span])), eos_id, capacity
                )
            release_memory()

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _best_fit_pair(remaining: np.ndarray, gap: int) -> list[int]:
    """Return the lengths of the two unpacked chunks that best fill ``gap``, or [] if no pair fits."""
    lengths = np.flatnonzero(remaining[:gap])
    indices = np.arange(len(lengths))
    partner_indices = np.searchsorted(lengths, gap - lengths, "right") - 1
    is_feasible = (partner_indices > indices) | (
        (partner_indices == indices) & (remaining[lengths] > 1)
    )
    if not is_feasible.any():
        return []
    smaller = lengths[is_feasible]
    larger = lengths[partner_indices[is_feasible]]
    # Break ties in favour of the most balanced pair, which saves small chunks for later sequences.
    best = np.lexsort((smaller, smaller + larger))[-1]
    return [int(larger[best]), int(smaller[best])]


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    """Select the chunk lengths for the next sequence, given the ``remaining`` count per length."""
    remaining = remaining.copy()
    selected = []
    gap = capacity
    while len(candidates := np.flatnonzero(remaining[: gap + 1])):
        selected.append(int(candidates[-1]))
        remaining[selected[-1]] -= 1
        gap -= selected[-1]
    if gap and len(selected) > 1:
        pair = _best_fit_pair(remaining, gap + selected[-1])
        if sum(pair) > selected[-1]:
            selected[-1:] = pair
    return selected


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Run best-two-fit on a length histogram, yielding each packing pattern and its repeat count.

    A pattern is repeated until too few chunks of one of its lengths remain, so the number of
    patterns depends on ``capacity`` rather than on the number of chunks.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern = Counter(_fill_sequence(remaining, capacity))
        repeats = int(
            min(remaining[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps rank ranges within each length to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            end_rank = next_rank[length] + count * repeats
            rows.append(
                (length, next_rank[length], end_rank, sequence_id, count, offset)
            )
            next_rank[length], offset = end_rank, offset + count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return ``key, length, rank``, with a zero-based rank per length derived from ``draw``.

    Each length is split into shards that are ranked in parallel; only shard sizes are combined.
    """
    shard = F.pmod("draw", F.lit(get_shuffle_partitions(chunks.sparkSession)))
    sharded = chunks.select("key", "length", "draw", shard.alias("shard"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - F.col("count")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    joined = sharded.join(shard_offsets, ["length", "shard"])
    return joined.select(
        "key", "length", (F.col("before") + rank_in_shard - 1).alias("rank")
    )


def _places(
    chunks: DataFrame, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each ``key`` a ``sequence_id`` and ``offset`` from the plan for ``length_counts``."""
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )
    joined = _rank_within_length(chunks).join(F.broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "key",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    distributed by a hash of their id, and duplicate rows are all placed. Existing ``sequence_id``
    and ``offset`` columns are replaced; other columns are preserved. An empty input gives an empty
    result. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("key"),
            "length",
            F.xxhash64("doc_id", "piece").alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    num_partitions = max(
        get_shuffle_partitions(chunks.sparkSession),
        sum(counts.values()) // _PLACEMENTS_PER_TASK,
    )
    payloads = chunks.select("key", "row").repartition(num_partitions, "key")
    placements = _places(chunks, counts, capacity).repartition(num_partitions, "key")
    return payloads.join(placements.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
