"""Round-trip checksums of formatted conversations, computed from their decoded text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kithgraph.llm.batches import (
    SLICE_BYTES,
    estimate_byte_sizes,
    broadcast_model,
    slice_by_budget,
)
from kithgraph.llm.chat import ChatFormat, Transcript

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


def _summary(conv_id: int | None, parts: Iterable[Transcript]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in part.turns).encode()
        )
        loss_hash.update(part.loss_text.encode())
        turn_count += len(part.turns)
        loss_chars += len(part.loss_text)
        formatted_chars += len(part.formatted)
    values = (
        conv_id,
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, values))


def audit_chats(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Summarize each conversation from ``format_chats`` using only its token ids and loss mask.

    Each row has the count and SHA-256 of the turns, the length and SHA-256 of the text under the
    loss mask, and the length of the rendered text. Only multipart conversations are shuffled.
    Hashing is sequential, so their parts stream through a single task, one at a time.
    """
    broadcast_format = broadcast_model(formatted.sparkSession, chat_format)

    def decode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Transcript]]:
        for batch in batches:
            for row_slice in slice_by_budget(
                estimate_byte_sizes(batch["input_ids"]), SLICE_BYTES
            ):
                rows = batch[row_slice]
                transcripts = broadcast_format.value.read(
                    rows["input_ids"], rows["loss_mask"]
                )
                yield from zip(rows["conv_id"].to_pylist(), transcripts)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(decode_batches(batches), itemgetter(0))
        summaries = (
            _summary(conv_id, map(itemgetter(1), parts))
            for conv_id, parts in conversations
        )
        for rows in batched(summaries, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _SUMMARY_SCHEMA)

    multipart = formatted.where("n_parts > 1").repartition("conv_id")
    ordered = formatted.where("n_parts = 1").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))
