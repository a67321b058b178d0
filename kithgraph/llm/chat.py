"""Token-level formatting of conversations for training.

A turn is ``<turn>`` role ``<text>`` text ``</turn>``. Roles and texts are encoded separately, so no
token spans a segment boundary. The three markers are inserted as reserved ids outside the
vocabulary, which no text can produce. The loss mask is built from prefix sums of segment lengths.

The rendered text is also safe from marker injection: a control string inside a role or text gets a
backslash after its first character, and backslashes are doubled. This escaping is reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    make_arrow_udf,
    list_offsets,
    lists_of,
    sizes_to_offsets,
    sanitize_text,
)
from kithgraph.llm.joins import lookup
from kithgraph.llm.vocabulary import ByteBPEVocabulary, WordEncoder, decode_token_ids
from kithgraph.operators.ordering import with_position
from kithgraph.sources.scratch import materialize, materialize_with_count

# The segments of a turn, in order.
_SEGMENTS = _BEGIN, _ROLE, _BODY, _TEXT, _END = range(5)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, the roles to train on, and whether the loss includes their end marker."""

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False


@dataclass(frozen=True)
class Transcript:
    """A formatted row decoded from its token ids and loss mask."""

    formatted: str
    turns: list[tuple[str, str]]
    loss_text: str


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


class ChatFormat:
    """Encodes and decodes conversations using a chat template and a tokenizer."""

    def __init__(
        self, vocabulary: ByteBPEVocabulary, template: ChatTemplate = ChatTemplate()
    ):
        self.template = template
        markers = [template.begin, template.body, template.end]
        self._controls = [*markers, *vocabulary.special]
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self.reserved_ids = len(vocabulary.spellings) + np.arange(len(markers))
        self._spellings = pa.concat_arrays(
            [vocabulary.spellings, pa.array(markers, pa.binary())]
        )
        self._pre_tokens = vocabulary.pre_tokens
        self._encode = WordEncoder(vocabulary.merge)

    def escape(self, content: Column) -> Column:
        """Break up every control string in a column of roles or texts."""
        patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self._controls
        ]
        return F.regexp_replace(content, "|".join([r"\\", *patterns]), r"$0\\")

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build ``input_ids`` and ``loss_mask`` from lists of escaped ``role, text, trained``."""
        turns = conversations.flatten()
        encoded_segments = {
            segment: self._encode(self._pre_tokens(turns.field(name)))
            for segment, name in ((_ROLE, "role"), (_TEXT, "text"))
        }
        lengths = np.ones((len(turns), len(_SEGMENTS)), np.int64)
        for segment, encoded in encoded_segments.items():
            lengths[:, segment] = np.diff(list_offsets(encoded))
        segment_offsets = sizes_to_offsets(lengths.ravel())
        starts = segment_offsets[:-1].reshape(lengths.shape)

        ids = np.empty(segment_offsets[-1], np.int32)
        ids[starts[:, [_BEGIN, _BODY, _END]]] = self.reserved_ids
        segment_types = np.repeat(
            np.tile(np.int8(_SEGMENTS), len(turns)), lengths.ravel()
        )
        for segment, encoded in encoded_segments.items():
            ids[segment_types == segment] = encoded.flatten().to_numpy()

        trained_starts = starts[turns.field("trained").to_numpy(zero_copy_only=False)]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[trained_starts[:, _TEXT]] += 1
        mask_deltas[trained_starts[:, _END] + self.template.train_on_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        offsets = segment_offsets[list_offsets(conversations) * len(_SEGMENTS)]
        columns = [lists_of(offsets, ids), lists_of(offsets, mask)]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    def read(
        self, input_ids: pa.ListArray, loss_mask: pa.ListArray
    ) -> Iterator[Transcript]:
        """Decode formatted rows, splitting them at the reserved ids and unescaping the content."""
        ids = input_ids.flatten().to_numpy()
        offsets = list_offsets(input_ids)
        is_content = ids < self.reserved_ids[0]
        in_loss = loss_mask.flatten().to_numpy(zero_copy_only=False)

        def decode_segments(mask: np.ndarray, segment_offsets: np.ndarray) -> list[str]:
            segments = lists_of(sizes_to_offsets(mask)[segment_offsets], ids[mask])
            return [
                _unescape(text) for text in decode_token_ids(self._spellings, segments)
            ]

        segment_starts = np.flatnonzero(np.isin(ids, self.reserved_ids[:2]))
        contents = decode_segments(is_content, np.append(segment_starts, len(ids)))
        turns = list(zip(contents[::2], contents[1::2], strict=True))
        turn_ranges = pairwise(np.searchsorted(segment_starts, offsets) // 2)
        rows = zip(
            decode_token_ids(self._spellings, input_ids),
            turn_ranges,
            decode_segments(in_loss, offsets),
        )
        for formatted, (start, end), loss_text in rows:
            yield Transcript(formatted, turns[start:end], loss_text)


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only oversized conversations are numbered by a global sort."""
    turns = turns.withColumn("key", F.struct("conv_id"))
    oversized, oversized_count = materialize_with_count(
        turns.groupBy("conv_id")
        .agg(F.ceil(F.count("*") / part_turns).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
        .select(F.struct("conv_id").alias("key"), "n_parts")
    )
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    if not oversized_count:
        return turns.withColumns(single_part_cols)
    with_part_counts = lookup(
        turns.withColumn("spread", F.xxhash64("entry")), oversized, "key", "left"
    )
    numbered = with_position(
        with_part_counts.filter("n_parts > 1"), ["conv_id", "entry"]
    )
    first_positions = materialize(
        numbered.groupBy("key").agg(F.min("position").alias("first"))
    )
    part = F.floor((F.col("position") - F.col("first")) / part_turns)
    multipart = (
        lookup(numbered, first_positions, "key")
        .withColumn("part", part)
        .drop("position", "first")
    )
    return (
        with_part_counts.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(multipart)
    )


def format_chats(
    turns: DataFrame, chat_format: ChatFormat, part_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as tokenized conversations.

    Returns ``conv_id, part, n_parts, input_ids, loss_mask``, one row per conversation. Those with
    over ``part_turns`` turns are split at turn boundaries, so that no task holds one in full.

    Null roles and texts are treated as empty, and texts are never split or truncated. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored. Empty input returns no rows.
    """
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            chat_format.escape(turn.role).alias("role"),
            chat_format.escape(turn.text).alias("text"),
            turn.role.isin(*chat_format.template.trained_roles).alias("trained"),
        )

    keys = ["conv_id", "part", "n_parts"]
    parts = _with_parts(
        turns.select("conv_id", entry.alias("entry")), part_turns
    ).groupBy(*keys)
    sorted_turns = parts.agg(
        F.transform(F.sort_array(F.collect_list("entry")), escape_turn).alias("turns")
    )
    result_type = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    assemble_udf = make_arrow_udf(turns.sparkSession, chat_format.assemble, result_type)
    return sorted_turns.select(*keys, assemble_udf("turns").alias("tokens")).select(
        *keys, "tokens.*"
    )
