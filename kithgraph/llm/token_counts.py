"""Exact token counts with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because its merges may produce a different
split. Each entry is therefore encoded in isolation once, before the job starts. Pre-tokens that
match a verified entry are counted as 1 with a set lookup, and only the rest are encoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    make_arrow_udf,
    list_offsets,
    lists_of,
    sizes_to_offsets,
    sanitize_text,
)
from kithgraph.llm.vocabulary import Vocabulary, WordEncoder


def find_single_token_strings(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary entries that encode to exactly one token in isolation."""
    entries = vocabulary.strings()
    return [
        entry for entry, ids in zip(entries, vocabulary.merge(entries)) if len(ids) == 1
    ]


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole = pa.array(find_single_token_strings(vocabulary), pa.string())
        self._merge = WordEncoder(vocabulary.merge)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self._vocabulary.pre_tokens(texts)
        words = pre_tokens.flatten()
        offsets = list_offsets(pre_tokens)
        is_unmatched = pc.invert(pc.is_in(words, self._whole))
        unmatched_offsets = sizes_to_offsets(
            is_unmatched.to_numpy(zero_copy_only=False)
        )[offsets]
        token_ids = self._merge(lists_of(unmatched_offsets, words.filter(is_unmatched)))
        return np.diff(offsets - unmatched_offsets + list_offsets(token_ids))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per row, matching the tokenizer library's counts.

    Runs in one scan with no shuffle. Texts are not truncated, and no BOS or EOS tokens are added.
    A null or empty text has 0 bytes and 0 tokens. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    count_udf = make_arrow_udf(docs.sparkSession, TokenCounter(vocabulary), "bigint")
    return docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )
