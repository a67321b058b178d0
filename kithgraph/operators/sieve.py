"""Bloom filter pre-filtering, which keeps rows that cannot match out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.sources.scratch import materialize

_KEYS_PER_WORD = 4
# Caps the broadcast bit array at 16 MB. With more keys, the false positive rate rises.
_MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over ``keys``, sized for about ``key_count`` keys. It has no false negatives.

    Set ``saved`` to materialize the bit array if several jobs will read the filtered rows, so that
    it is computed only once.
    """

    keys: DataFrame
    key_count: int
    saved: bool = False

    def passed(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the rows that may match a key on ``columns`` (default: the key column names)."""
        return self._test(df, columns or self.keys.columns, "left_semi")

    def failed(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the rows that the filter rejects, none of which matches a key."""
        return self._test(df, columns or self.keys.columns, "left_anti")

    def _test(self, df: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        data_types = (df.schema[name].dataType for name in columns)
        cast_keys = (
            F.col(name).cast(data_type)
            for name, data_type in zip(self.keys.columns, data_types)
        )
        word_index, mask = self._place(*cast_keys)
        words_df = self.keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        word_index, mask = self._place(*columns)
        has_bits = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(materialize(words_df) if self.saved else words_df),
            has_bits,
            how,
        )

    def _place(self, *key_columns: Column | str) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits within that word."""
        key_hash = F.xxhash64(*key_columns, F.lit(1))
        mask = F.lit(0)
        one = F.lit(1).cast("bigint")
        for shift in (46, 52, 58):
            bit_index = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
        return (
            F.pmod(
                key_hash, F.lit(min(self.key_count // _KEYS_PER_WORD + 1, _MAX_WORDS))
            ),
            mask,
        )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, saved: bool = False
) -> DataFrame:
    """Return the rows that match ``keys_df``, plus false positives, without shuffling ``df``."""
    return BloomFilter(keys_df, keys_df.count(), saved).passed(df)
