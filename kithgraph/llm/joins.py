"""Helpers for joining results back to documents while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.ordering import top_per_group
from kithgraph.operators.skew import HotKeys, get_id_columns
from kithgraph.sources.scratch import materialize_with_count

# Maximum Bloom filter size in 64-bit words. The filter is ineffective beyond 16 keys per word.
_FILTER_WORDS = 1 << 20
_FILTER_KEYS = 16 * _FILTER_WORDS


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table with few rows per ``key``: broadcast if small, salted otherwise.

    A 64-bit key is used directly; other keys are hashed. Spark stores broadcasts with 64-bit keys
    compactly, whereas any other takes a full memory page on every executor, regardless of row count.
    """
    if get_id_columns(rows, [key]):
        return HotKeys.find(rows, key).join(rows, table, key, how)
    rows, table = (df.withColumn("_key", F.xxhash64(key)) for df in (rows, table))
    return HotKeys.find(rows, "_key").join(rows, table, ["_key", key], how).drop("_key")


def _bloom_prefilter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with ``key`` nulled on Bloom filter misses, and the materialized ``table``."""
    table, key_count = materialize_with_count(table)
    if key_count > _FILTER_KEYS:
        return rows, table
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS)).alias("_word")
    bit_positions = (f"INT(xxhash64({key}) >> {shift} & 63)" for shift in (40, 46, 52))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = F.broadcast(
        table.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    key_or_null = F.when(F.col("_bits").bitwiseAND(bitmask) == bitmask, F.col(key))
    probed = (
        rows.select("*", word_index)
        .join(bloom_filter, "_word", "left")
        .withColumn(key, key_or_null)
    )
    return probed.select(*rows.columns), table


def bloom_inner_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on a non-null ``key`` with a Bloom prefilter, for wide ``rows`` that rarely match."""
    rows, table = _bloom_prefilter(rows, table, key)
    return rows.filter(F.col(key).isNotNull()).join(table, key)


def bloom_anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``bloom_inner_join`` excludes, without ``key``. Most bypass the join."""
    rows, table = _bloom_prefilter(rows, table, key)
    false_positives = rows.filter(F.col(key).isNotNull()).join(table, key, "left_anti")
    return rows.filter(F.col(key).isNull()).unionByName(false_positives).drop(key)


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, text_hash: Column
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, marked as kept in ``verdicts`` (``doc_id, mark, kept``).

    Rows that share an id are distinguished by comparing ``text_hash`` with ``mark``, and each kept
    row is returned once.
    """
    join_keys = {"id": F.struct("doc_id"), "identity": F.struct("doc_id", "mark")}
    verdicts = verdicts.withColumns(join_keys)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint"),
        text_hash.alias("mark"),
    ).withColumns(join_keys)
    dropped_ids = verdicts.filter(~F.col("kept")).select("id").distinct()
    retained_keys = (
        verdicts.filter("kept").join(dropped_ids, "id", "left_semi").select("identity")
    )
    tiebreaker = [F.xxhash64(F.col("row").cast("string"))]
    deduplicated = top_per_group(
        bloom_inner_join(rows, retained_keys, "identity"), "identity", tiebreaker, 1
    )
    return (
        bloom_anti_join(rows, dropped_ids, "id")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
