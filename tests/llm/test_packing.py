"""Test best-two-fit sequence packing against a naive implementation and the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from kithgraph.llm import jobs
from kithgraph.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    plan_sequences,
)
from kithgraph.llm.vocabulary import tokenizer_path
from tests.llm.support import documents, prose
from tests.support import read_rows, rows_of


def _pack_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        gap = capacity - sum(current_bin[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if candidate_pairs and len(current_bin) > 1:
            pair = max(
                candidate_pairs, key=lambda candidate: (sum(candidate), min(candidate))
            )
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def _expand_packing_plan(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def _expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def _assert_contiguous(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, *span in rows_of(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_swapping_smallest_chunk_for_pair_saves_a_sequence_over_greedy_packing():
    assert _expand_packing_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_plan_from_length_counts_matches_naive_packing():
    for rng in map(random.Random, range(300)):
        lengths = rng.choices(
            rng.sample(range(1, 41), rng.randint(1, 12)), k=rng.randint(1, 60)
        )
        assert _expand_packing_plan(lengths, 40) == _pack_best_two_fit(lengths, 40)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = list(plan_sequences(counts, 1024))
    assert len(plan) < 4 * 1024
    assert sum(pattern.total() * repeats for pattern, repeats in plan) == sum(
        counts.values()
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(
    spark, byte_vocabulary, at_scale
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, prose(4, 30_000)),
    ]
    rows += [(5, " a" * 63), (6, " a" * 64)]
    packed_df = pack(
        chunk_documents(documents(spark, rows), byte_vocabulary, 2, 64), 64
    )
    assert rows_of(packed_df.drop("sequence_id", "offset")) == list(
        _expected_chunks(rows, 64)
    )
    _assert_contiguous(packed_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_pack_handles_chunks_of_identical_length(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "3L AS length", "7 AS rank"
    )
    packed_df = pack(chunks_df.withColumn("offset", chunks_df.rank), 10)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert _assert_contiguous(packed_df, 10) == 3000


def test_pack_preserves_extra_columns_regardless_of_name(spark):
    chunks_df = spark.range(300, numPartitions=3).selectExpr(
        "id % 5 AS doc_id",
        "0 AS piece",
        "1 + id % 9 AS length",
        "id AS key",
        "-id AS row",
    )
    chunks_df = chunks_df.withColumn("draw", chunks_df.key.cast("string"))
    packed_df = pack(chunks_df, 10)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == rows_of(chunks_df)
    _assert_contiguous(packed_df, 10)


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark, byte_vocabulary):
    assert pack(
        chunk_documents(documents(spark, []), byte_vocabulary, 2, 64), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="no length"):
        pack(
            spark.range(12).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 10
        )


def test_sample_data_is_packed_close_to_lower_bound(spark, medium_dir):
    docs = sorted(read_rows(medium_dir, "documents", "doc_id", "text"))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in _expected_chunks(docs, 1024)
    ]
    packed_df = jobs.packing_plan(spark, medium_dir)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        _assert_contiguous(packed_df, 1024)
        < 1.01 * sum(chunk[3] for chunk in expected) / 1024
    )
