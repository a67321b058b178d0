"""Test the nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import jobs
from kithgraph.llm.neighbours import NeighbourIndex, filter_valid_vectors
from tests.llm.support import table
from tests.support import read_rows, rows_of


def _create_embeddings_df(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def _validate_and_compute_recall(results, vectors, query_stride, k):
    """Validate result ranks and scores, then return recall@k. Vector ids must be 0-based indices."""
    query_ids = range(0, len(vectors), query_stride)
    hits = 0
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        neighbours = [
            (-score, vec_id) for *_, vec_id, score in results[i * k : (i + 1) * k]
        ]
        assert neighbours == sorted(
            {(-scores[vec_id], vec_id) for _, vec_id in neighbours}
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


def test_search_visits_few_leaves_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[rng.integers(0, 40, 6000)]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)) * rng.uniform(
        0.7, 1.4, (6000, 1)
    )
    embeddings_df = _create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(embeddings_df, sample_rows=2000)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.leaf_rows.sum() == 6000
    assert (
        _validate_and_compute_recall(
            rows_of(index.search(queries_df, 10, probes=100)), vectors, 20, 10
        )
        > 0.93
    )
    calibration_queries = filter_valid_vectors(queries_df).toArrow()
    low_recall, high_recall = (
        index.calibrate(calibration_queries, 10, recall) for recall in (0.5, 0.95)
    )
    assert (
        low_recall.visits < high_recall.visits < np.count_nonzero(index.leaf_rows) / 5
    )
    assert high_recall.recall >= 0.95


def test_recall_when_one_third_of_vectors_are_identical(spark):
    vectors = np.random.default_rng(0).normal(size=(21_000, 8))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = _create_embeddings_df(spark, enumerate(vectors.tolist()))
    results = rows_of(
        NeighbourIndex.build(embeddings_df).search(
            embeddings_df.filter("vec_id % 25 = 0"), 5
        )
    )
    assert _validate_and_compute_recall(results, vectors, 25, 5) > 0.93


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    embeddings_df = _create_embeddings_df(
        spark, rows + list(enumerate(invalid_vectors, 10))
    )
    result_df = NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert rows_of(result_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]


def test_search_returns_empty_without_queries_or_candidates(spark):
    empty_df = _create_embeddings_df(spark, [])
    single_row_df = _create_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert NeighbourIndex.build(empty_df).search(single_row_df, 3).isEmpty()
    index = NeighbourIndex.build(single_row_df)
    assert (
        index.search(empty_df, 3).isEmpty() and index.search(single_row_df, 3).isEmpty()
    )


def test_recall_on_sample_data(spark, large_dir):
    vectors = np.array([row[1] for row in sorted(read_rows(large_dir, "embeddings"))])
    recall = _validate_and_compute_recall(
        rows_of(jobs.nearest_neighbours(spark, large_dir)), vectors, 20, 20
    )
    assert recall == pytest.approx(1, abs=0.07)
