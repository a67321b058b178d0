"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. A
sample of queries is answered by brute force, and the number of leaves to visit is increased until
that sample reaches the target recall. Each query is then routed to its leaves and scored exactly.

Adjacent leaves are grouped into cells. A skewed cell, with many vectors or many queries, is salted
into a grid of tiles, which bounds the number of both in any one task.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    make_arrow_udf,
    list_offsets,
    sizes_to_offsets,
    broadcast_model,
)
from kithgraph.llm.kmeans_tree import KMeansTree
from kithgraph.operators.ordering import top_per_group
from kithgraph.session import get_shuffle_partitions
from kithgraph.sources.scratch import materialize, materialize_with_metrics

_LOG = logging.getLogger(__name__)

_SCORED_SCHEMA = "query_id BIGINT, vec_id BIGINT, leaf INT, score DOUBLE"
_MAX_SAMPLE_VALUES = 1 << 23
_MIN_SAMPLES_PER_LEAF = 4
_TILE_VECTORS = 4096
_TILE_QUERIES = 4096
_QUERIES_AT_ONCE = 256
_ROUTING_BATCH_BYTES = 1 << 17
_PROBE_GROWTH_FACTOR = 1.1


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` in double precision, dropping null ids and invalid vectors."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``dimensions``."""
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _top_k_in_tile(
    queries: pa.Table, entries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``leaves`` if that column exists.

    A matrix product selects the candidates. Its rounding depends on a vector's position in the
    matrix, so candidates are rescored by summing left to right, giving equal vectors equal scores.
    """
    query_vecs, entry_vecs = (
        _to_matrix(t["vector"].combine_chunks(), dimensions) for t in (queries, entries)
    )
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    leaves = entries["leaf"].to_numpy()
    if "leaves" in queries.column_names:
        routes = queries["leaves"].combine_chunks()
        query_indices = np.repeat(np.arange(len(routes)), np.diff(list_offsets(routes)))
        visited_leaves = routes.flatten().to_numpy()
        approx = np.full((len(query_vecs), len(entry_vecs)), -np.inf)
        for leaf in np.unique(visited_leaves):
            rows = query_indices[visited_leaves == leaf]
            columns = np.flatnonzero(leaves == leaf)
            approx[np.ix_(rows, columns)] = query_vecs[rows] @ entry_vecs[columns].T
    else:
        approx = query_vecs @ entry_vecs.T
    approx[query_ids[:, None] == entry_ids] = -np.inf

    cutoff = (
        np.partition(approx, -k, axis=1)[:, -k]
        if len(entry_ids) > k
        else np.full(len(query_vecs), -np.inf)
    )
    tolerance = (
        1e-12 * np.abs(query_vecs).sum(axis=1) * np.abs(entry_vecs).max(initial=0)
    )
    rows, columns = np.nonzero(
        (approx >= (cutoff - tolerance)[:, None]) & (approx > -np.inf)
    )
    scores = np.zeros(len(rows))
    for dimension in range(dimensions):
        scores += query_vecs[rows, dimension] * entry_vecs[columns, dimension]
    order = np.lexsort((entry_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    arrays = [
        query_ids[rows[top_k]],
        entry_ids[columns[top_k]],
        leaves[columns[top_k]],
        scores[top_k],
    ]
    return pa.table(arrays, ["query_id", "vec_id", "leaf", "score"])


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_per_group(scored, "query_id", [F.desc("score"), "vec_id"], k)


def _sample_rows(df: DataFrame, row_count: int, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` rows by id hash, independent of how ``df`` is partitioned."""
    id_hash = F.xxhash64("vec_id")
    return (
        df.filter(F.pmod(id_hash, F.lit(row_count)) < max_rows)
        .orderBy(id_hash)
        .limit(max_rows)
        .toArrow()
    )


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of leaves to visit per query, and the recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree, its materialized ``vec_id, vector, leaf`` entries, and per-leaf row counts."""

    tree: KMeansTree
    entries: DataFrame
    leaf_rows: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 65_536,
        leaf_size: int = 64,
        branching: int = 32,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Build an index over ``vec_id, embedding`` rows.

        The tree is fitted on at most ``sample_rows`` rows and 8 million values. Rows with a null
        id are dropped, as are vectors that are null, all zero or contain a null or non-finite
        value. Duplicate ids keep the greatest vector, and shorter vectors are zero-padded. Other
        columns are ignored, and an empty input gives an index that returns no results.
        """
        vectors, metrics = materialize_with_metrics(
            filter_valid_vectors(embeddings)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector")),
            dimensions=F.max(F.size("vector")),
        )
        row_count = max(metrics["rows"], 1)
        dimensions = metrics["dimensions"] or 1
        sample_table = _sample_rows(
            vectors, row_count, min(sample_rows, _MAX_SAMPLE_VALUES // dimensions)
        )
        sample = _to_matrix(sample_table["vector"].combine_chunks(), dimensions)
        sample = sample if len(sample) else np.zeros((1, dimensions))
        samples_per_leaf = max(
            leaf_size * len(sample) / row_count, _MIN_SAMPLES_PER_LEAF
        )
        tree = KMeansTree.fit(sample, samples_per_leaf, branching, seed)

        def assign_leaves(batch: pa.ListArray) -> np.ndarray:
            return tree.assign(_to_matrix(batch, dimensions))

        leaf_udf = make_arrow_udf(embeddings.sparkSession, assign_leaves, "int")
        entries = materialize(vectors.withColumn("leaf", leaf_udf("vector")))
        return cls(tree, entries, _counts(entries, "leaf", len(tree.children)))

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, probes: int = 256
    ) -> DataFrame:
        """Return the approximate top ``k`` for each query as ``query_id, rank, vec_id, score``.

        The score is the exact inner product, with ties broken by the smaller id. A query never
        matches its own id, and gets ``k`` rows unless the index has fewer. Queries are
        ``vec_id, embedding`` rows, validated and deduplicated like the indexed rows. A sample of
        ``probes`` queries is used to calibrate the search to the target ``recall``.
        """
        valid_queries, metrics = materialize_with_metrics(
            filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        index = self._without_surplus_copies(k)
        calibration = index.calibrate(
            _sample_rows(valid_queries, max(metrics["rows"], 1), probes), k, recall
        )
        _LOG.info("calibrated the search: %s", calibration)
        ranked = _top_k_per_query(
            index._scored(index._routed(valid_queries, calibration.visits, k), k), k
        )
        return ranked.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def calibrate(self, probes: pa.Table, k: int, recall: float) -> ProbeCalibration:
        """Increase leaf visits until mean probe recall minus two standard errors meets ``recall``."""
        ground_truth = self._brute_force(probes, k)
        if not len(ground_truth):
            return ProbeCalibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        vectors = _to_matrix(
            probes["vector"].combine_chunks(), self.tree.centres.shape[1]
        )
        required_visits = np.empty(len(ground_truth))
        leaf_ranks = np.empty(len(self.tree.children))
        for probe_id, vector in zip(probes["vec_id"].to_numpy(), vectors):
            order = list(self.tree.best_bins(vector))
            leaf_ranks[order] = np.arange(len(order)) + 1
            required_visits[query_ids == probe_id] = leaf_ranks[
                leaves[query_ids == probe_id]
            ]

        query_indices = np.unique(query_ids, return_inverse=True)[1]
        visits = 1
        while True:
            recalls = np.bincount(
                query_indices, required_visits <= visits
            ) / np.bincount(query_indices)
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return ProbeCalibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)

    def _without_surplus_copies(self, k: int) -> NeighbourIndex:
        """Keep the ``k + 1`` smallest ids per vector; duplicates tie, so no others can be returned."""
        capped = top_per_group(self.entries, "vector", ["vec_id"], k + 1)
        entries = materialize(capped.drop("position"))
        return NeighbourIndex(
            self.tree, entries, _counts(entries, "leaf", len(self.leaf_rows))
        )

    def _brute_force(self, probes: pa.Table, k: int) -> pa.Table:
        """Compute the exact neighbours of a small set of queries in one scan of all entries."""
        probes_bc = broadcast_model(self.entries.sparkSession, probes)
        dimensions = self.tree.centres.shape[1]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _TILE_VECTORS):
                    block = pa.table(batch[start : start + _TILE_VECTORS])
                    yield from _top_k_in_tile(
                        probes_bc.value, block, dimensions, k
                    ).to_batches()

        return _top_k_per_query(
            self.entries.mapInArrow(score_batches, _SCORED_SCHEMA), k
        ).toArrow()

    @property
    def _cell_of_leaf(self) -> np.ndarray:
        return (sizes_to_offsets(self.leaf_rows)[:-1] // _TILE_VECTORS).astype(np.int32)

    def _routed(self, queries: DataFrame, visits: int, k: int) -> DataFrame:
        """Return one ``vec_id, vector, cell, leaves`` row per query and visited cell.

        Each query visits its top ``visits`` leaves, plus more until they contain ``k`` other rows.
        """
        tree = self.tree
        leaf_rows = self.leaf_rows.tolist()
        cells = self._cell_of_leaf.tolist()
        route_type = pa.struct([("cell", pa.int32()), ("leaves", pa.list_(pa.int32()))])

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_cell = defaultdict(list)
            num_candidates = 0
            for num_visited, leaf in enumerate(tree.best_bins(query), 1):
                leaves_by_cell[cells[leaf]].append(leaf)
                num_candidates += leaf_rows[leaf]
                if num_visited >= visits and num_candidates > k:
                    break
            return list(leaves_by_cell.items())

        def route_batch(batch: pa.ListArray) -> pa.Array:
            routes = map(route_query, _to_matrix(batch, tree.centres.shape[1]))
            return pa.array(routes, pa.list_(route_type))

        return_type = "array<struct<cell: int, leaves: array<int>>>"
        route_udf = make_arrow_udf(
            queries.sparkSession, route_batch, return_type, _ROUTING_BATCH_BYTES
        )
        # Routing is CPU-heavy relative to its input size, so repartition first to use all tasks.
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        routed = materialize(repartitioned.withColumn("stops", route_udf("vector")))
        return routed.select("vec_id", "vector", F.inline("stops"))

    def _scored(self, routed: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` entries of each tile for every query routed to it.

        The broadcast grid has one row per tree node, so its size is bounded by the sample size.
        """
        cells = self._cell_of_leaf
        dimensions = self.tree.centres.shape[1]
        entry_counts = np.bincount(cells, self.leaf_rows)
        query_counts = _counts(routed, "cell", cells[-1] + 1)
        layout = {
            "leaf": np.arange(len(cells), dtype=np.int32),
            "cell": cells,
            "columns": np.maximum(np.round(entry_counts / _TILE_VECTORS), 1).astype(
                np.int64
            )[cells],
            "rows": np.maximum(np.ceil(query_counts / _TILE_QUERIES), 1).astype(
                np.int64
            )[cells],
        }
        grid = routed.sparkSession.createDataFrame(pa.table(layout))

        def hash_salt(count_col: str) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.col(count_col))

        def explode_salts(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        def score_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
            starts = range(0, max(len(queries), 1), _QUERIES_AT_ONCE)
            blocks = (queries.slice(start, _QUERIES_AT_ONCE) for start in starts)
            return pa.concat_tables(
                _top_k_in_tile(block, entries, dimensions, k) for block in blocks
            )

        queries = routed.join(F.broadcast(grid.drop("leaf").distinct()), "cell").select(
            *routed.columns,
            hash_salt("rows").alias("row"),
            explode_salts("columns").alias("column"),
        )
        entries = self.entries.join(F.broadcast(grid), "leaf").select(
            *self.entries.columns,
            "cell",
            explode_salts("rows").alias("row"),
            hash_salt("columns").alias("column"),
        )
        tile_keys = ["cell", "row", "column"]
        return (
            queries.groupBy(*tile_keys)
            .cogroup(entries.groupBy(*tile_keys))
            .applyInArrow(score_tile, _SCORED_SCHEMA)
        )


def _counts(df: DataFrame, column: str, num_bins: int) -> np.ndarray:
    """Count the rows for each value of ``column``, whose values must be below ``num_bins``."""
    values, counts = df.groupBy(column).count().toArrow().columns
    return np.bincount(values.to_numpy(), counts.to_numpy(), num_bins).astype(np.int64)
