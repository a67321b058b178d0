"""Low-dimensional user embeddings that preserve proximity in the graph.

Implements FastRP (Chen, Sultan, Tian, Chen and Skiena, 2019): random vectors are averaged over
neighbors for a few hops, which projects the random walk matrix without materializing it. Each
hop is a single sum over neighbors, and there is no vocabulary that must fit in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform
from kithgraph.operators.blocks import LinkBlocks
from kithgraph.operators.graph import Graph
from kithgraph.sources.scratch import materialize

# Vectors are quantized to small integers for compact shuffles and order-independent sums.
_FIXED_POINT_SCALE = 4096


def _scale_vectors(state: np.ndarray) -> np.ndarray:
    """Normalize, degree-weight and quantize the vectors in ``state`` for propagation.

    Row 0 holds the friend counts and is unchanged. Each remaining row holds one dimension.
    """
    friend_count, vectors = state[0], state[1:]
    scale = np.sqrt(sum(dim * dim for dim in vectors)) * np.sqrt(friend_count)
    weight = np.divide(
        _FIXED_POINT_SCALE, scale, out=np.zeros_like(scale), where=scale > 0
    )
    return np.vstack([friend_count, np.floor(vectors * weight + 0.5)])


def _propagate_embeddings(blocks: LinkBlocks, state: DataFrame, hops: int) -> DataFrame:
    """Add neighbors' vectors to each user's vector ``hops`` times, rescaling between hops."""

    def get_vectors(block_state: np.ndarray) -> np.ndarray:
        return block_state[1:]

    def add_neighbor_sums(
        block_state: np.ndarray, neighbor_sums: np.ndarray
    ) -> np.ndarray:
        return np.vstack([block_state[0], get_vectors(block_state) + neighbor_sums])

    if hops > 1:
        state = blocks.advance(
            state,
            get_vectors,
            lambda *args: _scale_vectors(add_neighbor_sums(*args)),
            hops - 1,
        )
    return blocks.advance(state, get_vectors, add_neighbor_sums) if hops else state


def embed_users(
    graph: Graph, dimensions: int = 32, hops: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``friend_count`` and a unit-norm ``embedding`` for each user with at least one friend.

    Each user's vector is propagated with weight ``1 / sqrt(friend_count)``, so a hub does not
    dominate the embeddings of its neighbors.
    """
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    random_init = {
        dim: uniform("user_id", F.lit(dim), seed=seed) - 0.5 for dim in dim_cols
    }
    with LinkBlocks.of_friendships(graph) as blocks:
        state = blocks.state_of(
            graph.degrees,
            lambda block_state: [_scale_vectors(block_state) if hops else block_state],
            derived=random_init,
        )
        state = materialize(_propagate_embeddings(blocks, state, hops))
    vectors = blocks.rows_of(state, ["friend_count", *dim_cols])
    norm = F.sqrt(F.expr(" + ".join(f"{dim} * {dim}" for dim in dim_cols)))
    embedding = F.array(*(F.expr(f"{dim} / length") for dim in dim_cols)).alias(
        "embedding"
    )
    friend_count = F.col("friend_count").cast("bigint")
    return vectors.withColumn("length", norm).select("user_id", friend_count, embedding)
