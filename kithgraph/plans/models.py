"""Jobs that train a model on the stored tables and return its output."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from kithgraph.learning import (
    acceptance,
    attributes,
    communities,
    embeddings,
    fakes,
    segments,
)
from kithgraph.learning.sharding import assign_shards
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset
from kithgraph.sources.scratch import resolve_output_folder, save_table

# The logs cover the four weeks after the snapshot; the first three are the training set.
_FIRST_PREDICTED_DAY = date(2020, 1, 22)


def predict_suggestion_acceptance(
    spark: SparkSession, data_dir: str, first_day: date = _FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on earlier feedback and predict each recent suggestion's acceptance probability."""
    tables = Dataset(spark, data_dir)
    cutoff = datetime.combine(first_day, time.min, UTC)
    return acceptance.predict_acceptance(
        Graph(tables["friend_edges"]),
        tables["profiles"],
        tables["suggestion_feedback"],
        cutoff,
    )


def infer_user_age(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Impute missing ages from friends' ages instead of defaulting to zero."""
    tables = Dataset(spark, data_dir)
    return attributes.infer_ages(
        Graph(tables["friend_edges"]), tables["profiles"], as_of
    )


def infer_home_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing home states from friends' states."""
    tables = Dataset(spark, data_dir)
    return attributes.infer_states(Graph(tables["friend_edges"]), tables["profiles"])


def friend_communities(
    spark: SparkSession, data_dir: str, min_gain: float = communities.MIN_GAIN
) -> DataFrame:
    """Partition the graph into densely connected communities with few edges between them."""
    return communities.find_communities(
        Graph(Dataset(spark, data_dir)["friend_edges"]), min_gain
    )


def assign_users_to_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_count: int = 16,
) -> DataFrame:
    """Assign users to balanced shards that co-locate friends; write edges partitioned by shard."""
    output = resolve_output_folder(spark, output_dir, "shards").require_absent()
    edges = Dataset(spark, data_dir)["friend_edges"]
    graph = Graph(edges)
    users = save_table(assign_shards(graph, shard_count), output / "users")
    # The rebalance hint evens out file sizes and splits large shards across multiple tasks.
    sharded_edges = graph.attach(edges, users.select("user_id", "shard")).hint(
        "rebalance", "shard"
    )
    sharded_edges.write.partitionBy("shard").parquet((output / "links").path)
    return users


def segment_users(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster users by friend count, connectivity among their friends, and friend age."""
    tables = Dataset(spark, data_dir)
    return segments.segment_users(
        Graph(tables["friend_edges"]), tables["profiles"], as_of
    )


def embed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a low-dimensional embedding per user for finding socially close users by similarity."""
    return embeddings.embed_users(Graph(Dataset(spark, data_dir)["friend_edges"]))


def score_fake_accounts(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score likely fake accounts with an unsupervised model and explain the scores."""
    tables = Dataset(spark, data_dir)
    graph = Graph(tables["friend_edges"])
    return fakes.score_accounts(
        graph, tables["friend_events"], tables["profiles"], as_of
    )
