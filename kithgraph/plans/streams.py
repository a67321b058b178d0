"""Streaming jobs, backfilled from a dataset's stored logs.

Each job replays its log in ``batch_count`` micro-batches and returns the final result. To consume
a live source instead, pass the stream to the corresponding class in ``kithgraph.streaming``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.text import format_ids
from kithgraph.operators.edges import PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset
from kithgraph.sources.scratch import resolve_output_folder
from kithgraph.streaming import monitors, views
from kithgraph.streaming.replay import DEFAULT_BATCH_COUNT, replay_lines, replay_log


def stream_mutual_friends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update the mutual friends of each friend pair as adjacency files arrive."""
    tables = Dataset(spark, data_dir)
    job = views.MutualFriendStream(
        resolve_output_folder(spark, output_dir, "mutual_friend_stream")
    )
    pairs_df = replay_lines(job, tables["adjacency_lines"], batch_count)
    mutual_count = F.size("mutual_friends").cast("bigint").alias("mutual_count")
    return pairs_df.select(
        *PAIR_COLUMNS, mutual_count, format_ids("mutual_friends", ", ")
    )


def stream_friend_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update each user's friend count from friend add and remove events."""
    tables = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "friend_count_stream")
    job = views.FriendCountStream(output, tables["friend_edges"])
    return replay_log(job, tables["friend_events"], "received_at", batch_count)


def stream_top_mutual_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update the top ten pairs by mutual friend count from friend events."""
    tables = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "top_pair_stream")
    job = views.TopPairStream(output, tables["friend_edges"])
    return replay_log(job, tables["friend_events"], "received_at", batch_count)


def stream_friend_ages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Incrementally update each user's address and average friend age from profile updates."""
    tables = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "friend_age_stream")
    job = views.FriendAgeStream(
        output, tables["friend_edges"], tables["profiles"], as_of
    )
    return replay_log(job, tables["profile_updates"], "received_at", batch_count)


def stream_pair_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Look up the names and cities of mutual friends for each incoming pair request."""
    tables = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "request_stream")
    job = views.RequestStream(output, Graph(tables["friend_edges"]), tables["profiles"])
    return replay_log(job, tables["pair_requests"], "requested_at", batch_count)


def stream_friend_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Count friend add and remove events per hour and state, excluding late events."""
    tables = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "activity_monitor")
    job = monitors.ActivityMonitor(output, tables["profiles"])
    return replay_log(job, tables["friend_events"], "received_at", batch_count)


def stream_confirmed_friendships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Detect friend adds that are reciprocated within 24 hours."""
    tables = Dataset(spark, data_dir)
    job = monitors.ConfirmationMonitor(
        resolve_output_folder(spark, output_dir, "confirmation_monitor")
    )
    return replay_log(job, tables["friend_events"], "received_at", batch_count)


def stream_add_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Emit an alert when a user adds many friends in one burst."""
    tables = Dataset(spark, data_dir)
    job = monitors.BurstMonitor(
        resolve_output_folder(spark, output_dir, "burst_monitor")
    )
    return replay_log(job, tables["friend_events"], "received_at", batch_count)
