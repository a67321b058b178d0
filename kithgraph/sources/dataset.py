"""Schemas and readers for the stored tables of a friendship network."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.text import escape_leading_bom
from kithgraph.session import get_shuffle_partitions
from kithgraph.sources.scratch import new_scratch_folder

# Snapshot date of the stored links and profiles, and the default as-of date for computing ages.
SNAPSHOT_DATE = date(2020, 1, 1)

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
_PROFILE_SCHEMA = "name STRING, street STRING, city STRING, state STRING, dob DATE"

SCHEMAS = {
    "adjacency_lines": _LINES_SCHEMA,
    "profile_lines": _LINES_SCHEMA,
    "friend_lists": "user_id BIGINT, friends ARRAY<BIGINT>",
    "friend_edges": "user_id BIGINT, friend_id BIGINT, listed_at TIMESTAMP",
    "profiles": f"user_id BIGINT, {_PROFILE_SCHEMA}",
    "friend_events": (
        "event_id BIGINT, user_id BIGINT, friend_id BIGINT, kind STRING, "
        "event_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "profile_updates": (
        f"update_id BIGINT, user_id BIGINT, is_deleted BOOLEAN, {_PROFILE_SCHEMA}, "
        "changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "pair_requests": "request_id BIGINT, user_a BIGINT, user_b BIGINT, requested_at TIMESTAMP",
    "suggestion_feedback": (
        "suggestion_id BIGINT, user_id BIGINT, candidate_id BIGINT, "
        "shown_at TIMESTAMP, accepted BOOLEAN"
    ),
}

# Spark pads part file numbers to five digits; beyond that, names no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000


class Dataset:
    """A directory that stores each table in ``SCHEMAS`` as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def unpack_lines(self, name: str, skip_headers: bool = False) -> str:
        """Write a table of archived lines as text files and return the output path.

        Each file is sorted by ``line_id``. Profile deduplication keeps each user's last line, so
        profile lines are also range-partitioned to make file name order match line order.
        Adjacency lines are order-independent and skip that shuffle.

        Output is split by size rather than by source file, so a very large file is not processed
        by a single task. With ``skip_headers``, the first line of each source file is dropped.
        """
        path = new_scratch_folder(self.spark).path
        lines_df = self[name]
        if skip_headers:
            headers_df = lines_df.groupBy("file_name").agg(
                F.min("line_id").alias("line_id")
            )
            lines_df = lines_df.join(headers_df, "line_id", "left_anti")
        if name == "profile_lines":
            file_count = min(get_shuffle_partitions(self.spark), _MAX_ORDERED_FILES)
            lines_df = lines_df.repartitionByRange(file_count, "line_id")
        lines_df.sortWithinPartitions("line_id").select(
            escape_leading_bom("line")
        ).write.text(path)
        return path
