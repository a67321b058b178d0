"""SparkSession setup and accessors for the library's session configuration."""

from __future__ import annotations

import gc
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS = "spark.kithgraph.hotKeyRows"
LIST_LIMIT = "spark.kithgraph.listLimit"
SHARD_ROWS = "spark.kithgraph.shardRows"

JOB_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # IDs compress well and lists explode into many rows, so small partitions can be expensive.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative jobs repeat identical stages; this lets them share codegen cache entries.
    "spark.sql.codegen.useIdInClassName": "false",
    # The plan is rendered for listeners after every stage, which is slow in the verbose format.
    "spark.sql.ui.explainMode": "simple",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative and streaming jobs rerun the same plans, so let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Estimated size of a row with up to three ID or numeric columns.
_NARROW_ROW_BYTES = 32


def build_session(
    app_name: str = "kithgraph", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources are configured via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_job_defaults(spark)
    return spark


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply ``JOB_DEFAULTS`` without overriding values already set on the session."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so executors release unreferenced broadcasts and shuffle files.

    Spark's ContextCleaner only detects them after a GC, which it forces every 30 minutes. That is
    too infrequent between the stages of a long job. Results still referenced remain readable.
    """
    gc.collect()
    spark._jvm.System.gc()


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_list_limit(spark: SparkSession) -> int:
    """Return the maximum length of a friend list that is processed as a single array."""
    return int(spark.conf.get(LIST_LIMIT, "256"))


def get_shard_rows(spark: SparkSession) -> int:
    """Return the row count above which a saved table is split into separately readable shards."""
    return int(spark.conf.get(SHARD_ROWS, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``df`` fits within the broadcast join threshold, without running a job.

    Uses the optimizer's size estimate, which for a saved table is its file size. That estimate
    ignores filter selectivity, so for narrow rows pass a measured ``max_rows`` instead.
    """
    settings = df.sparkSession._jsparkSession.sessionState().conf()
    if max_rows is not None:
        return max_rows * _NARROW_ROW_BYTES <= settings.autoBroadcastJoinThreshold()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= settings.autoBroadcastJoinThreshold()
