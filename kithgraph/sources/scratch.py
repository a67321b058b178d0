"""Scratch tables in the cluster's shared checkpoint folder.

A result that is reused, or carried between iterations, is written as Parquet and read back. This
truncates its lineage and protects it from executor loss. It also gives the planner accurate size
statistics, so Spark broadcasts the table only when it is under the session's broadcast threshold
and shuffles it otherwise.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithgraph.session import fits_broadcast
from kithgraph.sources.files import Folder, OwnedFolder

_LOG = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Dictionary encoding does not suit high-cardinality ids and would distort planner size estimates.
# A scratch table is read only after its write has returned, so it needs no _SUCCESS marker.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_scope_path: ContextVar[str] = ContextVar("scratch_scope")
_APP_PATH_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Only local sessions fall back to a temporary folder, which is deleted on application exit.
    """
    path = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _get_app_path(spark, f"file:{tempfile.gettempdir()}")


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at ``path``, defaulting to a unique one in the checkpoint folder."""
    return Folder(
        spark, path or f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@cache
def _new_run_path(shared: str, application_id: str) -> str:
    return f"{shared}/kithgraph-{application_id}-{uuid.uuid4().hex}"


def _get_app_path(spark: SparkSession, parent: str) -> str:
    """Get or create this application's folder under ``parent``. It is deleted on exit."""
    with _APP_PATH_LOCK:
        path = _new_run_path(parent, spark.sparkContext.applicationId)
        if not Folder(spark, path).exists():
            OwnedFolder(spark, path).remove_at_exit()
    return path


def new_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Return a unique folder on shared storage, deleted when its scope or the application ends."""
    run_path = _get_app_path(spark, get_checkpoint_dir(spark))
    return OwnedFolder(spark, f"{_scope_path.get(run_path)}/{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables this thread creates inside the block when the block exits.

    Long-running applications should wrap each unit of work in a scope and write its results
    before leaving it.
    """
    folder = new_scratch_folder(spark)
    token = _scope_path.set(folder.path)
    try:
        yield
    finally:
        _scope_path.reset(token)
        folder.remove()


def save_table(frame: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write ``frame`` as Parquet to a folder that does not exist yet, and read it back."""
    frame.write.options(**options).parquet(folder.path)
    return folder.spark.read.schema(frame.schema).parquet(folder.path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and return it as a scratch table."""
    return save_table(frame, new_scratch_folder(frame.sparkSession), **_SCRATCH_OPTIONS)


def save_with_metrics(
    frame: DataFrame, folder: Folder, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``frame``; return it with the ``rows`` count and ``metrics`` observed on write."""
    observation = Observation()
    exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    saved_df = save_table(
        frame.observe(observation, *exprs), folder, **_SCRATCH_OPTIONS
    )
    observed = observation.get
    # limit(0) tells the planner the table is empty, so it can eliminate downstream joins.
    return saved_df if observed["rows"] else saved_df.limit(0), observed


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame``; return it with the ``rows`` count and ``metrics`` observed on write."""
    return save_with_metrics(frame, new_scratch_folder(frame.sparkSession), **metrics)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return it with its row count."""
    saved_df, observed = materialize_with_metrics(frame)
    return saved_df, observed["rows"]


def prepare_semi_join_keys(keys: DataFrame) -> DataFrame:
    """Prepare ``keys``, which may contain duplicates, for a semi join against a large table.

    Keys that fit in a broadcast are returned unchanged. Larger sets are deduplicated to avoid
    skew, then materialized so they can still be broadcast if the result is small.
    """
    return keys if fits_broadcast(keys) else materialize(keys.distinct())


class IterationState:
    """The state table of an iterative algorithm. Only the latest state is kept on storage."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def advance(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save the next state and return it with its ``rows`` count and observed ``metrics``.

        The previous state is deleted, so DataFrames derived from it can no longer be read.
        """
        previous_folder, self._folder = self._folder, new_scratch_folder(
            frame.sparkSession
        )
        state_df, observed = save_with_metrics(frame, self._folder, **metrics)
        _LOG.info("saved an iteration's state: %s", observed)
        if previous_folder is not None:
            previous_folder.remove()
        return state_df, observed


class LayeredTable:
    """An append-only scratch table whose same-schema layers can be read separately or together."""

    def __init__(self, spark: SparkSession, partition_column: str):
        self._folder = new_scratch_folder(spark)
        self._number_column = partition_column
        self._tables: list[DataFrame] = []
        self.row_counts: list[int] = []

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, number: int) -> DataFrame:
        return self._tables[number]

    def add(self, frame: DataFrame) -> None:
        """Compute and save the next layer."""
        folder = self._folder / f"{self._number_column}={len(self)}"
        saved_df, observed = save_with_metrics(frame, folder)
        self._tables.append(saved_df)
        self.row_counts.append(observed["rows"])

    def stacked(self) -> DataFrame:
        """Read all layers in one scan, with the zero-based layer index as a partition column."""
        return self._folder.spark.read.schema(self[0].schema).parquet(self._folder.path)
