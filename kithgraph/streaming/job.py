"""Base class for streaming jobs: state folder, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kithgraph.session import session_settings
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import save_table, new_scratch_folder, scratch_scope

# No output waits on the watermark, so state eviction can be deferred to the next batch with data.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# A query copies the session config on start, so config overrides must be serialized across jobs.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """One or more streaming queries over one input, with their tables and checkpoints.

    All state is stored in ``folder``. A new job on the same folder resumes where the previous
    one stopped, and replayed batches are handled idempotently.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with an optional trigger, such as ``processingTime="1 minute"``."""
        queries = []
        checkpoints = self.folder / "checkpoints"
        with _QUERY_START_LOCK, session_settings(self.folder.spark, _QUERY_SETTINGS):
            for name, writer in self._writers(stream).items():
                writer = writer.option("checkpointLocation", (checkpoints / name).path)
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append_files(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", (self.folder / name).path
        )

    def _for_each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch to ``batch_handler`` as a materialized table in the job's session.

        The streaming operators then run once no matter how often the batch is read, and adaptive
        query execution, which is disabled for stateful streams, applies to the downstream work.
        """
        spark = self.folder.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                batch_handler(save_table(batch_df, new_scratch_folder(spark)), batch_id)

        return stream.writeStream.foreachBatch(process_batch)
