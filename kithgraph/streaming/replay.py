"""Backfill a streaming job by splitting a stored log into batches and replaying them in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.text import escape_leading_bom
from kithgraph.sources.exports import LINE_SCHEMA
from kithgraph.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3


def _batch_number(log: DataFrame, arrival_col: str, batch_count: int) -> Column:
    """Assign zero-based batch numbers by splitting ``arrival_col`` into equal-width ranges."""
    if batch_count < 1:
        raise ValueError("batch_count must be at least 1")
    arrival = F.col(arrival_col).cast("double")
    min_arrival, max_arrival = log.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival == max_arrival:
        return F.lit(0)
    fraction = (arrival - min_arrival) / (max_arrival - min_arrival)
    return F.least(F.floor(fraction * batch_count), F.lit(batch_count - 1))


def split_by_arrival(
    log: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split the log into ``batch_count`` batches, ordered by ``received_at``."""
    batch_number = _batch_number(log, "received_at", batch_count)
    return [log.filter(batch_number == index) for index in range(batch_count)]


def _replay_batches(
    job: StreamJob, batched_df: DataFrame, file_format: str, schema: str
) -> DataFrame:
    """Move the batches into the job's input directory one at a time, running the job after each.

    The job is stopped and restarted between batches, like a scheduled stream. Batches are staged
    in the job's folder, so an interrupted replay resumes from the next batch.
    """
    staging_dir = job.folder / "waiting"
    input_dir = (job.folder / "inbox").create()
    if not staging_dir.is_finished():
        staging_dir.set_aside(job.folder)
        batched_df.write.partitionBy("batch").format(file_format).save(staging_dir.path)
        staging_dir.mark_finished()
    reader = job.folder.spark.readStream.schema(schema).option(
        "recursiveFileLookup", True
    )
    stream = reader.format(file_format).load(input_dir.path)

    partitions = [name for name in staging_dir.names() if name.startswith("batch=")]
    if not partitions:
        job.catch_up(stream)
    for batch_number in sorted(int(name.removeprefix("batch=")) for name in partitions):
        (staging_dir / f"batch={batch_number}").move_into(
            input_dir, f"{batch_number:05d}"
        )
        job.catch_up(stream)
    return job.result()


def replay_log(
    job: StreamJob,
    log: DataFrame,
    arrival_col: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay a stored log through ``job`` in ``arrival_col`` order and return the result."""
    batched_df = log.withColumn("batch", _batch_number(log, arrival_col, batch_count))
    return _replay_batches(job, batched_df, "parquet", log.schema.toDDL())


def replay_lines(
    job: StreamJob, lines: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Replay archived lines through ``job`` as text files and return the result."""
    batch = _batch_number(lines, "line_id", batch_count).alias("batch")
    return _replay_batches(
        job, lines.select(escape_leading_bom("line"), batch), "text", LINE_SCHEMA
    )
