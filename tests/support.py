"""Helpers for building small inputs and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from kithgraph import Graph
from kithgraph.session import HOT_KEY_ROWS, LIST_LIMIT, SHARD_ROWS
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.files import Folder

# Force tiny inputs through the large-scale code paths: salting, chunking, sharding and shuffles.
AT_SCALE_CONF = {
    HOT_KEY_ROWS: "6",
    LIST_LIMIT: "8",
    SHARD_ROWS: "120",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def at(**offset):
    """Return the timestamp at the given offset from 2020-01-01 00:00 UTC."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a stored table's name."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def create_graph(spark, links):
    return Graph(create_df(spark, links, "user_id BIGINT, friend_id BIGINT"))


def to_bidirectional_links(pairs):
    return [link for a, b in pairs for link in ((a, b), (b, a))]


def write_dataset(data_dir, **tables):
    """Write all stored tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return list(zip(*table.to_pydict().values()))


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(output_dir):
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir):
    """Return the lines of all part files in ``output_dir``, in file name order."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in list_part_files(output_dir)
    )
    return text.split("\n")[:-1]


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def rows_of(result):
    """Collect a DataFrame as sorted tuples, converting timestamps to timezone-aware UTC."""

    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted(
        (tuple(map(normalize, row)) for row in result.collect()), key=_sort_key
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over a dataset and return its column names and sorted rows."""

    def normalize(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        rows = [tuple(map(normalize, row)) for row in relation.fetchall()]
        return relation.columns, sorted(rows, key=_sort_key)


def assert_matches_sql(result, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert rows_of(result) == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in expected
    ]


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def on_every_write(inspect):
    """Call ``inspect`` on each DataFrame before it is written, including intermediate tables."""
    original_write = DataFrame.write.fget

    def inspect_and_write(df):
        inspect(df)
        return original_write(df)

    with mock.patch.object(DataFrame, "write", property(inspect_and_write)):
        yield


@contextmanager
def task_totals(spark):
    """Yield a dict populated on exit with the block's ``read`` and ``shuffled`` row counts."""
    sc, totals = spark.sparkContext, {}

    def get_executed_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # Once its history is full, Spark evicts skipped stages immediately. They ran no tasks.
        retained_stages = filter(None, map(tracker.getStageInfo, stage_ids))
        executed_ids = [
            stage.stageId for stage in retained_stages if stage.numCompletedTasks
        ]
        assert executed_ids, "the block ran no tasks"
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in executed_ids
        ]

    sc.setJobGroup(job_group := uuid.uuid4().hex, "measured")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = get_executed_stages()
    totals["read"] = sum(stage.inputRecords() for stage in stages)
    totals["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_finishing(*path_parts):
    """Raise ``Stopped`` after a matching folder is written but before it is marked finished.

    A folder matches if its path contains any of ``path_parts``.
    """
    original_mark_finished = Folder.mark_finished

    def mark_finished_or_raise(folder):
        if any(part in folder.path for part in path_parts):
            raise Stopped(folder.path)
        original_mark_finished(folder)

    with mock.patch.object(Folder, "mark_finished", mark_finished_or_raise):
        yield
