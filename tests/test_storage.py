"""Tests for scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kithgraph.plans.mutual import top_mutual_pairs
from kithgraph.session import JOB_DEFAULTS, apply_job_defaults, session_settings
from kithgraph.sources import scratch
from kithgraph.sources.files import Folder, OwnedFolder
from kithgraph.sources.versioned import KeyedTable
from tests.support import create_df, rows_of


def _check_folders_exist(spark, paths):
    return [Folder(spark, path).exists() for path in paths]


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    paths = [scratch.materialize(spark.range(3)).inputFiles()[0]]
    with scratch.scratch_scope(spark):
        scoped_df, count = scratch.materialize_with_count(spark.range(5))
        paths.append(scoped_df.inputFiles()[0])
        assert (count, _check_folders_exist(spark, paths)) == (5, [True, True])
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in paths
    )
    assert _check_folders_exist(spark, paths) == [True, False]


def test_iteration_retains_only_latest_state(spark):
    iteration = scratch.IterationState()
    state_df = spark.range(4)
    paths = []
    for _ in range(3):
        state_df, metrics = iteration.advance(
            state_df.withColumn("id", F.col("id") + 1), top=F.max("id")
        )
        paths.append(state_df.inputFiles()[0])
    assert metrics == {"rows": 4, "top": 6}
    assert _check_folders_exist(spark, paths) == [False, False, True]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, tmp_path)


def test_job_defaults_do_not_override_session_config(spark):
    key = next(iter(JOB_DEFAULTS))
    with session_settings(spark, {key: "false"}):
        apply_job_defaults(spark)
        assert spark.conf.get(key) == "false"


def _table(spark, path):
    return KeyedTable(
        Folder(spark, path), "key BIGINT, value STRING", ["key"], compact_after=3
    )


def _create_batch_df(spark, *rows):
    return create_df(spark, rows, "key BIGINT, value STRING, is_removed BOOLEAN")


def test_every_version_stays_readable_across_compactions(spark, tmp_path):
    table, expected, history = _table(spark, tmp_path), {}, []
    assert (table.version, rows_of(table.read())) == (-1, [])
    for version in range(6):
        upserts, deleted_key = {version % 3: str(version), 10 + version: None}, (
            version + 1
        ) % 3
        rows = [(key, value, None) for key, value in upserts.items()]
        table.commit(
            version, _create_batch_df(spark, *rows, (deleted_key, "gone", True))
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        history.append(sorted(expected.items()))

    reopened_table = _table(spark, tmp_path)
    assert [rows_of(reopened_table.read(version)) for version in range(6)] == history
    assert len({Path(path).parent for path in reopened_table.read().inputFiles()}) <= 3
    keys_df = create_df(spark, [(0,), (2,), (2,), (12,)], "key BIGINT")
    assert rows_of(reopened_table.lookup(keys_df)) == [(2, "5"), (12, None)]


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.commit(0, _create_batch_df(spark, (1, "first", False)))
    table.commit(0, _create_batch_df(spark, (1, "again", False)))
    failing_df = _create_batch_df(spark, (1, "lost", False)).withColumn(
        "value", F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(1, failing_df)
    assert (table.version, rows_of(table.read())) == (0, [(1, "first")])
    table.commit(1, _create_batch_df(spark, (1, None, False)))
    assert rows_of(table.read()) == [(1, None)]


def test_counters_increment_stored_values_and_reset_after_delete(spark, tmp_path):
    schema = "key BIGINT, total BIGINT"
    table = KeyedTable(Folder(spark, tmp_path), schema, ["key"])
    table.commit(0, create_df(spark, [(1, 10), (2, 20), (3, 30)], schema))
    table.commit(
        1,
        create_df(
            spark, [(1, 11, False), (2, 20, True)], f"{schema}, is_removed BOOLEAN"
        ),
    )
    increments_df = create_df(spark, [(1, 1), (1, 2), (2, 5), (4, None)], schema)
    table.commit(2, table.plus(increments_df, ["total"]))
    assert rows_of(table.read()) == [(1, 14), (2, 5), (3, 30), (4, 0)]


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, at_scale
):
    table = _table(spark, tmp_path)
    table.commit(0, spark.range(1000).selectExpr("id AS key", "'first' AS value"))
    for version in range(1, 7):
        upsert = (version % 2, str(version), False)
        tombstone = (version + 1, "", True)
        table.commit(version, _create_batch_df(spark, upsert, tombstone))
    dir_prefixes = {path.name.split("-")[0] for path in tmp_path.iterdir()}
    assert dir_prefixes == {"changes", "bundle"}
    for reader in (table, _table(spark, tmp_path)):
        assert rows_of(reader.read())[:3] == [(0, "6"), (1, "5"), (8, "first")]
        assert rows_of(reader.read(3))[:3] == [(0, "2"), (1, "3"), (5, "first")]
        actual_df = reader.lookup(
            create_df(spark, [(1,), (2,), (999,)], "key BIGINT"), 5
        )
        assert rows_of(actual_df) == [(1, "5"), (999, "first")]


def test_job_leaves_caller_session_unchanged(spark, small_dir):
    session = spark.newSession()
    initial_state = session.conf.getAll, session.sparkContext.getCheckpointDir()
    top_mutual_pairs(session, small_dir)
    assert (
        session.conf.getAll,
        session.sparkContext.getCheckpointDir(),
    ) == initial_state
