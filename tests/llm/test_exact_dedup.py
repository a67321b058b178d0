"""Tests for exact deduplication: per-row results, the persistent index and the query plan."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from kithgraph.llm import jobs, jobs_sql, joins
from kithgraph.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from kithgraph.sources.files import Folder
from tests.llm.support import documents, prose, run_sql
from tests.support import physical_plan, rows_of, task_totals

LONG_TEXT = prose(0, 300_000)
EDGE_CASE_ROWS = [
    (None, "nameless"),
    (None, "a"),
    (1, "a"),
    (2, "A"),
    (3, None),
    (4, ""),
    (5, "twice"),
    (5, "twice"),
    (6, "a"),
    (6, "shared id"),
    (7, "a"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + " "),
]


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(Folder(spark, tmp_path / "an index's folder"), buckets=4)


def _verdicts(docs, index, **options):
    return rows_of(find_exact_duplicates(docs, index, **options).drop("digest"))


@pytest.mark.parametrize("steps", [1, 3])
def test_returns_one_result_per_edge_case_row(spark, index, at_scale, steps):
    assert _verdicts(documents(spark, EDGE_CASE_ROWS), index, steps=steps) == [
        (None, None, 1, True),
        (None, 7, 4, False),
        (1, 7, 4, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (6, 7, 4, False),
        (7, 7, 4, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]


def test_keeps_one_full_row_per_distinct_text(spark, index, at_scale):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(n, "a third of all rows") for n in range(10, 40)]
    )
    deduped_df = drop_exact_duplicates(docs, index)
    assert deduped_df.dtypes == docs.dtypes
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 9, 10, 11, 12)]
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        *expected,
        (39, "a third of all rows"),
    ]


def test_reopened_index_detects_duplicates_from_earlier_batches(spark, index, tmp_path):
    find_exact_duplicates(documents(spark, [(1, "old"), (2, "older")]), index, steps=1)
    reopened = DigestIndex(
        Folder(spark.newSession(), tmp_path / "an index's folder"), buckets=9
    )
    new_batch = documents(
        reopened.entries().sparkSession, [(3, "old"), (4, "new"), (5, "new")]
    )
    expected = [(3, 1, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
    assert _verdicts(new_batch, reopened) == _verdicts(new_batch, reopened) == expected
    expected_entries = {
        sha256(text).digest(): i
        for i, text in [(1, b"old"), (2, b"older"), (5, b"new")]
    }
    assert (reopened.buckets, rows_of(reopened.entries())) == (
        4,
        sorted(expected_entries.items()),
    )


def test_index_is_bucketed_sorted_and_not_shuffled(spark, index, tmp_path):
    digests = spark.range(200).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
    )
    index.add(digests)
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert [bucket == sorted(bucket) for bucket in buckets] == [True] * 4
    plan = physical_plan(index.match(digests, "left_anti"))
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "SelectedBucketsCount" in plan
    )
    assert (plan.count("Exchange"), plan.count("Python")) == (1, 0)


def test_empty_input_returns_empty_result(spark, index):
    assert drop_exact_duplicates(documents(spark, []), index).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.exact_copies(spark, medium_dir)
    assert (result_df.columns, rows_of(result_df)) == run_sql(
        jobs_sql.EXACT_DUPLICATES_SQL, medium_dir
    )


def test_shuffles_few_rows_when_duplicates_are_rare(spark, index, at_scale):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(greatest(id, 50)) AS text"
    )
    deduped_df = drop_exact_duplicates(docs, index)
    with task_totals(spark) as metrics:
        assert deduped_df.count() == 4950
    assert metrics["shuffled"] < 500


def test_removes_duplicates_when_filter_key_limit_is_exceeded(
    spark, index, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_KEYS", 10)
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 2) AS text")
    assert rows_of(drop_exact_duplicates(docs, index)) == [(98, "0"), (99, "1")]
