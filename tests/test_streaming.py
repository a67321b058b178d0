"""Tests for streaming jobs: mid-batch crash recovery, exact time boundaries and side outputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from kithgraph.plans import streams, streams_sql
from kithgraph.session import session_settings
from kithgraph.sources.files import Folder
from kithgraph.streaming.views import MutualFriendStream
from tests.support import (
    assert_matches_sql,
    at,
    rows_of,
    stop_before_finishing,
    write_dataset,
    write_lines,
)

_SECOND_BATCH = "changes-0000000001"
# The last table committed in a batch, for each stream that writes tables.
_LAST_WRITES = {
    "stream_mutual_friends": f"pairs/{_SECOND_BATCH}",
    "stream_top_mutual_pairs": f"top_pairs/{_SECOND_BATCH}",
    "stream_pair_requests": f"answers/{_SECOND_BATCH}",
    "stream_friend_ages": f"friend_ages/{_SECOND_BATCH}",
    "stream_friend_counts": f"friend_counts/{_SECOND_BATCH}",
    "stream_friend_activity": "hours/changes",
    "stream_add_bursts": "bursts/changes",
}


@pytest.fixture(scope="module")
def killed_and_resumed(spark, odd_dir, tmp_path_factory):
    """Run all streams concurrently, kill them mid-batch and resume; return both runs' futures."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_all_streams():
        with ThreadPoolExecutor(len(_LAST_WRITES)) as pool:
            return {
                name: pool.submit(
                    getattr(streams, name), spark, odd_dir, str(base_dir / name), 2
                )
                for name in _LAST_WRITES
            }

    with stop_before_finishing(
        *(f"{name}/{table}" for name, table in _LAST_WRITES.items())
    ):
        killed_runs = run_all_streams()
    return killed_runs, run_all_streams()


@pytest.mark.parametrize("name", _LAST_WRITES)
def test_stream_recovers_from_mid_batch_crash(killed_and_resumed, odd_dir, name):
    killed_runs, resumed_runs = killed_and_resumed
    with pytest.raises(StreamingQueryException, match="Stopped"):
        killed_runs[name].result()
    assert_matches_sql(
        resumed_runs[name].result(), getattr(streams_sql, name.upper()), odd_dir
    )


def test_confirmed_friendships_recover_from_crash_before_checkpoint_commit(
    spark, odd_dir, tmp_path
):
    """Without its commit log entry, Spark treats the last batch as interrupted and replays it."""
    streams.stream_confirmed_friendships(spark, odd_dir, str(tmp_path), batch_count=2)
    commits_dir = tmp_path / "checkpoints/monitor/commits"
    for filename in ("1", ".1.crc"):
        (commits_dir / filename).unlink()
    actual_df = streams.stream_confirmed_friendships(
        spark, odd_dir, str(tmp_path), batch_count=2
    )
    assert (commits_dir / "1").exists()
    assert_matches_sql(actual_df, streams_sql.STREAM_CONFIRMED_FRIENDSHIPS, odd_dir)


def _adds(rows):
    """Build add events from (user, friend, event time, arrival time) tuples."""
    return [(event_id, *row[:2], "add", *row[2:]) for event_id, row in enumerate(rows)]


def test_late_add_event_merges_two_bursts(spark, tmp_path):
    minutes = [*range(0, 50, 5), *range(55, 105, 5)]
    rows = [
        (1, minute % 15, at(minutes=minute), at(minutes=minute)) for minute in minutes
    ]
    rows += [
        (1, 7, at(minutes=50), at(minutes=50, hours=48)),
        (1, 8, at(minutes=105, microseconds=1), at(hours=30)),
        (1, 9, at(minutes=1), at(minutes=1, hours=48, microseconds=1)),
        (2, 1, at(hours=24), at(hours=24)),
    ]
    data_dir = write_dataset(tmp_path / "tables", friend_events=_adds(rows))
    alerts_df = streams.stream_add_bursts(spark, data_dir, str(tmp_path / "job"))
    assert rows_of(alerts_df) == [(1, at(), at(minutes=100), 21, 4)]
    assert rows_of(spark.read.parquet(str(tmp_path / "job/untimely"))) == [
        _adds(rows)[-2]
    ]


def test_all_monitors_count_events_before_unix_epoch(spark, tmp_path):
    timestamps = [at(days=-18_400, minutes=minute) for minute in range(13)]
    links = [*((1, friend) for friend in range(2, 14)), (2, 1)]
    rows = [(*link, timestamp, timestamp) for link, timestamp in zip(links, timestamps)]
    data_dir = write_dataset(tmp_path, friend_events=_adds(rows))
    expected = {
        streams.stream_add_bursts: [(1, timestamps[0], timestamps[11], 12, 12)],
        streams.stream_friend_activity: [(timestamps[0], "", 13, 0, 2)],
        streams.stream_confirmed_friendships: [(0, 12, 1, 2, timestamps[12])],
    }
    assert timestamps[0].year == 1969
    assert {
        job: rows_of(job(spark, data_dir, batch_count=2)) for job in expected
    } == expected


@pytest.mark.parametrize("day", [67, 305], ids=["clocks_forward", "clocks_back"])
def test_confirmation_window_is_exactly_24_hours_with_out_of_order_events(
    spark, tmp_path, day
):
    deadline = at(days=day + 1)
    after_deadline = at(days=day + 1, microseconds=1)
    rows = [
        (1, 2, at(days=day), at(days=day + 2)),
        (2, 1, deadline, deadline),
        (2, 1, after_deadline, after_deadline),
    ]
    data_dir = write_dataset(tmp_path, friend_events=_adds(rows) * 2)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = rows_of(
            streams.stream_confirmed_friendships(spark, data_dir, batch_count=2)
        )
    assert actual == [(0, 1, 1, 2, deadline)]


def test_running_stream_ingests_new_text_files(spark, tmp_path):
    job = MutualFriendStream(Folder(spark, tmp_path / "job"))
    write_lines(
        tmp_path / "inbox/first.txt", ["1\t2,3", "2\t1", "a line made up to be invalid"]
    )
    lines_df = spark.readStream.schema("line STRING").text(str(tmp_path / "inbox"))
    [query] = job.start(lines_df)
    try:
        query.processAllAvailable()
        assert rows_of(job.result()) == [(1, 2, [])]
        write_lines(tmp_path / "second.txt", ["2\t3", "1\t2,3"])
        (tmp_path / "second.txt").rename(tmp_path / "inbox/second.txt")
        query.processAllAvailable()
        assert rows_of(job.result()) == [(1, 2, [3])]
    finally:
        query.stop()
    [(source_file, reason, _)] = job.quarantine.read().collect()
    assert (source_file.rpartition("/")[2], reason) == ("first.txt", "bad_user_id")
