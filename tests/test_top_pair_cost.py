"""Incremental top-pair maintenance avoids storing or shuffling data that cannot affect the result."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from kithgraph.maintenance.top_pairs import TopPairs
from kithgraph.session import session_settings
from kithgraph.sources.files import Folder
from kithgraph.sources.versioned import KeyedTable
from tests.support import at, to_bidirectional_links, create_df, rows_of, task_totals


def test_link_timestamps_do_not_increase_storage_size(spark, tmp_path):
    rng = random.Random(0)
    links = to_bidirectional_links(combinations(range(60), 2))

    def measure_stored_bytes(name, make_timestamp):
        view = TopPairs(Folder(spark, tmp_path / name), k=1)
        view.start(
            create_df(
                spark, [(*link, make_timestamp()) for link in links], "friend_edges"
            )
        )
        assert rows_of(view.best()) == [(1, 0, 1, 58)]
        return sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))

    bytes_with_timestamps = measure_stored_bytes(
        "dated", lambda: at(seconds=-rng.randrange(10**8))
    )
    assert bytes_with_timestamps < 1.1 * measure_stored_bytes("undated", lambda: None)


def test_lookup_where_skips_keys_that_never_matched_predicate(spark, tmp_path):
    schema = "user_id BIGINT, size BIGINT"
    users = range(2000)
    table = KeyedTable(Folder(spark, tmp_path), schema, ["user_id"])
    table.commit(
        0, create_df(spark, [(user, 9 if user < 3 else 1) for user in users], schema)
    )
    table.commit(1, create_df(spark, [(1, 2), (5, 7)], schema))
    keys_df = create_df(spark, [(user,) for user in users[1:]], "user_id BIGINT")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), task_totals(spark) as metrics:
        assert rows_of(table.lookup_where(keys_df, F.col("size") > 5, 1)) == [
            (2, 9),
            (5, 7),
        ]
    assert metrics["shuffled"] < len(users) / 10
