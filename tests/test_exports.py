"""Tests for reading and writing text exports. All lines, including corrupt ones, are synthetic."""

import gzip
from datetime import date

import pytest

from kithgraph import Graph, read_adjacency, read_profiles
from kithgraph.plans import ingest
from kithgraph.session import session_settings
from kithgraph.sources.exports import (
    InvalidLineError,
    parse_adjacency_lines,
    parse_profile_lines,
)
from tests.brute_force import lists_of
from tests.odd_network import make_edge_case_links
from tests.support import (
    create_df,
    read_rows,
    rows_of,
    write_dataset,
    write_lines,
    read_output_lines,
)


def _make_profile_line(user, name):
    return f"{user},{name},x,street,city,state,x,x,x,1/2/1990"


def _get_rejection_reasons(spark, parse, lines):
    parsed_df = parse(create_df(spark, [(line,) for line in lines], "line STRING"))
    return dict(parsed_df.select("line", "reason").collect())


def test_adjacency_parser_reports_first_matching_rejection_reason(spark):
    expected = {
        "1": None,
        "1\t": None,
        "+1\t-2,007,\t,": None,
        "": "blank",
        "\t,": "blank",
        "x\ty\tz": "field_count",
        "1\t\t2": "field_count",
        " ": "bad_user_id",
        "\t1": "bad_user_id",
        "x\ty": "bad_user_id",
        "1\t2,,3": "bad_friend_id",
        "1\t2, 3": "bad_friend_id",
        f"1\t{2**63}": "bad_friend_id",
    }
    assert _get_rejection_reasons(spark, parse_adjacency_lines, expected) == expected


def test_profile_parser_reports_first_matching_rejection_reason(spark):
    expected = {
        " 1 ,,,,,,,,,n/a,,": None,
        ",,": "blank",
        "1,a,b,c,d,e,f,g,h,": "field_count",
        '1,a,b,"c, d",e,f,g,h,i,1/1/1990': "field_count",
        "\t1,a,b,c,d,e,f,g,h,i": "bad_user_id",
        ",a,b,c,d,e,f,g,h,i": "bad_user_id",
    }
    assert _get_rejection_reasons(spark, parse_profile_lines, expected) == expected


def test_long_line_is_read_without_truncation(spark, tmp_path):
    friends = list(range(200_000))
    line = "1\t" + ",".join(map(str, friends))
    path = write_lines(tmp_path / "long.txt", [line, f"2{line},x"])
    assert rows_of(read_adjacency(spark, path)) == [(1, friends)]


@pytest.mark.parametrize(
    ("read", "valid"),
    [(read_adjacency, "1\t2"), (read_profiles, _make_profile_line(1, "Ada"))],
)
def test_invalid_lines_are_dropped_by_default_and_raise_in_strict_mode(
    spark, tmp_path, read, valid
):
    clean_path = write_lines(tmp_path / "clean.txt", [valid])
    write_lines(tmp_path / "dirty.txt", [""])
    assert read(spark, clean_path, strict=True).count() == 1
    assert read(spark, str(tmp_path)).count() == 1
    with pytest.raises(InvalidLineError, match="blank in .*dirty.txt"):
        read(spark, str(tmp_path), strict=True)


def test_profile_deduplication_keeps_last_line_across_files_and_splits(spark, tmp_path):
    write_lines(
        tmp_path / "b.txt",
        [_make_profile_line(n % 2, f"b{999 - n}") for n in range(100)],
    )
    write_lines(
        tmp_path / "a.txt",
        [_make_profile_line(n % 3, f"z{999 - n}") for n in range(300)],
    )
    write_lines(tmp_path / "c.txt", [_make_profile_line(0, "c"), "1,too,short"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        names = rows_of(read_profiles(spark, str(tmp_path)).select("user_id", "name"))
    assert names == [(0, "c"), (1, "b900"), (2, "z700")]


def test_header_option_skips_only_first_line_of_each_file(spark, tmp_path):
    write_lines(
        tmp_path / "a.txt", [_make_profile_line(user, "a") for user in range(100)]
    )
    write_lines(tmp_path / "b.txt", ["", _make_profile_line(100, "b")])
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress(f"id,name\n{_make_profile_line(101, 'c')}".encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        profiles = rows_of(
            read_profiles(spark, str(tmp_path), header=True, strict=True)
        )
    assert [row[0] for row in profiles] == list(range(1, 102))
    assert profiles[-1] == (101, "c", "street", "city", "state", date(1990, 1, 2))


def test_load_profiles_skips_headers_in_archived_lines(spark, tmp_path):
    lines = [
        (1, "a", "id,name"),
        (2, "a", _make_profile_line(1, "x")),
        (3, "b", _make_profile_line(2, "y")),
    ]
    data_dir = write_dataset(
        tmp_path, profile_lines=[*lines, (4, "b", _make_profile_line(3, "z"))]
    )
    loaded_df = ingest.load_profiles(spark, data_dir, header=True, strict=True)
    assert rows_of(loaded_df.select("user_id")) == [(1,), (3,)]


@pytest.mark.parametrize("split_long", [False, True])
def test_adjacency_export_round_trips(spark, odd_dir, at_scale, tmp_path, split_long):
    output = str(tmp_path / "export")
    ingest.export_adjacency_text(spark, odd_dir, output, split_long)
    reloaded_graph = Graph.from_lists(read_adjacency(spark, output, strict=True))
    assert lists_of(reloaded_graph.edges.collect()) == lists_of(make_edge_case_links())
    hub_lines = [line for line in read_output_lines(output) if line.startswith("17\t")]
    assert (len(hub_lines) > 1) == split_long
    assert "501\t" in read_output_lines(output)
    with pytest.raises(FileExistsError):
        ingest.export_adjacency_text(spark, odd_dir, output)


def test_union_of_valid_and_quarantined_lines_equals_input(spark, odd_dir, tmp_path):
    ingest.quarantine_bad_lines(spark, odd_dir, str(tmp_path / "out"))
    output_df = spark.read.parquet(
        str(tmp_path / "out/valid"), str(tmp_path / "out/quarantine")
    )
    expected = [
        (source, *row)
        for source in ("adjacency_lines", "profile_lines")
        for row in read_rows(odd_dir, source)
    ]
    assert rows_of(
        output_df.select("source", "line_id", "file_name", "line")
    ) == sorted(expected)


def test_symmetrized_graph_has_both_directions_without_duplicates(spark, tmp_path):
    links = [(1, 2), (2, 1), (3, 1), (3, 1), (4, 4), (5, None)]
    data_dir = write_dataset(tmp_path, friend_edges=[(*link, None) for link in links])
    ingest.symmetrize_friend_pairs(spark, data_dir, str(tmp_path / "out"))
    repaired_df = spark.read.parquet(str(tmp_path / "out/repaired")).drop("listed_at")
    assert rows_of(repaired_df) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    assert rows_of(spark.read.parquet(str(tmp_path / "out/one_way"))) == [
        (1, 3, "b_to_a", None)
    ]
