"""End-to-end CLI tests covering exact report output, exit codes and restarts."""

import subprocess
import sys
from pathlib import Path

import pytest

import kithgraph
from kithgraph.cli import main
from kithgraph.plans import text_reports
from tests import seven_users
from tests.support import list_part_files, write_lines, read_output_lines

_AS_OF_ARGS = ["--as-of", "2020-01-01"]
_EXPECTED_REPORTS = {
    "mutual_friends_report": seven_users.MUTUAL_FRIENDS,
    "top_mutual_pairs_report": seven_users.TOP_PAIRS,
    "mutual_friend_profiles_report": seven_users.PROFILES_OF_1_AND_2,
    "friend_age_ranking_report": seven_users.AGE_RANKING,
    "lowest_friend_age_report": seven_users.AGE_RANKING,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that maps ADJACENCY, PROFILES and OUTPUT to paths under ``tmp_path``."""
    write_lines(tmp_path / "adjacency/a.txt", seven_users.ADJACENCY)
    write_lines(tmp_path / "profiles/a.txt", seven_users.PROFILES)

    def run_command(command, *options):
        args = command.split()
        args = [str(tmp_path / arg.lower()) if arg.isupper() else arg for arg in args]
        return main([*args, *options])

    return run_command


@pytest.mark.parametrize(
    ("command", "folder", "expected"),
    [
        ("mutual-friends ADJACENCY OUTPUT --strict", ".", seven_users.MUTUAL_FRIENDS),
        ("top-pairs ADJACENCY OUTPUT -k 3", "final", seven_users.TOP_PAIRS[:3]),
        (
            "pair-profiles 2 1 ADJACENCY PROFILES OUTPUT",
            "final",
            seven_users.PROFILES_OF_1_AND_2,
        ),
        ("pair-profiles 3 4 ADJACENCY PROFILES OUTPUT", "final", []),
        (
            "pair-profiles 1 2 ADJACENCY PROFILES OUTPUT --header",
            "final",
            ["1,2\t[Dee:Denver,Gil:Gary]"],
        ),
        (
            "age-ranking ADJACENCY PROFILES OUTPUT --as-of 2020-01-01 --single-file",
            "final",
            seven_users.AGE_RANKING,
        ),
        (
            "lowest-ages ADJACENCY PROFILES OUTPUT --as-of 2020-01-01 -k 2",
            ".",
            seven_users.AGE_RANKING[-2:],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_report_is_written_once_and_never_overwritten(
    run, tmp_path, command, folder, expected
):
    assert run(command) == 0
    part_files = list_part_files(tmp_path / "output" / folder)
    assert len(part_files) == 1
    assert run(command) == 1
    assert list_part_files(tmp_path / "output" / folder) == part_files
    assert read_output_lines(tmp_path / "output" / folder) == expected


@pytest.mark.parametrize(
    "command",
    [
        "",
        "mutual-friends only-one-path",
        "top-pairs in out -k 0",
        "pair-profiles 1 two in people out",
        f"pair-profiles 1 {2**63} in people out",
        "age-ranking in people out --as-of yesterday",
        "run no_such_job tables result",
    ],
)
def test_invalid_arguments_exit_with_code_2(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_package_runs_as_main_module():
    project_root = Path(kithgraph.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "kithgraph"], cwd=project_root, capture_output=True
    )
    assert result.returncode == 2
    assert b"usage: kithgraph" in result.stderr


def test_failures_exit_with_code_1_and_write_no_output(run, tmp_path):
    assert run("mutual-friends MISSING OUTPUT") == 1
    write_lines(tmp_path / "adjacency/b.txt", ["# a line made up to be invalid"])
    assert run("mutual-friends ADJACENCY OUTPUT --strict") == 1
    assert not (tmp_path / "output").exists()


def test_table_job_accepts_parameters_as_cli_options(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "lowest_friend_age",
                small_dir,
                output_path,
                "--k",
                "4",
                *_AS_OF_ARGS,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 4


def test_restart_skips_completed_stages_and_reruns_partial_stage(
    run, tmp_path, monkeypatch
):
    command = "all-reports 1 2 ADJACENCY PROFILES OUTPUT"
    output = tmp_path / "output"
    write_report = text_reports.write_report

    def fail_on_ranking_report(df, path, *args, **kwargs):
        if path.endswith("friend_age_ranking_report"):
            write_report(df.limit(1), path, *args, **kwargs)
            raise OSError("the disk is full")
        write_report(df, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(text_reports, "write_report", fail_on_ranking_report)
        assert run(command, *_AS_OF_ARGS) == 1
    completed_stages = ["adjacency", "profiles", *list(_EXPECTED_REPORTS)[:3]]
    part_files = [list_part_files(output / stage) for stage in completed_stages]
    assert all(part_files)
    assert not (output / "lowest_friend_age_report").exists()

    assert run(command) == 0
    assert [list_part_files(output / stage) for stage in completed_stages] == part_files
    assert {
        report: read_output_lines(output / report) for report in _EXPECTED_REPORTS
    } == _EXPECTED_REPORTS
    assert run(command, "--as-of", "2021-01-01") == 1
    assert run(command.replace("1 2", "1 3")) == 1
    assert run(command, "--strict") == 1


def test_reports_do_not_run_after_upstream_stage_fails(run, tmp_path):
    write_lines(tmp_path / "adjacency/b.txt", ["# a line made up to be invalid"])
    assert run("all-reports 1 2 ADJACENCY PROFILES OUTPUT --strict") == 1
    assert not [
        report
        for report in _EXPECTED_REPORTS
        if (tmp_path / "output" / report).exists()
    ]
