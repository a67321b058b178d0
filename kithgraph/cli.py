"""Command-line interface. Exits with 0 on success, 2 on invalid arguments and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans import text_reports
from kithgraph.plans.catalog import JOBS
from kithgraph.plans.text_reports import TextExports
from kithgraph.session import build_session
from kithgraph.sources.exports import InvalidLineError
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import save_table, scratch_scope

_LOG = logging.getLogger("kithgraph")


def user_id(text: str) -> int:
    """Parse a user id, which must be an integer in the bigint range."""
    if not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def positive_number(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "one": {"type": user_id, "metavar": "USER_A", "help": "id of one user"},
    "other": {"type": user_id, "metavar": "USER_B", "help": "id of the other user"},
    "adjacency_path": {
        "metavar": "ADJACENCY",
        "help": "file or folder of adjacency lines",
    },
    "profiles_path": {"metavar": "PROFILES", "help": "file or folder of profile lines"},
    "output_dir": {"metavar": "OUTPUT", "help": "folder to write"},
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid line instead of dropping it",
    },
    "--header": {
        "action": "store_true",
        "help": "skip the first line of each profile file",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "day on which ages are measured (default: today in UTC)",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file instead of ordered parts",
    },
    "-k": {
        "type": positive_number,
        "default": argparse.SUPPRESS,
        "help": "number of lines",
    },
}

_GRAPH_ARGS = ("adjacency_path", "output_dir", "--strict")
_GRAPH_AND_PROFILE_ARGS = (
    "adjacency_path",
    "profiles_path",
    "output_dir",
    "--strict",
    "--header",
)
_REPORT_COMMANDS = {
    "mutual-friends": (text_reports.write_mutual_friends, _GRAPH_ARGS),
    "top-pairs": (text_reports.write_top_pairs, (*_GRAPH_ARGS, "-k")),
    "pair-profiles": (
        text_reports.write_mutual_profiles,
        ("one", "other", *_GRAPH_AND_PROFILE_ARGS),
    ),
    "age-ranking": (
        text_reports.write_age_ranking,
        (*_GRAPH_AND_PROFILE_ARGS, "--as-of", "--single-file"),
    ),
    "lowest-ages": (
        text_reports.write_lowest_ages,
        (*_GRAPH_AND_PROFILE_ARGS, "--as-of", "-k"),
    ),
    "all-reports": (
        text_reports.write_all_reports,
        ("one", "other", *_GRAPH_AND_PROFILE_ARGS, "--as-of"),
    ),
}


def _summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _run_report(
    spark: SparkSession, report: Callable[..., object], **options: Any
) -> None:
    field_names = [field.name for field in fields(TextExports) if field.name in options]
    report(
        spark,
        TextExports(**{name: options.pop(name) for name in field_names}),
        **options,
    )


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], result_dir: str, **options: Any
) -> None:
    result_folder = Folder(spark, result_dir).require_absent()
    save_table(job(spark, **options), result_folder)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose each optional parameter of ``job`` as a command-line option of the same name."""
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the report commands and for ``run``, which exposes every table job."""
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Friendship network analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (report, arguments) in _REPORT_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(report), description=_summary(report)
        )
        subparser.set_defaults(action=_run_report, report=report)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    run_parser = subparsers.add_parser(
        "run", help="Run a job over a folder of stored tables."
    )
    add_job_commands(run_parser, JOBS)
    return parser


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    """Add a subcommand to ``parser`` for each job. Jobs must accept ``(spark, data_dir)``."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(action=_run_job, job=job)
        subparser.add_argument(
            "data_dir", metavar="TABLES", help="folder of the stored tables"
        )
        subparser.add_argument(
            "result_dir", metavar="RESULT", help="folder for the Parquet result"
        )
        _add_job_options(subparser, job)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return its exit status."""
    options = vars((parser or build_parser()).parse_args(argv))
    action = options.pop("action")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            action(spark, **options)
    except (FileExistsError, InvalidLineError) as error:
        _LOG.error("%s", error)
        return 1
    except Exception:
        _LOG.exception("the job failed")
        return 1
    return 0
