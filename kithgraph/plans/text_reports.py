"""Generate the five text reports from text exports, individually or as one resumable run.

Each single-report function fails if its output folder already exists, and otherwise returns the
report's rows.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.dates import today_utc
from kithgraph.operators import ages, mutual
from kithgraph.operators.graph import Graph
from kithgraph.operators.ordering import number_sorted
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.exports import LINE_SCHEMA, read_adjacency, read_profiles
from kithgraph.sources.files import Folder
from kithgraph.sources.reports import (
    PAIR_COUNT,
    PAIR_LIST,
    PAIR_PROFILES,
    USER_AGE,
    ReportLayout,
    write_report,
    write_sorted,
)
from kithgraph.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

FINAL = "final"
# Maps each report in a full run to the parsing stages it depends on.
REPORTS = {
    "mutual_friends_report": ("adjacency",),
    "top_mutual_pairs_report": ("adjacency",),
    "mutual_friend_profiles_report": ("adjacency", "profiles"),
    "friend_age_ranking_report": ("adjacency", "profiles"),
    "lowest_friend_age_report": ("adjacency", "profiles"),
}


@dataclass(frozen=True)
class TextExports:
    """Input paths and read options for the text exports."""

    adjacency_path: str
    profiles_path: str | None = None
    header: bool = False
    strict: bool = False

    def lists(self, spark: SparkSession) -> DataFrame:
        """Read the valid adjacency lines."""
        return read_adjacency(spark, self.adjacency_path, self.strict)

    def graph(self, spark: SparkSession) -> Graph:
        """Build the graph, materializing the adjacency lists so they are parsed only once."""
        return Graph.from_lists(materialize(self.lists(spark)))

    def profiles(self, spark: SparkSession) -> DataFrame:
        """Read the profiles, deduplicated to one row per user."""
        if self.profiles_path is None:
            raise ValueError("this report needs profiles_path")
        return read_profiles(spark, self.profiles_path, self.header, self.strict)


def _save(
    rows: DataFrame, folder: Folder, layout: ReportLayout, single_file: bool = False
) -> DataFrame:
    materialized_df = materialize(rows)
    write_report(materialized_df, folder.path, layout, single_file)
    return materialized_df


def write_mutual_friends(
    spark: SparkSession, exports: TextExports, output_dir: str
) -> DataFrame:
    """Write the mutual friends of every pair of friends to ``output_dir``."""
    output = Folder(spark, output_dir).require_absent()
    return _save(mutual.mutual_friends(exports.graph(spark)), output, PAIR_LIST)


def write_top_pairs(
    spark: SparkSession, exports: TextExports, output_dir: str, k: int = 10
) -> DataFrame:
    """Write the ``k`` pairs with the most mutual friends to one file in ``output_dir/final``."""
    output = Folder(spark, output_dir).require_absent()
    top_pairs_df = mutual.top_mutual_pairs(exports.graph(spark), k)
    return _save(top_pairs_df, output / FINAL, PAIR_COUNT, single_file=True)


def write_mutual_profiles(
    spark: SparkSession, exports: TextExports, output_dir: str, one: int, other: int
) -> DataFrame:
    """Write the names and cities of two users' mutual friends to ``output_dir/final``."""
    output = Folder(spark, output_dir).require_absent()
    graph = Graph.from_lists(exports.lists(spark))
    mutual_df = mutual.mutual_friend_profiles(
        graph, exports.profiles(spark), one, other
    )
    return _save(mutual_df, output / FINAL, PAIR_PROFILES, single_file=True)


def _build_age_table(
    spark: SparkSession, exports: TextExports, as_of: date | None
) -> DataFrame:
    return ages.friend_age_table(
        exports.graph(spark), materialize(exports.profiles(spark)), as_of
    )


def write_age_ranking(
    spark: SparkSession,
    exports: TextExports,
    output_dir: str,
    as_of: date | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write all users, sorted by average friend age descending, to ``output_dir/final``."""
    output = Folder(spark, output_dir).require_absent()
    # Persist so that the text output and the returned row positions come from the same sort.
    ranking_df = USER_AGE.sort(
        materialize(_build_age_table(spark, exports, as_of)), single_file
    ).persist()
    try:
        write_sorted(ranking_df, (output / FINAL).path, USER_AGE)
        return number_sorted(ranking_df)
    finally:
        ranking_df.unpersist()


def write_lowest_ages(
    spark: SparkSession,
    exports: TextExports,
    output_dir: str,
    as_of: date | None = None,
    k: int = 15,
) -> DataFrame:
    """Write the bottom ``k`` rows of the friend-age ranking to one file in ``output_dir``."""
    output = Folder(spark, output_dir).require_absent()
    bottom_df = ages.bottom_by_age(_build_age_table(spark, exports, as_of), k)
    return _save(bottom_df, output, USER_AGE, single_file=True)


class ReportRun:
    """A resumable pipeline that writes all five reports to one output folder.

    Both inputs are parsed once and saved. Each stage writes to its own subfolder, which gets a
    completion marker only on success. A restart skips completed stages and reruns the rest.

    The first run records its parameters. A restart reuses the recorded as-of date and rejects
    mismatched parameters, so a folder never mixes output from two different runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        exports: TextExports,
        output_dir: str,
        pair: tuple[int, int],
        as_of: date | None = None,
    ):
        self._spark = spark
        self._exports = exports
        self._pair = pair
        self._output = Folder(spark, output_dir)
        self._as_of = self._pin_parameters(as_of)

    def run(self, reports: Iterable[str] = tuple(REPORTS)) -> None:
        """Run the pending stages of the given reports, raising on the first failure."""
        for report in reports:
            for table in REPORTS[report]:
                self._finish(table, partial(self._parse, table))
            self._finish(report, partial(self._report, report))

    def summary(self) -> DataFrame:
        """Return ``line_count`` and ``byte_count`` per completed report, read from its files."""

        def compute_report_stats(report: str) -> DataFrame:
            lines_df = self._spark.read.schema(LINE_SCHEMA).text(
                (self._output / report).path
            )
            return lines_df.agg(
                F.lit(report).alias("report"),
                F.count("*").alias("line_count"),
                F.zeroifnull(F.sum(F.octet_length("line"))).alias("byte_count"),
            )

        completed_reports = [
            report for report in REPORTS if (self._output / report).is_finished()
        ]
        if not completed_reports:
            raise ValueError(f"no report is finished in {self._output.path}")
        return reduce(DataFrame.union, map(compute_report_stats, completed_reports))

    def _finish(self, stage: str, write_fn: Callable[[Folder], object]) -> None:
        folder = self._output / stage
        if folder.is_finished():
            return
        _LOG.info("running stage %s", stage)
        folder.set_aside(self._output)
        write_fn(folder)
        folder.mark_finished()

    def _pin_parameters(self, as_of: date | None) -> date:
        params = {
            "adjacency_path": self._exports.adjacency_path,
            "profiles_path": self._exports.profiles_path,
            "header": self._exports.header,
            "strict": self._exports.strict,
            "pair": sorted(self._pair),
            "as_of": (as_of or today_utc()).isoformat(),
        }
        self._finish(
            "parameters",
            lambda folder: folder.write_note("run.json", json.dumps(params)),
        )
        saved_params = json.loads((self._output / "parameters").read_note("run.json"))
        if as_of is None:
            params["as_of"] = saved_params["as_of"]
        if params != saved_params:
            raise ValueError(
                f"{self._output.path} belongs to a run with parameters {saved_params}"
            )
        return date.fromisoformat(saved_params["as_of"])

    def _parse(self, table: str, folder: Folder) -> None:
        read_fn = (
            self._exports.lists if table == "adjacency" else self._exports.profiles
        )
        read_fn(self._spark).write.parquet(folder.path)

    def _report(self, report: str, folder: Folder) -> None:
        match report:
            case "mutual_friends_report":
                _save(mutual.mutual_friends(self._graph), folder, PAIR_LIST)
            case "top_mutual_pairs_report":
                top_pairs_df = mutual.top_mutual_pairs(self._graph)
                write_report(top_pairs_df, folder.path, PAIR_COUNT, single_file=True)
            case "mutual_friend_profiles_report":
                mutual_df = mutual.mutual_friend_profiles(
                    self._graph, self._profiles, *self._pair
                )
                write_report(mutual_df, folder.path, PAIR_PROFILES, single_file=True)
            case "friend_age_ranking_report":
                write_report(self._ages, folder.path, USER_AGE)
            case "lowest_friend_age_report":
                bottom_df = ages.bottom_by_age(self._ages)
                write_report(bottom_df, folder.path, USER_AGE, single_file=True)

    def _saved(self, stage: str, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(
            (self._output / stage).path
        )

    @cached_property
    def _graph(self) -> Graph:
        return Graph.from_lists(self._saved("adjacency", "friend_lists"))

    @cached_property
    def _profiles(self) -> DataFrame:
        return self._saved("profiles", "profiles")

    @cached_property
    def _ages(self) -> DataFrame:
        return materialize(
            ages.friend_age_table(self._graph, self._profiles, self._as_of)
        )


def write_all_reports(
    spark: SparkSession,
    exports: TextExports,
    output_dir: str,
    one: int,
    other: int,
    as_of: date | None = None,
) -> DataFrame:
    """Write all five reports to subfolders of ``output_dir``, or resume an interrupted run."""
    run = ReportRun(spark, exports, output_dir, (one, other), as_of)
    run.run()
    return run.summary()
