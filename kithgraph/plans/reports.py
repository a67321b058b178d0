"""Jobs that write the five reports from archived text exports, and report round-trip jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.text import format_ids, format_profiles
from kithgraph.operators import ages, mutual
from kithgraph.operators.edges import PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.plans import text_reports
from kithgraph.plans.text_reports import REPORTS, TextExports, ReportRun
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset
from kithgraph.sources.reports import (
    PAIR_COUNT,
    PAIR_LIST,
    PAIR_PROFILES,
    USER_AGE,
    ReportLayout,
    read_report,
    sanitize_field,
    write_report,
)
from kithgraph.sources.scratch import materialize, resolve_output_folder


def _unpack_exports(
    spark: SparkSession, data_dir: str, with_profiles: bool
) -> TextExports:
    tables = Dataset(spark, data_dir)
    profiles_path = tables.unpack_lines("profile_lines") if with_profiles else None
    return TextExports(tables.unpack_lines("adjacency_lines"), profiles_path)


def mutual_friends_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mutual friends of each friend pair in the adjacency export."""
    output = resolve_output_folder(spark, output_dir, "mutual_friends_report")
    exports = _unpack_exports(spark, data_dir, with_profiles=False)
    rows = text_reports.write_mutual_friends(spark, exports, output.path)
    return rows.select(
        *PAIR_COLUMNS, format_ids("mutual_friends", ", "), PAIR_LIST.line()
    )


def top_mutual_pairs_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Report the top ``k`` friend pairs in the adjacency export by mutual friend count."""
    output = resolve_output_folder(spark, output_dir, "top_mutual_pairs_report")
    exports = _unpack_exports(spark, data_dir, with_profiles=False)
    rows = text_reports.write_top_pairs(spark, exports, output.path, k)
    return rows.select("*", PAIR_COUNT.line())


def mutual_friend_profiles_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one: int = 1,
    other: int = 2,
) -> DataFrame:
    """Report the names and cities of a given friend pair's mutual friends, from the exports."""
    output = resolve_output_folder(spark, output_dir, "mutual_friend_profiles_report")
    exports = _unpack_exports(spark, data_dir, with_profiles=True)
    rows = text_reports.write_mutual_profiles(spark, exports, output.path, one, other)
    return rows.select(*PAIR_COLUMNS, format_profiles(), PAIR_PROFILES.line())


def friend_age_ranking_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report all users in the exports, with their addresses, ranked by average friend age."""
    output = resolve_output_folder(spark, output_dir, "friend_age_ranking_report")
    exports = _unpack_exports(spark, data_dir, with_profiles=True)
    rows = text_reports.write_age_ranking(spark, exports, output.path, as_of)
    return rows.select("*", USER_AGE.line())


def lowest_friend_age_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    k: int = 15,
) -> DataFrame:
    """Report the ``k`` users in the exports with the lowest average friend age."""
    output = resolve_output_folder(spark, output_dir, "lowest_friend_age_report")
    exports = _unpack_exports(spark, data_dir, with_profiles=True)
    rows = text_reports.write_lowest_ages(spark, exports, output.path, as_of, k)
    return rows.select("*", USER_AGE.line())


def all_reports_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one: int = 1,
    other: int = 2,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write all five reports to one folder in two runs and return their line and byte counts.

    The first run writes only the reports that do not depend on profiles. The second resumes from
    the output folder alone, skipping completed reports and writing the rest.
    """
    output = resolve_output_folder(spark, output_dir, "all_reports").require_absent()
    exports = _unpack_exports(spark, data_dir, with_profiles=True)
    graph_only_reports = [
        report for report, deps in REPORTS.items() if "profiles" not in deps
    ]
    ReportRun(spark, exports, output.path, (one, other), as_of).run(graph_only_reports)
    return text_reports.write_all_reports(
        spark, exports, output.path, one, other, as_of
    )


def _save_and_reload(rows: DataFrame, path: str, layout: ReportLayout) -> DataFrame:
    write_report(materialize(rows), path, layout)
    return read_report(rows.sparkSession, path, layout)


def reload_pair_list_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mutual friends report from ``friend_lists`` and read it back, one row per ID.

    ``position`` is the ID's 1-based index within its line. A pair with no mutual friends gets a
    null ID at position 0.
    """
    output = resolve_output_folder(
        spark, output_dir, "pair_list_report"
    ).require_absent()
    graph = Graph.from_lists(Dataset(spark, data_dir)["friend_lists"])
    loaded = _save_and_reload(mutual.mutual_friends(graph), output.path, PAIR_LIST)
    indexed_ids = F.posexplode_outer("mutual_friends").alias("at", "mutual_friend_id")
    exploded = loaded.select(*PAIR_COLUMNS, indexed_ids)
    position = F.zeroifnull(F.col("at") + 1).cast("bigint")
    return exploded.select(
        *PAIR_COLUMNS, position.alias("position"), "mutual_friend_id"
    )


def reload_pair_count_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mutual friend count report from ``friend_lists`` and read it back as typed rows."""
    output = resolve_output_folder(
        spark, output_dir, "pair_count_report"
    ).require_absent()
    graph = Graph.from_lists(Dataset(spark, data_dir)["friend_lists"])
    return _save_and_reload(mutual.mutual_counts(graph), output.path, PAIR_COUNT)


def reload_user_age_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write a friend-age ranking report from ``friend_lists`` and read it back as typed rows."""
    output = resolve_output_folder(
        spark, output_dir, "user_age_report"
    ).require_absent()
    tables = Dataset(spark, data_dir)
    graph = Graph.from_lists(tables["friend_lists"])
    ranking = ages.friend_age_table(graph, tables["profiles"], as_of)
    ranking = ranking.withColumn("address", sanitize_field("address"))
    return _save_and_reload(ranking, output.path, USER_AGE)
