"""Jobs that load, validate and convert the text exports and the stored graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.text import format_ids
from kithgraph.operators import audits
from kithgraph.operators.edges import (
    LINK_COLUMNS,
    to_bidirectional_edges,
    drop_self_loops,
    to_edges,
)
from kithgraph.operators.graph import Graph
from kithgraph.sources import exports
from kithgraph.sources.dataset import SNAPSHOT_DATE, Dataset
from kithgraph.sources.scratch import materialize, resolve_output_folder, save_table

_PARSERS = {
    "adjacency_lines": exports.parse_adjacency_lines,
    "profile_lines": exports.parse_profile_lines,
}


def _validate_export_lines(tables: Dataset) -> DataFrame:
    """Parse and union both exports, adding ``source``, ``user_id`` and rejection ``reason``."""
    adjacency, profiles = (
        parse(tables[source]).select(
            F.lit(source).alias("source"),
            "line_id",
            "file_name",
            "reason",
            "line",
            "user_id",
        )
        for source, parse in _PARSERS.items()
    )
    return adjacency.union(profiles)


def load_adjacency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    split_long: bool = False,
) -> DataFrame:
    """Parse the adjacency export into a table with one deduplicated, sorted list per user.

    With ``split_long``, long lists are split across rows so that no row is too large for a task.
    """
    output = resolve_output_folder(spark, output_dir, "adjacency").require_absent()
    path = Dataset(spark, data_dir).unpack_lines("adjacency_lines")
    graph = Graph.from_lists(materialize(exports.read_adjacency(spark, path, strict)))
    saved = save_table(graph.adjacency(split_long), output)
    friend_count = F.size("friends").cast("bigint").alias("friend_count")
    return saved.select("user_id", friend_count, format_ids("friends", ","))


def load_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse the profile export into a typed table with one row per user."""
    output = resolve_output_folder(spark, output_dir, "profiles").require_absent()
    path = Dataset(spark, data_dir).unpack_lines("profile_lines", skip_headers=header)
    return save_table(exports.read_profiles(spark, path, strict=strict), output)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both exports into ``valid`` and ``quarantine`` folders and return the rejected lines.

    Raises ``RuntimeError`` if the combined output row count differs from the input row count.
    """
    output = resolve_output_folder(spark, output_dir, "checked_lines").require_absent()
    tables = Dataset(spark, data_dir)
    validated = _validate_export_lines(tables).drop("user_id")
    rejected = save_table(exports.rejected(validated), output / "quarantine")
    valid = save_table(exports.filter_valid_lines(validated), output / "valid")
    input_count = sum(tables[name].count() for name in _PARSERS)
    output_count = rejected.count() + valid.count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} lines were read but {output_count} were written"
        )
    return rejected


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file and report whether it would pass in strict mode."""
    return audits.validate_files(_validate_export_lines(Dataset(spark, data_dir)))


def birth_date_audit(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the profile lines whose birth date is unparseable, rolled over or in the future."""
    lines = Dataset(spark, data_dir)["profile_lines"]
    return audits.find_suspect_birth_dates(exports.parse_profile_lines(lines), as_of)


def profile_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user IDs that the reports would drop or count as age zero."""
    tables = Dataset(spark, data_dir)
    return audits.find_profile_mismatches(
        Graph(tables["friend_edges"]), tables["profiles"]
    )


def export_adjacency_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_long: bool = False,
) -> DataFrame:
    """Write the edge table as adjacency text files, the input format of the report jobs.

    With ``split_long``, long lists are split across lines and merged again on read. Use it when
    a user's friend list is too long for a single line.
    """
    output = resolve_output_folder(spark, output_dir, "adjacency_text").require_absent()
    adjacency = Graph(Dataset(spark, data_dir)["friend_edges"]).adjacency(split_long)
    exports.write_adjacency(adjacency, output.path)
    written = exports.parse_adjacency_lines(exports.read_lines(spark, output.path))
    return written.select(
        "user_id", F.size("friends").cast("bigint").alias("friend_count"), "line"
    )


def lists_to_edge_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the stored adjacency lists into a deduplicated edge table without self-loops."""
    output = resolve_output_folder(spark, output_dir, "links")
    edges = drop_self_loops(to_edges(Dataset(spark, data_dir)["friend_lists"]))
    return save_table(
        edges.groupBy(*LINK_COLUMNS).agg(F.count("*").alias("times_listed")), output
    )


def symmetrize_friend_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each pair's edge direction; write the ``one_way`` pairs and a ``repaired`` graph."""
    output = resolve_output_folder(spark, output_dir, "symmetrized").require_absent()
    pairs = materialize(
        audits.link_directions(Dataset(spark, data_dir)["friend_edges"])
    )
    save_table(pairs.filter(F.col("direction") != "both"), output / "one_way")
    repaired = to_bidirectional_edges(pairs).select(
        *LINK_COLUMNS, F.col("first_listed_at").alias("listed_at")
    )
    save_table(repaired, output / "repaired")
    return pairs
