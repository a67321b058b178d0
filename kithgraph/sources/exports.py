"""Readers and writers for the adjacency and profile text exports.

An adjacency line is ``id<TAB>id,id,...``; the list is optional. A profile line is
``id,name,_,street,city,state,_,_,_,month/day/year``, without any quoting. Trailing separators
are ignored in both formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.dates import parse_birth_date
from kithgraph.functions.text import has_null_id, parse_id, parse_id_list, format_ids
from kithgraph.sources.scratch import materialize

LINE_SCHEMA = "line STRING"

# A profile line has ten fields. These are the zero-based indexes of the ones in use.
_PROFILE_FIELD_COUNT = 10
_PROFILE_FIELD_INDEXES = {"name": 1, "street": 3, "city": 4, "state": 5, "dob_text": 9}


class InvalidLineError(ValueError):
    """Raised when a malformed line is read in strict mode."""


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read text files as ``line`` and ``place``, a struct that sorts by file name, then line order.

    If ``header`` is true, the first line of every file is skipped.
    """
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = (
        spark.read.schema(LINE_SCHEMA)
        .text(path)
        .select("line", position.alias("place"))
    )
    if not header:
        return lines
    lines = materialize(lines)
    headers = lines.groupBy("place.file").agg(F.min("place").alias("place"))
    return lines.join(headers, "place", "left_anti")


def _with_parsed_columns(lines: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so downstream filters do not re-evaluate them."""
    parsed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return lines.select("*", F.inline(F.array(parsed)))


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``friends`` and a rejection ``reason``, which is null for valid lines."""
    fields = F.col("fields")
    split_df = _with_parsed_columns(
        lines, fields=F.split(F.rtrim("line", F.lit("\t,")), "\t")
    )
    # Parse user_id first so that a filter on it skips parsing other users' friend lists.
    user_df = _with_parsed_columns(split_df, user_id=parse_id(fields[0]))
    no_friends = F.when(F.size(fields) == 1, F.array().cast("array<bigint>"))
    parsed_df = _with_parsed_columns(
        user_df, friends=no_friends.otherwise(parse_id_list(F.get(fields, 1)))
    )
    reason = (
        F.when(fields == F.array(F.lit("")), "blank")
        .when(F.size(fields) > 2, "field_count")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(has_null_id(F.col("friends")), "bad_friend_id")
    )
    return parsed_df.withColumn("reason", reason).drop("fields")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, the profile's text fields and a rejection ``reason`` (null if valid)."""
    fields = F.col("fields")
    split_df = _with_parsed_columns(
        lines, fields=F.split(F.rtrim("line", F.lit(",")), ",")
    )
    parsed_df = _with_parsed_columns(split_df, user_id=parse_id(F.trim(fields[0])))
    reason = (
        F.when(fields == F.array(F.lit("")), "blank")
        .when(F.size(fields) != _PROFILE_FIELD_COUNT, "field_count")
        .when(F.col("user_id").isNull(), "bad_user_id")
    )
    text_columns = {
        name: F.get(fields, index) for name, index in _PROFILE_FIELD_INDEXES.items()
    }
    return parsed_df.withColumns({**text_columns, "reason": reason}).drop("fields")


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, without the ``reason`` column."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, each with its rejection ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull())


def _raise_on_invalid_lines(parsed_df: DataFrame) -> None:
    bad_row = rejected(parsed_df).select("place.file", "reason", "line").first()
    if bad_row is not None:
        raise InvalidLineError(
            f"{bad_row.reason} in {bad_row.file}: {bad_row.line!r:.200}"
        )


def read_adjacency(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read adjacency files as ``user_id`` and ``friends``, one row per valid line.

    A user may have several rows and a list may contain duplicate ids; ``Graph.from_lists`` merges
    them into one set. Invalid lines are dropped, or raise ``InvalidLineError`` if ``strict``.
    """
    parsed_df = parse_adjacency_lines(read_lines(spark, path))
    if strict:
        _raise_on_invalid_lines(parsed_df)
    return filter_valid_lines(parsed_df).select("user_id", "friends")


def write_adjacency(adjacency_df: DataFrame, path: str) -> None:
    """Write ``user_id, friends`` rows as adjacency files. The output folder must not exist."""
    lines = adjacency_df.select(
        F.concat_ws("\t", "user_id", format_ids("friends", ","))
    )
    lines.write.mode("errorifexists").text(path)


def read_profiles(
    spark: SparkSession, path: str, header: bool = False, strict: bool = False
) -> DataFrame:
    """Read profile files as typed rows, deduplicated to each user's last valid line.

    An unparseable birth date becomes null and does not invalidate the line. Invalid lines are
    dropped, or raise ``InvalidLineError`` if ``strict``.
    """
    parsed_df = parse_profile_lines(read_lines(spark, path, header))
    if strict:
        _raise_on_invalid_lines(parsed_df)
    latest = F.max_by(F.struct(*_PROFILE_FIELD_INDEXES), "place").alias("last")
    profiles = (
        filter_valid_lines(parsed_df)
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", "last.*")
    )
    return profiles.withColumn("dob", parse_birth_date(F.col("dob_text"))).drop(
        "dob_text"
    )
