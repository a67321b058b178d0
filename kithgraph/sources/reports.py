"""Line formats, sort orders, readers and writers for the text reports.

=================  ==========================================
``PAIR_LIST``      ``a,b<TAB>x, y, z``
``PAIR_COUNT``     ``a,b<TAB>count``
``PAIR_PROFILES``  ``a,b<TAB>[name:city,name:city]``
``USER_AGE``       ``id<TAB>street,city,state<TAB>12.3456``
=================  ==========================================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.text import (
    four_decimals,
    pair_key,
    format_ids,
    format_profiles,
)
from kithgraph.sources.exports import LINE_SCHEMA


@dataclass(frozen=True)
class ReportLayout:
    """Defines how a report's rows are sorted, formatted as lines and parsed back.

    ``order`` may reference ``sort_keys``. These are computed once per row, whereas an expression
    inside a sort is re-evaluated for every comparison.
    """

    fields: Callable[[], list[Column]]
    order: Callable[[], list[Column]]
    parse: Callable[[Column], list[Column]]
    sort_keys: Callable[[], dict[str, Column]] = dict

    def line(self) -> Column:
        """Return an expression that formats a row as a tab-separated report line."""
        return F.concat_ws("\t", *self.fields()).alias("line")

    def sort(self, rows: DataFrame, single_partition: bool = False) -> DataFrame:
        """Sort ``rows`` in report order."""
        keyed_df = rows.withColumns(self.sort_keys())
        sort_fn = (
            keyed_df.repartition(1).sortWithinPartitions
            if single_partition
            else keyed_df.orderBy
        )
        return sort_fn(*self.order()).select(*rows.columns)


def _parse_pair(line: Column) -> list[Column]:
    ids = F.split(F.substring_index(line, "\t", 1), ",")
    return [
        ids[0].cast("bigint").alias("user_a"),
        ids[1].cast("bigint").alias("user_b"),
    ]


def _extract_value(line: Column) -> Column:
    return F.substr(line, F.instr(line, "\t") + 1)


def _parse_pair_list(line: Column) -> list[Column]:
    ids = F.array_remove(F.split(_extract_value(line), ", "), "").cast("array<bigint>")
    return [*_parse_pair(line), ids.alias("mutual_friends")]


def _parse_pair_count(line: Column) -> list[Column]:
    return [
        *_parse_pair(line),
        _extract_value(line).cast("bigint").alias("mutual_count"),
    ]


def _parse_pair_profiles(line: Column) -> list[Column]:
    """Parse the pair, leaving profiles as text since names and cities may contain ``,`` or ``:``."""
    return [*_parse_pair(line), _extract_value(line).alias("profiles")]


def _parse_user_age(line: Column) -> list[Column]:
    """Parse a ``USER_AGE`` line. The address is everything between the first and last tab."""
    rest = _extract_value(line)
    avg_age = F.substring_index(line, "\t", -1)
    return [
        F.substring_index(line, "\t", 1).cast("bigint").alias("user_id"),
        F.left(rest, F.length(rest) - F.length(avg_age) - 1).alias("address"),
        avg_age.cast("double").alias("avg_friend_age"),
    ]


PAIR_LIST = ReportLayout(
    fields=lambda: [pair_key(), format_ids("mutual_friends", ", ")],
    order=lambda: [F.col("pair")],
    sort_keys=lambda: {"pair": pair_key()},
    parse=_parse_pair_list,
)
PAIR_COUNT = ReportLayout(
    fields=lambda: [pair_key(), F.col("mutual_count")],
    order=lambda: [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")],
    parse=_parse_pair_count,
)
PAIR_PROFILES = ReportLayout(
    fields=lambda: [pair_key(), format_profiles()],
    order=lambda: [F.col("pair")],
    sort_keys=lambda: {"pair": pair_key()},
    parse=_parse_pair_profiles,
)
USER_AGE = ReportLayout(
    fields=lambda: [
        F.col("user_id"),
        F.col("address"),
        four_decimals(F.col("avg_friend_age")),
    ],
    order=lambda: [F.desc("avg_friend_age"), F.asc("user_id")],
    parse=_parse_user_age,
)


def sanitize_field(column: str) -> Column:
    """Replace tabs and line breaks with spaces so the value is safe to write as one field."""
    return F.translate(column, "\t\r\n", "   ")


def write_report(
    rows: DataFrame, path: str, layout: ReportLayout, single_file: bool = False
) -> None:
    """Sort ``rows`` and write them as text. The output folder must not exist.

    The sort is distributed; reading the part files in name order gives the layout's sort order.
    It evaluates ``rows`` twice, so materialize expensive inputs first. ``single_file`` writes all
    lines from one task and is meant for reports that will be read on a single machine.
    """
    write_sorted(layout.sort(rows, single_file), path, layout)


def write_sorted(rows: DataFrame, path: str, layout: ReportLayout) -> None:
    """Write a report from rows that are already sorted by ``layout.sort``."""
    rows.select(layout.line()).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str, layout: ReportLayout) -> DataFrame:
    """Load a saved report as typed rows."""
    return (
        spark.read.schema(LINE_SCHEMA).text(path).select(*layout.parse(F.col("line")))
    )
