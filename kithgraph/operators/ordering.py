"""Ranking, row numbering and running aggregates that avoid sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.skew import HotKeys, get_id_columns
from kithgraph.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_key: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For limits up to 1,000, Spark also applies the rank limit before the shuffle, so each input
    partition emits at most ``k`` rows per group, regardless of the group's size.
    """
    position = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows overall, sorted and with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and add a 1-based ``position``."""
    return number_sorted(df.orderBy(*order))


def number_sorted(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to an already sorted DataFrame.

    Each partition of a distributed sort numbers its own rows. Only the row counts, one per
    partition, are moved to a single task to compute the offsets.
    """
    numbered = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_partition", F.shiftright("_id", _ROW_BITS))
    cumulative_count = F.sum("count").over(Window.orderBy("_partition"))
    partition_sizes = numbered.groupBy("_partition").count()
    offsets = partition_sizes.select(
        "_partition", (cumulative_count - F.col("count")).alias("_offset")
    )
    position = F.col("_offset") + F.col("_id") % (1 << _ROW_BITS) + 1
    return numbered.join(F.broadcast(offsets), "_partition").select(
        position.alias("position"), *df.columns
    )


@dataclass(frozen=True)
class GroupedWindow:
    """Skew-safe running aggregates over the preceding rows of each group.

    ``stretch`` is a bucket expression that must be non-null and non-decreasing along ``order``.
    Hot groups are split into these buckets and scanned in parallel, with one summary row per
    bucket carrying the running value forward. Other groups use a regular window.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    stretch: Column
    hot: HotKeys

    def sum_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""

        def add(left: Column, right: Column) -> Column:
            return F.zeroifnull(left) + F.zeroifnull(right)

        return self._scan(df, value, name, F.sum, add).withColumn(
            name, F.zeroifnull(name)
        )

    def max_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows, or null if there is none."""
        return self._scan(df, value, name, F.max, F.greatest)

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        window = preceding.partitionBy(*self.keys).orderBy(*self.order)
        if not self.hot:
            return df.withColumn(name, aggregate(value).over(window))

        is_hot = self.hot.contains(*get_id_columns(df, self.keys))
        regular = df.filter(~is_hot).withColumn(name, aggregate(value).over(window))
        bucket_keys = [*self.keys, "_stretch"]
        bucketed = df.filter(is_hot).withColumn("_stretch", self.stretch)
        summaries = bucketed.groupBy(*bucket_keys).agg(
            aggregate(value).alias("_summary")
        )
        carry = aggregate(F.col("_summary")).over(window.orderBy("_stretch"))
        carries = summaries.select(*bucket_keys, carry.alias("_carry"))
        bucket_agg = aggregate(value).over(window.partitionBy(*bucket_keys))
        scanned = bucketed.join(carries, bucket_keys).withColumn(
            name, combine(bucket_agg, F.col("_carry"))
        )
        return regular.unionByName(scanned.drop("_stretch", "_carry"))
