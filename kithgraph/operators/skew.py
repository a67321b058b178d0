"""Salted joins and aggregations for skewed data, where a few ids hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, TimestampType

from kithgraph.session import (
    fits_broadcast,
    hot_key_rows,
    get_shard_rows,
    get_shuffle_partitions,
)

# An id outside the top 1,000 holds under 0.1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 1000
# Expected sample size for an id at the hot-key threshold; enough to estimate its count within 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Number of shards of narrow rows that one task can group and sort without spilling.
_SHARDS_PER_TASK = 2


def get_id_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the ``keys`` that are id (bigint) columns and can therefore hold hot keys."""
    return [key for key in keys if isinstance(df.schema[key].dataType, LongType)]


@dataclass(frozen=True)
class HotKeys:
    """The ids that are too frequent for one task, each mapped to the number of tasks it needs.

    Hot keys only affect how work is distributed. Results do not depend on which ids are included.
    """

    task_counts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls, df: DataFrame, *id_columns: str, row_count: int | None = None
    ) -> HotKeys:
        """Detect the hot keys of ``id_columns`` in one sampled scan.

        Skips the scan and returns no keys if a known ``row_count`` or the table's size is small.
        """
        spark = df.sparkSession
        threshold = hot_key_rows(spark)
        if (row_count is not None and row_count <= threshold) or fits_broadcast(df):
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*id_columns)
            .sample(fraction, seed=0)
            .select(F.explode(F.array(*id_columns)).alias("id"))
            .dropna()
            .groupBy("id")
            .agg((F.count("*") / (fraction * threshold)).alias("tasks"))
            .filter(F.col("tasks") > 1)
            .orderBy(F.desc("tasks"), "id")
            .take(_MAX_HOT_KEYS)
        )
        max_tasks = 4 * get_shuffle_partitions(spark)
        return cls({row.id: min(math.ceil(row.tasks), max_tasks) for row in top_keys})

    def __bool__(self) -> bool:
        return bool(self.task_counts)

    def __or__(self, other: HotKeys) -> HotKeys:
        ascending_counts = sorted(
            [*self.task_counts.items(), *other.task_counts.items()],
            key=lambda item: item[1],
        )
        return HotKeys(dict(ascending_counts))

    def contains(self, *id_columns: str) -> Column:
        """Test whether all the columns hold hot ids, as they must for a composite key to be hot."""
        ids = ", ".join(f"{key}L" for key in self.task_counts)
        conditions = [f"{name} IN ({ids})" for name in id_columns]
        return F.expr(" AND ".join(conditions)) if self else F.lit(False)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        lookup_row_count: int | None = None,
    ) -> DataFrame:
        """Run a skew-safe ``df.join(lookup_df, on, how)``; ``lookup_df`` has only a few rows per key.

        No salting is needed if ``lookup_df`` fits a broadcast, judged by its size or by the measured
        upper bound ``lookup_row_count``. Otherwise, each hot key's rows in ``df`` are salted and its
        lookup rows are replicated once per salt. Join types that keep unmatched lookup rows are
        therefore not supported.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        keys = [on] if isinstance(on, str) else list(on)
        # With hot keys, a small table needs a broadcast hint, or AQE might shuffle it unsalted.
        if (self or lookup_row_count is not None) and fits_broadcast(
            lookup_df, lookup_row_count
        ):
            return df.join(F.broadcast(lookup_df), keys, how)
        if not self:
            return df.join(lookup_df, keys, how)
        salted_df = self._salt(df, keys, "_salt")
        replicated_df = self._copy(lookup_df, keys, "_salt")
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

    def join_many(
        self, left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Run a many-to-many inner join in which ``on[0]`` may be skewed on both sides.

        Each side is sampled for hot keys, then salted by its own task counts and replicated by the
        other side's.
        """
        if not self or fits_broadcast(right_df):
            return left_df.join(right_df, list(on))
        hot_left = HotKeys.find(left_df, on[0])
        hot_right = HotKeys.find(right_df, on[0])
        if not hot_right:
            return hot_left.join(left_df, right_df, on)
        left_df = hot_right._copy(hot_left._salt(left_df, on, "_left"), on, "_right")
        right_df = hot_left._copy(hot_right._salt(right_df, on, "_right"), on, "_left")
        return left_df.join(right_df, [*on, "_left", "_right"]).drop("_left", "_right")

    def _salt(self, df: DataFrame, keys: Sequence[str], salt_column: str) -> DataFrame:
        """Assign each row one of its key's salts, using a hash that is stable across task retries.

        The hash covers the key and the other integer and timestamp columns, or all other columns if
        there are none. Rows with only key columns differ only by partition, so they use its id.
        """
        value_fields = [
            f for f in df.schema if f.name not in {*keys, "_left", "_right"}
        ]
        numeric_fields = [
            f
            for f in value_fields
            if isinstance(f.dataType, IntegralType | TimestampType)
        ]
        hash_columns = [f.name for f in numeric_fields or value_fields]
        row_hash = (
            F.hash(*keys, *hash_columns) if hash_columns else F.spark_partition_id()
        )
        salt = F.pmod(row_hash, self._salt_count(df, keys))
        return df.withColumn(salt_column, F.coalesce(salt, F.lit(0)))

    def _copy(self, df: DataFrame, keys: Sequence[str], salt_column: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        salts = F.sequence(F.lit(0), self._salt_count(df, keys) - 1)
        return df.withColumn(
            salt_column, F.explode(F.coalesce(salts, F.array(F.lit(0))))
        )

    def _salt_count(self, df: DataFrame, keys: Sequence[str]) -> Column:
        """Return the number of salts for a hot key, or null for any other key."""
        if not self:
            return F.lit(None).cast("int")
        id_columns = get_id_columns(df, keys)
        map_entries = ", ".join(
            f"{key}L, {task_count}" for key, task_count in self.task_counts.items()
        )
        counts = [F.expr(f"map({map_entries})[{name}]") for name in id_columns]
        return F.when(
            self.contains(*id_columns),
            F.least(*counts) if len(id_columns) > 1 else counts[0],
        )


def group_by_balanced(
    df: DataFrame, keys: Sequence[str], row_count: int, partition_column: str
) -> GroupedData:
    """Group by nearly unique ``keys``, in tasks whose size does not grow with the table.

    Rows are repartitioned first, because map-side aggregation would save almost nothing.
    ``partition_column`` must be determined by the first key. Rows with the same value in it go to
    the same task unless that key is hot.
    """
    spark = df.sparkSession
    partition_keys = [partition_column]
    if hot_keys := HotKeys.find(df, keys[0], row_count=row_count):
        salt = F.pmod(F.hash(*keys), hot_keys._salt_count(df, keys[:1]))
        df = df.withColumn("_salt", salt)
        partition_keys = [partition_column, "_salt"]
    shard_count = row_count // get_shard_rows(spark) + 1
    partition_count = max(
        shard_count // _SHARDS_PER_TASK, min(shard_count, get_shuffle_partitions(spark))
    )
    return df.repartition(partition_count, *partition_keys).groupBy(
        *dict.fromkeys([*partition_keys, *keys])
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of a narrow ``df`` if the measured ``max_rows`` fits the session threshold."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
