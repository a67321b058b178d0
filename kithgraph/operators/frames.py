"""Small helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy combines several tables on a key in one shuffle, with partial
    aggregation, whereas joins would need one shuffle each.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, preserving their order."""
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]
