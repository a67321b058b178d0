"""Hash-based pseudorandom values that are deterministic across task retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


def shuffled(*columns: Column | str, seed: int = 0) -> Column:
    """Return a bigint sort key that gives a deterministic pseudorandom row order."""
    return F.xxhash64(*columns, F.lit(seed))


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Return a deterministic pseudorandom value, uniformly distributed in [0, 1)."""
    bits = F.shiftrightunsigned(
        shuffled(*columns, seed=seed), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(1 << _DOUBLE_PRECISION_BITS)
