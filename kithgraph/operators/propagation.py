"""Message passing for iterative algorithms: each user sends their row to everyone they list.

Each user also sends their row to themselves, so a step reads the state once and needs no join
back to it. Several steps therefore fit in one query plan whose size grows only linearly. Such a
plan shuffles or broadcasts the friend lists once and materializes the state once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.lists import FriendLists

# Bounds both the query plan size and the work to recompute after an executor is lost.
MAX_STEPS_PER_PLAN = 8


def own(name: str) -> Column:
    """Return an aggregate over received rows that selects ``name`` from the user's own row."""
    return F.expr(f"max(IF(user_id = friend_id, {name}, NULL)) AS {name}")


def received_value(value: Column) -> Column:
    """Return ``value`` for rows received from other users, and null for the user's own row."""
    return F.when(F.col("user_id") != F.col("friend_id"), value)


class MessagePassing:
    """Runs steps over ``lists`` without self-loops, on a state with one row per ``user_id``."""

    def __init__(self, lists: FriendLists):
        self._neighborhoods = lists.including_owners()

    def step(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` over each user's own row and the rows of their in-neighbors."""
        return self._neighborhoods.send(state).groupBy("user_id").agg(*aggregates)
