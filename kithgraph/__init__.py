"""Analytics for friendship networks on Apache Spark: mutual friends, friend ages and more."""

from kithgraph.operators.ages import bottom_by_age, friend_age_table, rank_by_age
from kithgraph.operators.graph import Graph
from kithgraph.operators.mutual import (
    mutual_counts,
    mutual_friend_profiles,
    mutual_friends,
    top_mutual_pairs,
    top_pairs,
)
from kithgraph.session import build_session
from kithgraph.sources.exports import read_adjacency, read_profiles, write_adjacency
from kithgraph.sources.reports import (
    PAIR_COUNT,
    PAIR_LIST,
    PAIR_PROFILES,
    USER_AGE,
    read_report,
    write_report,
)

__all__ = [
    "PAIR_COUNT",
    "PAIR_LIST",
    "PAIR_PROFILES",
    "USER_AGE",
    "Graph",
    "bottom_by_age",
    "build_session",
    "friend_age_table",
    "mutual_counts",
    "mutual_friend_profiles",
    "mutual_friends",
    "rank_by_age",
    "read_adjacency",
    "read_profiles",
    "read_report",
    "top_mutual_pairs",
    "top_pairs",
    "write_adjacency",
    "write_report",
]
