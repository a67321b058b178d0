"""Merge each person's duplicate accounts into a single surviving account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.components import components
from kithgraph.operators.edges import LINK_COLUMNS, PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.sources.scratch import materialize


def build_survivor_mapping(matches: DataFrame) -> DataFrame:
    """Map each duplicate ``user_id`` to ``survivor_id``, the smallest id in its component.

    ``matches`` must hold distinct pairs. The survivors themselves are omitted.
    """
    clusters = components(
        Graph.from_friendships(materialize(matches.select(*PAIR_COLUMNS))), "survivor"
    )
    return clusters.filter("user_id != survivor_id").select("user_id", "survivor_id")


def merge_links(timed_edges: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Remap links to survivor ids and deduplicate them, keeping the earliest ``listed_at``.

    ``source_count`` is the number of distinct source links merged into each row. Links between two
    accounts of the same person are dropped, while existing self-loops are kept.
    """
    earliest = F.min("listed_at").alias("listed_at")
    source_links = (
        timed_edges.filter(F.col("friend_id").isNotNull())
        .groupBy(*LINK_COLUMNS)
        .agg(earliest)
    )
    joined = Graph(timed_edges).attach_both(
        source_links.toDF(*PAIR_COLUMNS, "listed_at"), survivor_mapping, "left"
    )
    survivor_columns = {
        name: F.coalesce(f"survivor_id_{side}", f"user_{side}")
        for name, side in zip(LINK_COLUMNS, "ab")
    }
    remapped = joined.withColumns(survivor_columns).filter(
        "user_id != friend_id OR user_a = user_b"
    )
    return remapped.groupBy(*LINK_COLUMNS).agg(
        earliest, F.count("*").alias("source_count")
    )
