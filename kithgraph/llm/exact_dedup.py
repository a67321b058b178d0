"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

The index is a Parquet table, bucketed and sorted by the SHA-256 of the text. Incoming digests are
repartitioned to match its buckets, and a sort-merge anti-join finds the new ones to append. The
index is never shuffled or rewritten, and document text is never shuffled.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.joins import filter_by_verdicts, lookup
from kithgraph.session import get_shuffle_partitions
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import materialize, materialize_with_metrics


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


class DigestIndex:
    """Maps the ``digest`` of every text seen so far to the ``keep_id`` of the retained document.

    The index is stored in ``folder`` and can be reopened by later sessions, one writer at a time.
    ``buckets`` defaults to the session's shuffle partition count and is fixed at creation.
    """

    def __init__(self, folder: Folder, buckets: int | None = None):
        self._spark = spark = folder.spark
        if not (folder / "buckets").exists():
            folder.write_note("buckets", str(buckets or get_shuffle_partitions(spark)))
        self.buckets = int(folder.read_note("buckets"))
        location = (folder / "digests").create().uri()
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return all index entries as ``digest, keep_id``."""
        return self._spark.table(self._table)

    def match(self, groups: DataFrame, how: str) -> DataFrame:
        """Join rows with distinct digests to the index using a bucketed sort-merge join."""
        repartitioned = groups.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)

    def add(self, digests: DataFrame) -> None:
        """Append the new digests from ``doc_id, digest`` rows, each with its largest ``doc_id``.

        This is idempotent, so retrying with the same rows completes an interrupted append.
        """
        # Materialize first, or Spark would push the join below the aggregation and shuffle
        # every duplicate row into it.
        groups = materialize(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        self.match(groups, "left_anti").write.insertInto(self._table)


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, steps: int = 2
) -> DataFrame:
    """Add ``docs`` to the index; return ``doc_id, keep_id, group_size, kept, digest`` per row.

    A text that is already indexed retains its existing ``keep_id``. Among new duplicates, the
    largest ``doc_id`` is kept. ``group_size`` counts identical texts within ``docs``. Rows are
    added in ``steps`` id ranges, in descending order. Each range is committed separately, so a large
    backfill can be interrupted and rerun. The result does not depend on the number of steps.

    Full texts are compared byte for byte, and null is treated as empty. Exactly one of any repeated
    rows is kept, and null ids rank lowest. Other columns are ignored; empty input gives empty output.
    """
    digests, id_bounds = materialize_with_metrics(
        docs.select(
            F.col("doc_id").cast("bigint"),
            _text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        low=F.zeroifnull(F.min("doc_id")),
        high=F.zeroifnull(F.max("doc_id")),
    )
    id_span = id_bounds["high"] - id_bounds["low"]
    cutoffs = (id_bounds["high"] - id_span * step // steps for step in range(1, steps))
    id_filters = (
        F.col("doc_id").isNotNull() & (F.col("doc_id") > cutoff) for cutoff in cutoffs
    )
    for previous_filter, current_filter in pairwise(
        [F.lit(False), *id_filters, F.lit(True)]
    ):
        index.add(digests.filter(current_filter & ~previous_filter))

    groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "row")).row.alias("best_row"),
    )
    is_kept = (F.col("row") == F.col("best_row")) & F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    matched = lookup(digests, materialize(index.match(groups, "inner")), "digest")
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    dedup_results = find_exact_duplicates(docs, index).withColumnRenamed(
        "digest", "mark"
    )
    return filter_by_verdicts(docs, dedup_results, _text_digest())
