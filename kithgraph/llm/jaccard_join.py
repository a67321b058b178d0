"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one *node*, keyed by the set's 64-bit hash.
2. The chosen-path search generates groups of candidate nodes that may be similar.
3. Each candidate is assigned to the *family* of its first group, and families are split into blocks
   of bounded size. Two blocks that share a group form a *tile*, whose pairs are compared exactly.
   Each pair belongs to only one tile, so it is counted once no matter how many runs found it.
4. In an oversized family, the texts close to the centre are provably all similar to each other. They
   form a separate family, a *core*, whose internal links are counted without pairwise comparison.
5. A tile emits one row per node rather than per pair, with its link count and one node it is
   connected to. The duplicate classes are the connected components of these edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import make_arrow_udf, sanitize_text
from kithgraph.llm.chosen_path import ChosenPath
from kithgraph.llm.joins import filter_by_verdicts, lookup, bloom_inner_join
from kithgraph.llm.set_overlap import ShingleSets
from kithgraph.operators.components import component_labels
from kithgraph.operators.edges import canonical_pair_columns
from kithgraph.operators.graph import Graph
from kithgraph.operators.ordering import top_per_group
from kithgraph.sources.scratch import materialize, materialize_with_count

_SHINGLES_PER_BLOCK = 1 << 19
_CENTRE_SAMPLE_SIZE = 15


def _text_fingerprint() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("mark")


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``search.threshold``.

    Shingles are n-grams of ``shingle_size`` lowercased, whitespace-delimited words, taken from the
    full text. A shorter text is a single shingle; null, empty and blank texts are duplicates of each
    other. The threshold is inclusive. Repeated rows and rows with a null id are treated as ordinary
    documents. Other columns are ignored, and empty input gives empty output.

    Every link is verified. Exact duplicates and cores take linear time. A family of ``n`` less similar
    near-duplicates needs about ``(n / block_size) ** 2 / 2`` tiles, distributed across the cluster.
    """

    def __init__(
        self,
        docs: DataFrame,
        search: ChosenPath = ChosenPath(),
        shingle_size: int = 5,
        block_size: int = 512,
    ):
        self._docs = docs
        self._search = search
        self._block_size = block_size
        self._sets = ShingleSets(shingle_size, search.threshold)

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links, class_size, kept, set_id`` for every row.

        A class is a connected component, identified by its smallest ``doc_id``. Exactly one row with
        that id is ``kept``. ``n_links`` counts the other rows similar to this one, including exact
        duplicates. ``set_id`` identifies the shingle set and is the key used by ``pairs``.
        """
        return self._verdicts.drop("mark")

    def pairs(self) -> DataFrame:
        """Return ``set_a, set_b, similarity`` for every link between distinct shingle sets."""
        schema = "array<struct<set_a: bigint, set_b: bigint, similarity: double>>"
        pairs_udf = self._function(self._sets.pairs, schema)
        return self._tiles(within_cores=True).select(F.inline(pairs_udf("members")))

    def deduplicated(self) -> DataFrame:
        """Return the kept row of each class, with all its columns."""
        return filter_by_verdicts(self._docs, self._verdicts, _text_fingerprint())

    def _function(self, func: Callable, return_type: str) -> Callable[..., Column]:
        return make_arrow_udf(self._docs.sparkSession, func, return_type)

    @cached_property
    def _rows(self) -> DataFrame:
        """``doc_id, mark, row, node, size, signature`` for every document, computed in one scan."""
        schema = "struct<node: bigint, size: bigint, signature: binary>"
        sketch = self._function(self._sets.sketches, schema)(sanitize_text()).alias(
            "sketch"
        )
        sketches = self._docs.select(
            F.col("doc_id").cast("bigint"), _text_fingerprint(), sketch
        )
        row_id = F.monotonically_increasing_id().alias("row")
        return materialize(sketches.select("doc_id", "mark", row_id, "sketch.*"))

    @cached_property
    def _nodes(self) -> DataFrame:
        """``node, size, signature, copies`` and the ``first`` document of each distinct shingle set."""
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark", "row"
        )
        nodes = self._rows.groupBy("node", "size", "signature").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
        return materialize(nodes)

    @cached_property
    def _candidates(self) -> DataFrame:
        """``node, leaders, size, copies, text`` per candidate; ``home`` is its smallest leader."""
        grouped = self._search.candidates(self._nodes).withColumn(
            "home", F.array_min("leaders")
        )
        candidates = grouped.join(self._nodes, "node").select(
            *grouped.columns,
            "size",
            "copies",
            F.expr("struct(first.doc_id, first.mark) AS source"),
        )
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), _text_fingerprint()
        )
        texts = self._docs.select(join_key.alias("source"), "text")
        with_text = bloom_inner_join(texts, candidates, "source").drop("source")
        return materialize(with_text.withColumn("text", sanitize_text()).distinct())

    def _blocks_needed(self) -> Column:
        num_blocks = F.greatest(
            F.count("*") / self._block_size, F.sum("size") / _SHINGLES_PER_BLOCK
        )
        return F.ceil(num_blocks).alias("blocks")

    def _cores(self) -> DataFrame:
        """Return ``node, is_core`` for multi-block families, flagging texts close to the centre."""
        large_families, _ = materialize_with_count(
            self._candidates.groupBy("home")
            .agg(self._blocks_needed())
            .filter("blocks > 1")
        )
        members = lookup(self._candidates, large_families, "home")
        samples = top_per_group(members, "home", ["node"], _CENTRE_SAMPLE_SIZE).groupBy(
            "home"
        )
        centre = self._function(self._sets.centres, "array<bigint>")(
            F.collect_list("text")
        )
        centres, _ = materialize_with_count(samples.agg(centre.alias("centre")))
        is_central = self._function(self._sets.are_central, "boolean")("centre", "text")
        flagged = lookup(self._candidates, centres, "home").withColumn(
            "is_core", is_central
        )
        return materialize_with_count(flagged.select("node", "is_core"))[0]

    @cached_property
    def _placed(self) -> DataFrame:
        """Each candidate's ``family``, the family's totals, and its assigned block index ``own``."""
        flagged = self._candidates.drop("text").join(self._cores(), "node", "left")
        family = F.struct("home", F.coalesce("is_core", F.lit(False)).alias("is_core"))
        members = flagged.select(
            "node", "leaders", "size", "copies", family.alias("family")
        )
        totals = members.groupBy("family").agg(
            self._blocks_needed(),
            F.min("node").alias("eldest"),
            F.sum("copies").alias("documents"),
        )
        with_totals = lookup(members, materialize(totals), "family")
        return materialize(
            with_totals.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        )

    def _tiles(self, within_cores: bool) -> DataFrame:
        """Return one row of ``members`` for each pair of blocks that share a candidate group."""
        groups = self._placed.withColumn("leader", F.explode("leaders"))
        group_families = groups.select(
            "leader", F.struct("family", "blocks").alias("other")
        ).distinct()
        node_families = lookup(
            groups.select("node", "leader"), materialize(group_families), "leader"
        )
        replicated = (
            node_families.groupBy("node")
            .agg(F.collect_set("other").alias("others"))
            .join(self._placed, "node")
            .join(self._candidates.select("node", "text"), "node")
            .withColumn("other", F.explode("others"))
            .filter(
                F.lit(within_cores)
                | F.expr("family != other.family OR NOT family.is_core")
            )
            .withColumn(
                "number", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
            )
        )
        own_block = F.struct("family", F.col("own").alias("number"))
        other_block = F.struct("other.family", "number")
        sides = [
            (own_block <= other_block).alias("is_left"),
            (own_block >= other_block).alias("is_right"),
        ]
        members = F.collect_list(F.struct("node", "copies", *sides, "text")).alias(
            "members"
        )
        return replicated.groupBy(
            F.least(own_block, other_block), F.greatest(own_block, other_block)
        ).agg(members)

    def _linked(self) -> DataFrame:
        """Return the ``linked`` document count and component ``label`` of each linked ``node``."""
        schema = "array<struct<node: bigint, leader: bigint, linked: bigint>>"
        summarize_udf = self._function(self._sets.summaries, schema)
        tile_links = self._tiles(within_cores=False).select(
            F.inline(summarize_udf("members"))
        )
        core_nodes = self._placed.filter("family.is_core")
        core_links = core_nodes.select(
            "node", "eldest", F.col("documents") - F.col("copies")
        )
        summaries = materialize(tile_links.union(core_links).filter("linked > 0"))
        edges = summaries.filter("node != leader").select(
            *canonical_pair_columns("node", "leader")
        )
        labels = component_labels(Graph.from_friendships(materialize(edges.distinct())))
        totals = summaries.groupBy("node").agg(F.sum("linked").alias("linked"))
        return totals.join(labels.withColumnRenamed("user_id", "node"), "node")

    @cached_property
    def _verdicts(self) -> DataFrame:
        n_links = (F.zeroifnull("linked") + F.col("copies") - 1).alias("n_links")
        nodes = self._nodes.join(self._linked(), "node", "left").select(
            "node",
            "copies",
            "first",
            F.coalesce("label", "node").alias("label"),
            n_links,
        )
        duplicate_nodes = materialize(nodes.filter("n_links > 0"))
        classes = duplicate_nodes.groupBy("label").agg(
            F.min("first").alias("head"), F.sum("copies").alias("class_size")
        )
        node_classes = lookup(
            duplicate_nodes.drop("first"), materialize(classes), "label"
        )
        return lookup(
            self._rows.drop("size"), materialize(node_classes), "node", "left"
        ).select(
            "doc_id",
            F.coalesce("head.doc_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"),
            F.col("node").alias("set_id"),
            "mark",
        )
