"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic and low-quality documents, remove exact and near duplicates, then
tokenize and pack the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
directory of the corpus tables. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm import jobs
from kithgraph.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from kithgraph.llm.jaccard_join import JaccardJoin
from kithgraph.llm.packing import pack
from kithgraph.llm.quality import drop_low_quality, fit_quality
from kithgraph.llm.toxicity import drop_toxic, fit_toxicity
from kithgraph.session import trigger_context_cleanup
from kithgraph.sources.files import Folder
from kithgraph.sources.scratch import new_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_resource_cleanup(work: Stage) -> Stage:
    """Wrap a stage so it first frees the executor memory and disk held by earlier stages."""

    @wraps(work)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_context_cleanup(spark)
        return work(spark, docs, sf_dir)

    return wrapper


@_with_resource_cleanup
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    labels = jobs.read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, fit_toxicity(docs, labels), labels)


@_with_resource_cleanup
def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that meet the quality threshold."""
    model = fit_quality(docs, jobs.read_training_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, jobs.QUALITY_THRESHOLD)


@_with_resource_cleanup
def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, DigestIndex(new_scratch_folder(spark)))


@_with_resource_cleanup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return JaccardJoin(docs).deduplicated()


@_with_resource_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack the chunks, with their token ids, into sequences."""
    packed = pack(jobs.chunks_with_checksums(docs), jobs.SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each stage's output to Parquet as input for the next.

    If ``output_dir`` is set, the outputs are kept there and a rerun skips the completed stages.
    """
    output_root = Folder(spark, output_dir) if output_dir else new_scratch_folder(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_root / name
        if not stage_dir.is_finished():
            stage_dir.set_aside(output_root)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
            stage_dir.mark_finished()
        docs = spark.read.parquet(stage_dir.path)
    return docs
