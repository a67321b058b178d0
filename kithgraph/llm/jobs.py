"""Job entry points that take ``(spark, data_dir)`` and run corpus operators with production settings.

``data_dir`` contains ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.chat import ChatFormat, format_chats
from kithgraph.llm.chat_audit import audit_chats
from kithgraph.llm.exact_dedup import DigestIndex, find_exact_duplicates
from kithgraph.llm.html_extraction import extract_text, fit_extractor
from kithgraph.llm.jaccard_join import JaccardJoin
from kithgraph.llm.neighbours import NeighbourIndex
from kithgraph.llm.packing import chunk_documents, pack
from kithgraph.llm.quality import fit_quality, score_quality
from kithgraph.llm.sentence_pieces import encode_pieces
from kithgraph.llm.starter_pages import generate_starter_pages
from kithgraph.llm.token_counts import count_tokens
from kithgraph.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, score_toxicity
from kithgraph.llm.vocabulary import load_vocabulary, tokenizer_path
from kithgraph.sources.scratch import resolve_output_folder

PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 4096
SEQUENCE_LENGTH, END_OF_DOCUMENT = 1024, 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels`` as ``doc_id, label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _load_chat_format(tokenizer_dir: str | None) -> ChatFormat:
    return ChatFormat(load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles, and count links."""
    classes = JaccardJoin(read_table(spark, data_dir, "documents")).classes()
    return classes.select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and classify it using its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "toxic")
    return _to_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels), labels), DEFAULT_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def formatted_chats(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every conversation as token ids with a mask over the assistant's messages."""
    return format_chats(
        read_table(spark, data_dir, "conversations"), _load_chat_format(tokenizer_dir)
    )


def format_and_audit(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training and summarize the decoded output of each."""
    chat_format = _load_chat_format(tokenizer_dir)
    return audit_chats(format_chats(turns, chat_format), chat_format)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    vocabulary = load_vocabulary(tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on the generated starter pages."""
    texts = extract_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_starter_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether the encoding round-trips."""
    vocabulary = load_vocabulary(tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    return encode_pieces(read_table(spark, data_dir, "documents"), vocabulary)


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate the documents against the index in ``index_dir``, or a new index by default."""
    index = DigestIndex(resolve_output_folder(spark, index_dir, "digest-index"))
    dedup_results = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def chunks_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of up to ``SEQUENCE_LENGTH`` tokens, with checksum ``ids_crc32``."""
    vocabulary = load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    chunks = chunk_documents(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk to a position in a packed training sequence."""
    chunks = chunks_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return NeighbourIndex.build(embeddings).search(queries, k)
