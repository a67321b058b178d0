"""Document quality scoring with a factorisation machine over words, text structure and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.batches import make_arrow_udf, sanitize_text
from kithgraph.llm.factorization import FactorizationMachine, SparseFeatures
from kithgraph.llm.training import (
    SampleLimits,
    clean_labels,
    sample_labelled_docs,
    fit_weights,
    iter_sample_batches,
)
from kithgraph.llm.words import (
    CAPITAL,
    CHARACTER_CLASSES,
    WordBatch,
    to_code_points,
    hash_shingles,
)

# Metadata available in any corpus: the document's log2 size bucket, and whether it is pure ASCII.
STORAGE_METADATA = (
    "floor(log2(1 + coalesce(octet_length(text), 0)))",
    "coalesce(octet_length(text) = char_length(text), true)",
)

_WORD_BITS = 18
_PHRASE_BITS = 32
_METADATA_IDS = 1 << 12
# Piecewise-linear encoding: one ramp per pair of adjacent knots lets a statistic act non-linearly.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1])
_NUM_STATISTICS = 12
_NUM_RAMPS = _NUM_STATISTICS * (len(_KNOTS) - 1)
_FEATURE_COUNT = (1 << _WORD_BITS) + _METADATA_IDS + _NUM_RAMPS


def _count_hashes(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Count each text's distinct ``bits``-bit hashes, returning text indices, hashes and counts."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys, counts = np.unique_counts(
        (text_indices << bits) | (hashes >> (64 - bits)).astype(np.int64)
    )
    return keys >> bits, keys & ((1 << bits) - 1), counts


def _character_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    """Return the fraction of each character class, and of line breaks, in each text."""
    code_points, offsets = to_code_points(texts)
    classes = CHARACTER_CLASSES[code_points]
    masks = [
        *(classes == class_id for class_id in range(CAPITAL + 1)),
        code_points == ord("\n"),
    ]
    counts = (np.add.reduceat(mask, offsets[:-1], dtype=np.int32) for mask in masks)
    return [count / np.diff(offsets) for count in counts]


def extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Extract unit-norm hashed words, hashed metadata and ramp-encoded text structure statistics."""
    words, num_texts = WordBatch.of(texts), len(texts)
    hashes = words.hashes()
    num_words = np.diff(words.offsets)
    text_indices, word_ids, word_counts = _count_hashes(
        hashes, words.offsets, _WORD_BITS
    )
    phrase_text_indices, _, phrase_counts = _count_hashes(
        *hash_shingles(hashes, words.offsets, 3), _PHRASE_BITS
    )
    statistics = np.column_stack(
        [
            *_character_class_ratios(texts),
            np.bincount(text_indices, word_counts - 1, num_texts)
            / (num_words + 1),  # repeated words
            np.bincount(phrase_text_indices, phrase_counts - 1, num_texts)
            / (num_words + 1),  # repeated phrases
            np.sqrt(
                np.bincount(text_indices, word_counts * (word_counts - 1.0), num_texts)
            )
            / (num_words + 1),  # word concentration
            np.bincount(
                np.repeat(np.arange(num_texts), num_words), words.lengths < 4, num_texts
            )
            / (num_words + 1),
            1 / np.sqrt(num_words + 1),  # brevity
        ]
    )
    ramps = np.clip((statistics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    metadata_ids = metadata.flatten().to_numpy().reshape(num_texts, -1) % _METADATA_IDS
    fixed_ids = np.hstack(
        [metadata_ids, np.tile(_METADATA_IDS + np.arange(_NUM_RAMPS), (num_texts, 1))]
    )
    fixed_values = (
        np.hstack([np.ones(metadata_ids.shape), ramps.reshape(num_texts, _NUM_RAMPS)])
        / 2
    )

    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1))
    insert_at = np.repeat(offsets[:-1], fixed_ids.shape[1])
    return SparseFeatures(
        np.insert(word_ids, insert_at, (1 << _WORD_BITS) + fixed_ids.ravel()).astype(
            np.int32
        ),
        np.insert(
            np.sqrt(word_counts / num_words[text_indices]),
            insert_at,
            fixed_values.ravel(),
        ).astype(np.float32),
        offsets + fixed_ids.shape[1] * np.arange(num_texts + 1),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), F.expr(expr)) for index, expr in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<bigint>")


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorizationMachine
    metadata: Sequence[str]

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each document is of good quality."""
        machine = self.machine

        def score_batch(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
            return machine.score(extract_text_features(texts, metadata))

        return make_arrow_udf(spark, score_batch, "double")(
            sanitize_text(), _hash_metadata(self.metadata)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = STORAGE_METADATA,
    limits: SampleLimits = SampleLimits(),
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on a sample of the labelled documents, bounded by ``limits``.

    ``labels`` has ``doc_id, label`` rows. ``metadata`` lists columns or SQL expressions of
    ``docs``, which are treated as categorical, with null as its own category. Null labels are
    ignored. With no labels every text scores 0.9, so nothing is rejected.
    """

    def fit(sample: pa.Table) -> list[np.ndarray]:
        targets = sample["label"].to_numpy()
        machine = FactorizationMachine.untrained(_FEATURE_COUNT, rank, targets)
        if len(set(targets)) > 1:
            features = (
                extract_text_features(batch["text"], batch["metadata"])
                for batch in iter_sample_batches(sample)
            )
            machine.train(SparseFeatures.stacked(features), targets, epochs, seed)
        return [machine.bias, machine.table]

    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    weights = fit_weights(
        sample_labelled_docs(inputs, clean_labels(labels), limits), fit
    )
    return QualityModel(FactorizationMachine(*weights), metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, in a single scan with no shuffle.

    Texts are never truncated, and a null text is scored as an empty string. Identical rows get
    identical scores. Duplicate rows and rows with null ids are preserved, columns that the model
    does not use are ignored, and an empty input gives an empty result.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)
