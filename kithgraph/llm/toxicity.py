"""Toxicity scoring with a convolutional network and per-language rejection thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.batches import make_arrow_udf, sanitize_text
from kithgraph.llm.convolution import NetworkConfig, TextCNN
from kithgraph.llm.joins import lookup, bloom_anti_join
from kithgraph.llm.training import (
    SampleLimits,
    clean_labels,
    sample_labelled_docs,
    fit_weights,
)
from kithgraph.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# Regularization: shifting a threshold 0.1 from the default must fix more than one labelled error.
_THRESHOLD_SHIFT_PENALTY = 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: NetworkConfig = NetworkConfig(),
) -> TextCNN:
    """Train the classifier on a sample of labelled documents, capped by ``limits``.

    ``labels`` has ``doc_id, label``; null labels are ignored. With no labels, every text scores
    0.1, so nothing is rejected.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = sample_labelled_docs(texts, clean_labels(labels), limits)
    weights = fit_weights(sample, lambda table: TextCNN.fit(table, config).weights())
    return TextCNN.from_weights(weights, config)


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` that minimizes misclassifications for each labelled ``lang``.

    Uses all labelled rows. They are aggregated map-side into a histogram, so a dominant language
    does not cause skew. Ties resolve to the threshold closest to the default.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scores.select("doc_id", "lang", "score")
        .join(clean_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum(2 * F.col("label") - 1).alias("harm_if_kept"))
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(_THRESHOLD_STEPS - 1))).alias(
        "step"
    )
    grid = histogram.select("lang").distinct().select("lang", all_bins)
    lower_bins = (
        Window.partitionBy("lang")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    threshold = F.col("step") / _THRESHOLD_STEPS
    shift = F.abs(threshold - DEFAULT_THRESHOLD)
    cost = (
        F.zeroifnull(F.sum("harm_if_kept").over(lower_bins))
        + shift * _THRESHOLD_SHIFT_PENALTY
    )
    candidates = grid.join(histogram, ["lang", "step"], "left").select(
        "lang",
        "step",
        F.struct(cost, shift, threshold.alias("threshold")).alias("option"),
    )
    best_threshold = F.min("option").threshold.alias("threshold")
    return candidates.filter("step > 0").groupBy("lang").agg(best_threshold)


def _row_fingerprint() -> Column:
    """Hash language and text to distinguish rows that share an id but may be classified apart."""
    return F.xxhash64(sanitize_text("lang"), "text").alias("mark")


def _verdicts(docs: DataFrame, model: TextCNN, labels: DataFrame) -> DataFrame:
    score_udf = make_arrow_udf(docs.sparkSession, model, "double")
    scores = materialize(
        docs.select(
            "doc_id",
            sanitize_text("lang").alias("lang"),
            _row_fingerprint(),
            score_udf(sanitize_text()).alias("score"),
        )
    )
    with_thresholds = lookup(
        scores, materialize(calibrate_thresholds(scores, labels)), "lang", "left"
    )
    return with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def score_toxicity(docs: DataFrame, model: TextCNN, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, score, threshold, rejected`` for every row.

    The score depends only on the text, which is never truncated. A row is rejected if its score
    is at or above its language's threshold, which is calibrated on ``labels`` and defaults to 0.5
    for unlabelled languages. A null text or language is treated as an empty string. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    predictions = _verdicts(docs, model, labels)
    return predictions.select("doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(docs: DataFrame, model: TextCNN, labels: DataFrame) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` rejects, preserving all columns."""
    rejected = _verdicts(docs, model, labels).filter("rejected")
    rejected_keys = rejected.select(
        F.struct("doc_id", "mark").alias("identity")
    ).distinct()
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct("doc_id", _row_fingerprint()).alias("identity"),
    )
    return bloom_anti_join(keyed_docs, rejected_keys, "identity").select("row.*")
