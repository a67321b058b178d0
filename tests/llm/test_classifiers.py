"""Tests for the toxicity and quality classifiers: gradients, edge cases and held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import jobs
from kithgraph.llm.convolution import NetworkConfig, TextCNN
from kithgraph.llm.factorization import FactorizationMachine, SparseFeatures
from kithgraph.llm.quality import drop_low_quality, fit_quality, score_quality
from kithgraph.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from kithgraph.llm.training import SampleLimits, clean_labels, sample_labelled_docs
from tests.llm.support import (
    documents,
    make_toxic_text,
    make_low_quality_text,
    labels,
    prose,
    table,
)
from tests.support import physical_plan, read_rows, rows_of


def _numerical_gradient(loss, weights, index):
    """Estimate the gradient of ``loss`` with respect to one weight using central differences."""
    losses, original = [], weights[index]
    for step in (2e-4, -2e-4):
        weights[index] = original + step
        losses.append(loss())
    weights[index] = original
    return pytest.approx((losses[0] - losses[1]) / 4e-4, abs=2e-3)


def _log_loss(scores, targets):
    return -np.log(np.where(targets, scores, 1 - scores)).mean()


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TextCNN(NetworkConfig(buckets=20, filters=2))
    network.embeddings[:-1] = rng.normal(size=(20, 8))
    network.output[:], network.biases[:] = rng.normal(size=7), 0.1
    embedding_ids = rng.integers(0, 20, (12, 2))
    offsets = np.array([0, 7, 7, 12])
    targets = np.array([1, 0, 0])
    *dense_grads, (used_ids, embedding_grads) = network.gradients(
        embedding_ids, offsets, targets, np.zeros(12)
    )

    def loss():
        return _log_loss(network.score(embedding_ids, offsets), targets)

    for weights, grads in zip(
        (network.filters[:8], network.biases, network.output), dense_grads
    ):
        assert all(
            grads[idx] == _numerical_gradient(loss, weights, idx)
            for idx in np.ndindex(weights.shape)
        )
    assert embedding_grads[:, 0].tolist() == [
        _numerical_gradient(loss, network.embeddings, (row, 0)) for row in used_ids
    ]


def test_factorization_machine_pairwise_score_and_gradients():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(np.array([0.3]), rng.normal(0, 0.5, (9, 4)))
    features = SparseFeatures(
        np.array([0, 3, 4, 8, 3]), rng.normal(size=5), np.array([0, 4, 5])
    )
    terms = model.table[features.ids[:4]] * features.values[:4, None]
    logit = (
        0.3 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    assert model.score(features)[0] == pytest.approx(1 / (1 + np.exp(-logit)))

    targets = np.array([1, 0])
    _, used_ids, grads = model.gradients(features, targets)

    def loss():
        return _log_loss(model.score(features), targets)

    for row, column in np.ndindex(grads.shape):
        assert grads[row, column] == _numerical_gradient(
            loss, model.table, (used_ids[row], column)
        )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n % 50, "x" * 100) for n in range(80)]).select(
        "doc_id", "text"
    )
    labels_df = clean_labels(
        labels(spark, [(None, 1), (1, None), *((n, n % 2) for n in range(99))])
    )
    assert sample_labelled_docs(docs, labels_df, SampleLimits(rows=30)).count() == 30
    limits = SampleLimits(rows=30, text_bytes=1000)
    samples = [
        sample_labelled_docs(df, labels_df, limits).toArrow()
        for df in (docs, docs.repartition(5))
    ]
    assert len(samples[0]) == 10 and samples[0] == samples[1]


def test_calibrates_threshold_per_language(spark):
    cases = [
        ("calm", 0.25, 1),
        ("calm", 0.1, 0),
        ("harsh", 0.7, 0),
        ("harsh", 0.95, 1),
    ] * 9
    cases += [("rare", 0.9, 0)]
    scores = [(n, lang, score) for n, (lang, score, _) in enumerate(cases)]
    scores = table(
        spark, scores, doc_id=pa.int64(), lang=pa.string(), score=pa.float64()
    )
    labels_df = labels(spark, [(n, case[2]) for n, case in enumerate(cases)])
    thresholds = rows_of(calibrate_thresholds(scores, labels_df))
    assert thresholds == [("calm", 0.25), ("harsh", 0.71), ("rare", 0.5)]


def test_toxicity_classifier_handles_edge_cases(spark, at_scale):
    train_rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(100, 400)
    ]
    labels_df = labels(
        spark, [(1, None), *((n, int(n % 5 == 0)) for n, _ in train_rows)]
    )
    network = fit_toxicity(documents(spark, train_rows), labels_df)
    long_text = prose(0, 400_000)
    clean_rows = [
        (None, prose(1), "en"),
        (1, None, None),
        (2, "", "xx"),
        (3, long_text, "en"),
    ]
    toxic_rows = [
        (3, f"{long_text} GROBNIK, snarfle", "en"),
        (4, make_toxic_text(4), None),
    ]
    toxic_rows += [(5, make_toxic_text(4), "en")] * 2
    docs = documents(spark, clean_rows + toxic_rows)
    scored = (
        score_toxicity(docs, network, labels_df).orderBy("doc_id", "score").collect()
    )
    assert [row.rejected for row in scored] == [False] * 4 + [True] * 4
    assert scored[1].score == scored[2].score and scored[5].score == pytest.approx(
        scored[7].score
    )
    filtered_df = drop_toxic(docs, network, labels_df)
    assert filtered_df.dtypes == docs.dtypes
    assert rows_of(filtered_df.select("doc_id", "text", "lang")) == clean_rows


def test_quality_classifier_handles_edge_cases(spark):
    train_rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else prose(n))
        for n in range(100, 400)
    ]
    labels_df = labels(
        spark, [(1, None), *((n, int(n % 5 != 0)) for n, _ in train_rows)]
    )
    model = fit_quality(documents(spark, train_rows), labels_df)
    good_rows = [(None, prose(1)), (2, prose(2)), (2, prose(2))]
    bad_rows = [
        (3, make_low_quality_text(3)),
        (4, make_low_quality_text(4)),
        (5, "spam " * 600_000),
    ]
    docs = documents(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs, model, 0.3)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in physical_plan(
        filtered_df
    )
    assert rows_of(filtered_df.select("doc_id", "text")) == good_rows
    [(_, null_score), (_, empty_score)] = score_quality(
        documents(spark, [(1, None), (2, "")]), model
    ).collect()
    assert 0 <= null_score == empty_score <= 1


def test_quality_model_learns_metadata_and_text_feature_interactions(spark):
    """Pipe-delimited text is good for one source and bad for another; no linear model fits that."""
    kinds = ["table", "table", None, None] * 100
    rows = [
        (n, make_low_quality_text(3 * n) if n % 2 else prose(n), kind)
        for n, kind in enumerate(kinds)
    ]
    is_good = [int((n % 2 == 1) == (n % 4 < 2)) for n in range(400)]
    docs = documents(spark, rows).withColumnRenamed("lang", "kind")
    model = fit_quality(
        docs, labels(spark, enumerate(is_good[:300])), metadata=["kind"]
    )
    assert [
        int(score > 0.5) for _, score in rows_of(score_quality(docs, model))
    ] == is_good


def test_models_fit_on_empty_input_reject_nothing(spark):
    empty_docs = documents(spark, [])
    empty_labels = labels(spark, [])
    single_doc = documents(spark, [(1, "a")])
    network = fit_toxicity(empty_docs, empty_labels)
    model = fit_quality(empty_docs, empty_labels)
    assert score_toxicity(empty_docs, network, empty_labels).isEmpty()
    assert score_quality(empty_docs, model).isEmpty()
    assert (
        drop_low_quality(
            drop_toxic(single_doc, network, empty_labels), model, 0.3
        ).count()
        == 1
    )


def test_training_labels_exclude_held_out_set(spark, medium_dir):
    rows = read_rows(medium_dir, "labels", "doc_id", "toxic")
    expected = sorted(row for row in rows if zlib.crc32(str(row[0]).encode()) % 5)
    assert rows_of(jobs.read_training_labels(spark, medium_dir, "toxic")) == expected


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (jobs.toxicity_scores, "toxic", 0.5, 0.975),
        (jobs.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, large_dir, job, label, threshold, accuracy
):
    true_labels = dict(read_rows(large_dir, "labels", "doc_id", label))
    scored = job(spark, large_dir).collect()
    assert sorted(row[:1] for row in scored) == sorted(
        read_rows(large_dir, "documents", "doc_id")
    )
    assert all(row.predicted == (row.score >= threshold) for row in scored)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > accuracy
    )
