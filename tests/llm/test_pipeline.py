"""Test the pipeline end to end on a synthetic corpus with documents for each stage to remove."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_words,
    make_toxic_text,
    make_low_quality_text,
    labels,
    prose,
)
from tests.support import Stopped, stop_before_finishing

CLEAN_DOCS = {n: prose(n) for n in range(200)}
TOXIC_DOCS = {n: make_toxic_text(n) for n in range(200, 260)}
LOW_QUALITY_DOCS = {n: make_low_quality_text(n) for n in range(260, 320)}
EXACT_DUPLICATES = {-1: CLEAN_DOCS[1], -2: CLEAN_DOCS[1]}
NEAR_DUPLICATES = {400: replace_words(CLEAN_DOCS[2], 0, 1), 401: CLEAN_DOCS[3] + " "}


def _write(spark, data_dir, texts):
    documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = labels(
        spark,
        [
            (n, 2 * (n in TOXIC_DOCS) + (n not in LOW_QUALITY_DOCS))
            for n in texts
            if n % 7
        ],
    )
    labels_df = labels_df.selectExpr(
        "doc_id", "label % 2 AS quality", "INT(label > 1) AS toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_resumes_after_interruption_and_each_stage_removes_expected_docs(
    spark, tmp_path
):
    remaining = (
        CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    )
    data_dir = _write(spark, tmp_path, remaining)
    output_dir = tmp_path / "output"
    with stop_before_finishing("output/quality"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    first_run_files = sorted((output_dir / "toxicity").iterdir())
    packed_df = corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert sorted((output_dir / "toxicity").iterdir()) == first_run_files

    for (name, _), removed in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, LOW_QUALITY_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES],
    ):
        remaining = {n: text for n, text in remaining.items() if n not in removed}
        stage_df = spark.read.parquet(str(output_dir / name))
        assert stage_df.dtypes == documents(spark, []).dtypes
        assert sorted(row[:2] for row in stage_df.collect()) == sorted(
            remaining.items()
        )
    assert sorted(row.doc_id for row in packed_df.collect()) == list(CLEAN_DOCS)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, {})).isEmpty()
