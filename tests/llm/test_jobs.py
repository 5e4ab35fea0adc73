"""Integration tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

import corpus_pipeline
from tablewatch.llm import corpus, jobs, stages
from tablewatch.sources.scratch import materialize
from tablewatch.statements import read_job_sql
from tests.llm.support import bag, query_duckdb_multiset


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.near_duplicates, jobs.archive_pages]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    result = job(spark, medium_dir)
    assert (result.columns, bag(result)) == query_duckdb_multiset(
        read_job_sql(job), medium_dir
    )


@pytest.mark.parametrize("job", [jobs.secret_findings, jobs.personal_data_findings])
def test_counts_and_digests_match_reported_spans(spark, medium_dir, job):
    result = job(spark, medium_dir)
    kinds = [name[2:] for name in result.columns if name.startswith("n_")]
    rows = result.collect()
    assert len(rows) == 1000 and any(row.spans for row in rows)
    for row in rows:
        span_counts = Counter(span.partition(":")[0] for span in row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in kinds] == [
            span_counts[kind] for kind in kinds
        ]
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


@pytest.mark.parametrize("job", [jobs.document_fingerprints, jobs.source_mix])
def test_disabling_broadcast_does_not_affect_results(
    spark, sample_dir, spread_out, monkeypatch, job
):
    baseline = bag(job(spark, sample_dir))
    monkeypatch.setattr(stages, "BROADCAST_BYTES", -1)
    assert bag(job(spark, sample_dir)) == baseline


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large_dir):
    scored = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    confusion_matrix = bag(
        scored.join(corpus.table(spark, large_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    # Label noise in this sample: 6% of texts labelled toxic contain no insult; 1% of clean texts contain one by chance.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.92
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.012
    )


def test_language_detection_accuracy_on_holdout(spark, medium_dir):
    holdout = jobs.document_languages(spark, medium_dir).filter("held_out")
    predictions = holdout.join(corpus.documents(spark, medium_dir), "doc_id")
    assert (
        predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    lang = when(corpus.is_language_holdout(), "xx").otherwise(col("lang"))
    toxic = when(corpus.is_toxicity_holdout(), 1 - col("toxic")).otherwise(col("toxic"))
    corpus.documents(spark, sample_dir).withColumn("lang", lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus.table(spark, sample_dir, "labels").withColumn("toxic", toxic).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for job in (jobs.toxicity_scores, jobs.document_languages):
        assert bag(job(spark, str(tmp_path))) == bag(job(spark, sample_dir))


def test_pipeline_applies_every_stage(spark, medium_dir):
    stage_dfs = [corpus.documents(spark, medium_dir)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir), name))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, non_toxic, exact_deduped, near_deduped, mixed = map(bag, stage_dfs)
    assert (
        raw > non_toxic > exact_deduped > near_deduped
        and set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 2
    )
    word_counts = [
        sum(len(row[1].split()) for row in rows.elements())
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.02)

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY_FILE))
    )
    expected = Counter()
    for (doc_id, text, *_), copies in mixed.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        ] = copies
    assert bag(corpus_pipeline.run(spark, medium_dir).drop("token_ids")) == expected


def test_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_docs, no_docs
):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, odd_docs, sample_dir)
        assert result.columns == odd_docs.columns and set() < set(bag(result)) <= set(
            bag(odd_docs)
        )
    assert bag(corpus_pipeline.encode(spark, odd_docs, sample_dir), "doc_id") == bag(
        odd_docs, "doc_id"
    )
    assert all(
        stage(spark, no_docs, sample_dir).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_stages_apply_defaults_without_overriding_session_settings(spark, configure):
    def run_stage_and_get_settings():
        corpus_pipeline.encode(
            spark, spark.sql("SELECT 1 AS doc_id, 'a text' AS text"), ""
        )
        return {
            key: spark.conf.get(key, None)
            for key in corpus_pipeline.LOW_MEMORY_SETTINGS
        }

    batch_size_key, vectored_io_key = corpus_pipeline.LOW_MEMORY_SETTINGS
    spark.conf.unset(batch_size_key)
    spark.conf.unset(vectored_io_key)
    assert run_stage_and_get_settings() == corpus_pipeline.LOW_MEMORY_SETTINGS
    spark.conf.unset(vectored_io_key)
    configure({batch_size_key: "4096", f"spark.hadoop.{vectored_io_key}": "true"})
    assert run_stage_and_get_settings() == {
        batch_size_key: "4096",
        vectored_io_key: None,
    }
