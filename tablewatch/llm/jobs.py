"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables of a data directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from tablewatch.llm import corpus, personal_data, spans
from tablewatch.llm.bpe import encode_and_decode
from tablewatch.llm.exact_dedup import mark_exact_duplicates
from tablewatch.llm.fingerprints import build_lexicon, fingerprint_documents
from tablewatch.llm.language import fit_languages, identify_languages
from tablewatch.llm.mixing import mix_sources
from tablewatch.llm.near_dedup import mark_near_duplicates
from tablewatch.llm.secret_scan import GENERIC_RULES, scan_secrets
from tablewatch.llm.toxicity import THRESHOLD, score_toxicity
from tablewatch.llm.warc import read_records, write_archive
from tablewatch.sources.scratch import new_scratch_path


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the I-Match fingerprint of each document."""
    docs = corpus.documents(spark, data_dir)
    return fingerprint_documents(docs, build_lexicon(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials. Return counts and a digest of the generic rule matches, plus all spans."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    findings = scan_secrets(corpus.documents(spark, data_dir))
    return findings.select(
        "doc_id",
        *_span_report(spans.filter_by_kind("secrets", *kinds), col("secrets"), kinds),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document for toxicity. One third of the labels are held out for evaluation."""
    scored = score_toxicity(
        corpus.documents(spark, data_dir),
        corpus.train_toxicity_model(spark, data_dir),
        threshold,
    )
    return scored.select(
        "doc_id", corpus.is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII. Return counts and a digest of the rule-based matches, plus all spans."""
    findings = personal_data.find_personal_data(
        corpus.documents(spark, data_dir)
    ).documents
    return findings.select(
        "doc_id",
        *_span_report(col("rule_spans"), col("spans"), list(personal_data.KINDS)),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return mark_exact_duplicates(corpus.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mixed = mix_sources(
        corpus.documents(spark, data_dir), **corpus.MIX_CONFIG, seed=seed
    )
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenized = encode_and_decode(
        corpus.documents(spark, data_dir), corpus.load_vocabulary(vocabulary_file)
    )
    return tokenized.select("doc_id", *corpus.token_summary_columns())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates, and whether the document is kept."""
    return mark_near_duplicates(corpus.documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary language of each document. One quarter of the labels are held out for evaluation."""
    docs = corpus.documents(spark, data_dir)
    is_holdout = corpus.is_language_holdout()
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_holdout)))
    lang_spans = spans.format_spans("lang_spans").alias("lang_spans")
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", lang_spans
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write the pages to WARC files, and return the records read back through the index.

    Pages have no fetch timestamp, so records default to the Unix epoch unless ``captured_at`` is given.
    """
    index = write_archive(
        corpus.table(spark, data_dir, "pages"),
        archive_dir or new_scratch_path(spark, "warc"),
        captured_at,
    )
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _span_report(
    base_spans: Column, all_spans: Column, kinds: list[str]
) -> list[Column]:
    counts = [
        size(spans.filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]
