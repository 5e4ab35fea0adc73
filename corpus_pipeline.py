"""From raw documents to token ids: drop toxic texts and copies, mix the sources, and encode what is left.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. Null text is treated as an empty string, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablewatch.llm import corpus
from tablewatch.llm.bpe import encode_and_decode
from tablewatch.llm.exact_dedup import drop_exact_duplicates
from tablewatch.llm.mixing import sample_mix
from tablewatch.llm.near_dedup import drop_near_duplicates
from tablewatch.llm.toxicity import drop_toxic
from tablewatch.session import build_session
from tablewatch.sources.scratch import materialize

# Limit executor off-heap memory that Spark neither tracks nor spills. These settings do not affect results.
LOW_MEMORY_SETTINGS = {
    # Each Arrow batch sent to Python is buffered several times, and Spark's default batch size is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 << 10),
    # With vectored I/O, each reader thread retains a buffer the size of a row group's entire text column.
    "parquet.hadoop.vectored.io.enabled": "false",
}
# Encoding runs last, after earlier shuffles have filled the executor heaps and left little off-heap headroom.
MAX_CACHE_CHARS = 1_000_000


def _apply_low_memory_settings(spark: SparkSession) -> None:
    """Apply any settings not already configured. They must stay set because stages return lazy DataFrames."""
    for key, value in LOW_MEMORY_SETTINGS.items():
        if not any(spark.conf.get(name, None) for name in (key, f"spark.hadoop.{key}")):
            spark.conf.set(key, value)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    _apply_low_memory_settings(spark)
    return drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ``doc_id`` (nulls last)."""
    _apply_low_memory_settings(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id`` (nulls last)."""
    _apply_low_memory_settings(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Null is treated as its own source."""
    _apply_low_memory_settings(spark)
    return sample_mix(docs, **corpus.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates. Return its id, ``token_ids``, token count, and token and text hashes."""
    _apply_low_memory_settings(spark)
    vocabulary = corpus.load_vocabulary(memo_characters=MAX_CACHE_CHARS)
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", *corpus.token_summary_columns(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
