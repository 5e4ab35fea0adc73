"""Corpus loaders and settings shared by the jobs and the pipeline."""

import os
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tablewatch.llm.bpe import MAX_CACHE_CHARS, Vocabulary
from tablewatch.llm.columns import in_fold
from tablewatch.llm.toxicity import ToxicityModel, fit_toxicity
from tablewatch.sources.folder import table_path

# Source weights cycle through 5, 2 and 1. The total budget is 1.5x the corpus, with at most two epochs per source.
MIX_CONFIG = MappingProxyType({"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2})
VOCABULARY_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def is_toxicity_holdout() -> Column:
    return in_fold(1, 3)


def is_language_holdout() -> Column:
    return in_fold(2, 4)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        documents(spark, data_dir),
        table(spark, data_dir, "labels").filter(~is_toxicity_holdout()),
    )


def load_vocabulary(
    path: str | None = None, memo_characters: int = MAX_CACHE_CHARS
) -> Vocabulary:
    """Load the vocabulary from ``path``, defaulting to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    return Vocabulary(
        path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), memo_characters
    )


def token_summary_columns() -> list[Column]:
    """Return the token count, plus SHA-256 digests for comparing ``token_ids`` and the ``decoded`` text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
