"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import duckdb

from tablewatch.sources.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# The operators' internal and output column names, plus names that need quoting.
CLASHING_NAMES = (
    "row key size count node bucket digest text_sha256 winner place document origin copies target score "
    "serial value terms head spans found coded payload a.b"
).split()


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, which may omit trailing columns."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(partitions)


def create_docs_df(spark, texts):
    return create_df(spark, enumerate(texts))


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CLASHING_NAMES)
    )


def generate_text(seed, num_words, vocab_size=3000):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(generate_word(rng.randrange(vocab_size)) for _ in range(num_words))


def generate_word(word_id):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[(int(digit) + i) % 5]
        for i, digit in enumerate(str(word_id))
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n", "en", None),
        (None, generate_text(1, 30), "en", "a"),
        (None, None, None, None),
        (4, generate_text(2, 40), "de", "b"),
        (4, generate_text(2, 40), "de", "b"),
        (5, generate_text(3, 40), None, "b"),
        (5, generate_text(4, 40), "en", "a"),
        (6, generate_text(5, 160_000), "en", "a"),
        (7, "x" * 30_000, "en", "c"),
        (-8, "İstanbul ΟΔΟΣ é 😀 日本語 \x00 12\x1c34", "de", "ü"),
        (2**63 - 1, generate_text(1, 30), "en", "c"),
    ]


def bag(rows, *columns):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def query_duckdb_multiset(sql, data_dir):
    """Run a DuckDB query on the corpus in ``data_dir`` and return its column names and a multiset of its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())
