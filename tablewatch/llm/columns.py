"""Text column expressions, and helpers to pass input columns through an operator unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from tablewatch.functions import ColumnOrName

ROW = "row"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def text_hash(text: ColumnOrName = "text") -> Column:
    """Return a cheap hash of the text, used to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty(text))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` deterministic folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all columns into one struct, so their names cannot collide with an operator's internal columns."""
    return struct("*").alias(ROW)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns followed by ``result_cols``, which replace packed columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(ROW)[name].alias(name) for name in passthrough_cols), *result_cols
    )
