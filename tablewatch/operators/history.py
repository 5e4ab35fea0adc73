"""Operators for SCD Type 2 history tables, versioned by ``valid_from`` and ``valid_to``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewatch.functions import ColumnOrName
from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.functions.numbers import is_true
from tablewatch.operators.joins import JoinOrigins, many_to_many_join
from tablewatch.sources import Source

VALIDITY_COLUMNS = ("valid_from", "valid_to")
RETIRED_COLUMN = "retired"


def filter_record_type(history: DataFrame, record_type: str) -> DataFrame:
    """Filter a table containing multiple record types to a single type."""
    return history.filter(col("record_type") == record_type)


def filter_current(history: DataFrame, record_type: str | None = None) -> DataFrame:
    """Return current record versions, optionally filtered by record type."""
    df = filter_record_type(history, record_type) if record_type else history
    return df.filter(col("valid_to").isNull())


def filter_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the record versions that were valid at ``as_of``."""
    not_expired = col("valid_to").isNull() | (
        col("valid_to") > timestamp_ntz_lit(as_of)
    )
    return history.filter((col("valid_from") <= timestamp_ntz_lit(as_of)) & not_expired)


def is_history_table(df: DataFrame) -> bool:
    return set(VALIDITY_COLUMNS) <= set(df.columns)


def get_current_rows(df: DataFrame) -> DataFrame:
    """Return the current rows of a history table, or all rows of an unversioned table."""
    return filter_current(df) if is_history_table(df) else df


def make_current_source(source: Source) -> Source:
    """Wrap a source so that ``get_current_rows`` is applied to every table."""
    return lambda name: get_current_rows(source(name))


def get_current_with_tombstones(
    history: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return ``keys`` and ``columns`` of current rows, plus one ``retired`` tombstone per key with expired versions.

    One tombstone is enough for a join to distinguish a deleted record from one that never existed, so join
    cost does not grow with the number of versions.
    """
    current_df = filter_current(history).select(
        *keys, *columns, lit(False).alias(RETIRED_COLUMN)
    )
    expired_keys = history.filter(col("valid_to").isNotNull()).select(*keys).distinct()
    return current_df.unionByName(
        expired_keys.withColumn(RETIRED_COLUMN, lit(True)), allowMissingColumns=True
    )


def join_versions(
    left: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    origins: JoinOrigins | None = None,
) -> DataFrame:
    """Left join to the output of ``get_current_with_tombstones``, marking a row retired if either side is retired."""
    joined_df = many_to_many_join(
        left,
        versions.withColumnRenamed(RETIRED_COLUMN, "_part_retired"),
        on,
        origins=origins,
    )
    left_retired = col(RETIRED_COLUMN) if RETIRED_COLUMN in left.columns else lit(False)
    return joined_df.withColumn(
        RETIRED_COLUMN, left_retired | is_true("_part_retired")
    ).drop("_part_retired")


def drop_retired(df: DataFrame) -> DataFrame:
    """Drop retired rows and the flag column after a chain of ``join_versions`` calls, keeping unmatched rows."""
    return df.filter(~col(RETIRED_COLUMN)).drop(RETIRED_COLUMN)
