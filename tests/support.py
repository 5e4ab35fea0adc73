"""Helpers for building small DataFrames and comparing results with reference SQL run on DuckDB."""

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.types import StructType

from tablewatch.sources.frames import create_local_df
from tablewatch.sources.schemas import TABLE_SCHEMAS
from tablewatch.sources.stored import StoredTable
from tablewatch.statements import read_job_sql


def create_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    return create_local_df(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def table(spark, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named platform table's schema, filling missing fields with nulls."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def inject_failure(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Return a DataFrame that fails when a task evaluates a row matching ``where`` (any row by default)."""
    should_fail = spark_partition_id() >= 0 if where is None else where
    return df.filter(assert_true(~should_fail, "made to fail").isNull())


@contextmanager
def stopped_before_publishing(stored: StoredTable) -> Iterator[None]:
    """Simulate a crash after the table's new files are written but before they are committed."""
    with patch.object(stored, "_publish", side_effect=ConnectionError), pytest.raises(
        ConnectionError
    ):
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(job: Callable, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a job's columns and rows match its reference SQL. Only partial SQL may omit columns."""
    columns, expected = run_sql(read_job_sql(job, partial=True), data_dir)
    assert [
        name for name in result_df.columns if name in columns or read_job_sql(job)
    ] == columns
    assert_same_rows(rows_of(result_df, *columns), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality. Values must match exactly, except for a float tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows) -> list[tuple]:
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(rows, key=sort_key)
