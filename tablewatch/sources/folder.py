"""Read tables from a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tablewatch.sources import Source, UnknownTableError
from tablewatch.sources.filesystem import FileSystem, child_path
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return child_path(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystem(spark, data_dir).exists(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of the given platform table."""
    return create_local_df(spark, [], TABLE_SCHEMAS[name])


def folder_source(
    spark: SparkSession, data_dir: str, tables: Collection[str] | None = None
) -> Source:
    """Return a source that reads from ``data_dir`` with inferred schemas, optionally restricted to ``tables``.

    Intended for jobs that take table names from configuration and must preserve newly added columns.
    """

    def read(name: str) -> DataFrame:
        path = table_path(data_dir, name)
        if (tables is not None and name not in tables) or not has_table(
            spark, data_dir, name
        ):
            raise UnknownTableError(f"the source has no table {name!r}")
        return spark.read.parquet(path)

    return read
