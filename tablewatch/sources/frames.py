"""Helpers for creating small DataFrames of run results and estimating sizes from query plan statistics."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as one result per table. Missing fields are null.

    Passing the rows as an Arrow table embeds them in the query plan, so no Python worker is needed to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for scans, and the worst case for joins and aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest input table in the query plan of ``df``."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
