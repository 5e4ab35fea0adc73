"""Column completeness profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, trim

from tablewatch.operators.stacking import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and blank strings (empty or only spaces) per table and column, scanning each table once."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = [count(name) for name in df.columns]
    blank_counts = [
        count_if(trim(name) == "") if dtype == "string" else lit(0)
        for name, dtype in df.dtypes
    ]
    totals = df.agg(
        count("*").alias("row_count"),
        array(*non_null_counts).alias("filled"),
        array(*blank_counts).alias("blank"),
    )
    position = col("position")
    return totals.select(
        "*", posexplode(lit(df.columns)).alias("position", "column_name")
    ).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        (col("row_count") - col("filled")[position]).alias("null_count"),
        col("blank")[position].cast("bigint").alias("blank_count"),
    )
