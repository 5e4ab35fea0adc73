"""Union DataFrames to aggregate many tables in one job or compare two datasets without a join."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Recursively splitting the inputs in half keeps the query plan shallow for hundreds of DataFrames.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no frames to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )
