"""Partitioning strategies for stored tables, as SQL expressions that compute each row's partition value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, percentile_approx
from pyspark.sql.types import IntegralType

from tablewatch.settings import get_rows_per_task
from tablewatch.sources.stored import Partitioning

# Maximum initial number of key ranges, each with any number of files. A table can grow to four times as many ranges.
_MAX_KEY_RANGES = 1024


def partition_by_month(time_column: str) -> str:
    return f"year(`{time_column}`) * 100 + month(`{time_column}`)"


def partition_by_key_range(*keys: str) -> Partitioning:
    """Partition into equal-width ranges of the first integer key, sized from the data being written.

    IDs increase over time and old records rarely change, so an incremental batch touches few ranges. Falls back to
    hash partitioning if there is no integer key, and to no partitioning if any key column is missing.
    """

    def build_partition_expr(df: DataFrame) -> str | None:
        if not keys or not set(keys) <= set(df.columns):
            return None
        range_key = next(
            (key for key in keys if isinstance(df.schema[key].dataType, IntegralType)),
            None,
        )
        # Use percentiles so that outlier IDs do not inflate the range width.
        bounds_expr = (
            percentile_approx(range_key, [0.01, 0.99], 200) if range_key else lit(None)
        )
        row_count, bounds = df.agg(count("*"), bounds_expr).first()
        num_partitions = min(
            _MAX_KEY_RANGES,
            math.ceil((row_count + 1) / get_rows_per_task(df.sparkSession)),
        )
        if bounds is None:
            return f"pmod(hash({', '.join(f'string(`{key}`)' for key in keys)}), {num_partitions})"
        width = max(
            (bounds[1] - bounds[0]) // num_partitions + 1,
            get_rows_per_task(df.sparkSession),
        )
        return f"least({4 * _MAX_KEY_RANGES}, greatest(-1, floor((double(`{range_key}`) - ({bounds[0]})) / {width})))"

    return build_partition_expr
