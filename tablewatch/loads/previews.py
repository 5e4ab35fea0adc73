"""Dry-run previews of a merge. Nothing is written."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.functions.keys import has_non_null_key
from tablewatch.loads.incremental import changed_since
from tablewatch.operators.stacking import union_by_name


def find_duplicate_keys(
    changes_df: DataFrame, keys: Sequence[str], version_column: str, time_column: str
) -> DataFrame:
    """Return the duplicate keys in a batch. A single version indicates redelivery; several indicate real changes."""
    return (
        changes_df.groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct(version_column).alias("version_count"),
            F.min(time_column).alias("first_modified"),
            F.max(time_column).alias("last_modified"),
        )
        .filter(col("row_count") > 1)
    )


def preview_merge_counts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    watermarks: Sequence[datetime],
) -> DataFrame:
    """Count, per watermark, the rows a merge that quarantines duplicate keys would reject, insert, update or keep.

    All watermarks share a single shuffle of the keys; the tables are never joined.
    """

    def sum_if(row_count: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    def build_counts(index: int, watermark: datetime) -> Column:
        batch_count = col(f"sliced_{index}")
        target_count = col("held")
        is_update = has_non_null_key(keys) & (batch_count == 1) & (target_count > 0)
        is_rejected = has_non_null_key(keys) & (batch_count > 1)
        return struct(
            timestamp_ntz_lit(watermark).alias("old_mark"),
            sum_if(batch_count, lit(True)).alias("slice_rows"),
            sum_if(batch_count, is_rejected).alias("rejected"),
            sum_if(batch_count, ~is_rejected & ~is_update).alias("inserted"),
            sum_if(target_count, is_update).alias("updated"),
            sum_if(target_count, ~is_update).alias("kept"),
        )

    changes_df = source_df.filter(changed_since(time_column, min(watermarks))).select(
        *keys, col(time_column).alias("_changed_at")
    )
    key_counts_df = (
        union_by_name([changes_df, target_df.select(*keys)])
        .groupBy(*keys)
        .agg(
            count_if(col("_changed_at").isNull()).alias("held"),
            *[
                count_if(changed_since("_changed_at", watermark)).alias(
                    f"sliced_{index}"
                )
                for index, watermark in enumerate(watermarks)
            ],
        )
    )
    previews = array(
        *[build_counts(index, watermark) for index, watermark in enumerate(watermarks)]
    )
    return key_counts_df.agg(previews.alias("previews")).select(inline("previews"))
