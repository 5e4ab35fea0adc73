"""Global ordering operators that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tablewatch.functions import ColumnOrName
from tablewatch.operators.joins import lookup
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.scratch import materialize


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1 as ``output_col``. ``order_by`` must break all ties.

    Range partitions are numbered in parallel, then offset by the row counts of the preceding partitions.
    Spark picks range boundaries by sampling, so the partitions are materialized before they are counted.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ordered",
    )
    offsets, preceding_rows = [], 0
    for partition_id, row_count, min_id in sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    ):
        offsets.append({"_range": partition_id, "_shift": preceding_rows + 1 - min_id})
        preceding_rows += row_count
    joined_df = lookup(
        partitioned_df,
        create_local_df(df.sparkSession, offsets, "_range int, _shift bigint"),
        ["_range"],
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def add_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key as ``output_col``, dropping each key's first row.

    Unlike ``lag``, this does not shuffle all rows of a key to one task. Null keys are grouped like any other value.
    """
    numbered_df = add_row_number(df, [*keys, *order_by], "_position")
    previous_df = numbered_df.select(
        (col("_position") + 1).alias("_position"),
        struct(*keys).alias("_key"),
        col(value_col).alias(output_col),
    )
    return (
        numbered_df.join(previous_df, "_position")
        .filter(struct(*keys) == col("_key"))
        .drop("_position", "_key")
    )
