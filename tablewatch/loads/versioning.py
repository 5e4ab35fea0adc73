"""Merge a full snapshot into a slowly changing dimension (SCD) Type 2 history table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.operators.history import VALIDITY_COLUMNS, filter_current
from tablewatch.operators.joins import lookup
from tablewatch.sources.partitioning import partition_by_key_range
from tablewatch.sources.scratch import materialize
from tablewatch.sources.stored import StoredTable
from tablewatch.sources.warehouse import Warehouse


def open_ledger_history(warehouse: Warehouse, initial: DataFrame) -> StoredTable:
    """Open the warehouse's ledger history table, range-partitioned by record id."""
    return warehouse.table(
        "history",
        "ledger_lines",
        initial=initial,
        partition_by=partition_by_key_range("rec_id"),
    )


def diff_snapshot(history: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the current history and the snapshot, with ``is_new`` true for snapshot rows.

    Grouping by all value columns compares them exactly and avoids skew by spreading hot keys across tasks.
    """
    value_columns = [name for name in history.columns if name not in VALIDITY_COLUMNS]
    current_df = filter_current(history).select(
        *value_columns, lit(False).alias("is_new")
    )
    combined_df = current_df.unionByName(
        snapshot_df.select(*value_columns, lit(True).alias("is_new"))
    )
    grouped_df = combined_df.groupBy(*value_columns).agg(
        F.min("is_new").alias("is_new"), F.max("is_new").alias("_in_records")
    )
    return grouped_df.filter(col("is_new") == col("_in_records")).drop("_in_records")


def merge_scd2_snapshot(
    history: StoredTable, snapshot_df: DataFrame, snapshot_time: datetime
) -> None:
    """Merge ``snapshot_df`` (one row per key) into ``history`` as the current versions at ``snapshot_time``.

    Current rows that changed or are missing from the snapshot are expired. Snapshot rows with no identical
    current row are inserted as new versions. Unchanged partitions are not rewritten, and the merge is
    idempotent.
    """
    changes_df = materialize(
        diff_snapshot(history.read(), snapshot_df), "history-changes"
    )
    expired_df = changes_df.filter(~col("is_new"))
    new_versions_df = changes_df.filter(col("is_new")).withColumns(
        {
            "valid_from": timestamp_ntz_lit(snapshot_time),
            "valid_to": timestamp_ntz_lit(None),
        }
    )
    value_columns = changes_df.drop("is_new").columns

    def apply_changes(df: DataFrame) -> DataFrame:
        joined_df = lookup(df, expired_df, value_columns, nulls_match=True)
        valid_to = coalesce(
            "valid_to",
            when(col("is_new").isNotNull(), timestamp_ntz_lit(snapshot_time)),
        )
        return (
            joined_df.withColumn("valid_to", valid_to)
            .unionByName(new_versions_df)
            .drop("is_new")
        )

    history.rewrite(apply_changes, changes_df, on=value_columns)
