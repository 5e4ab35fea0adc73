"""Cross-log views for on-call engineers: the latest run summary and the daily alert digest."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, desc, lit, max_by, struct

from tablewatch.functions.clock import within_days
from tablewatch.logs.statuses import CHECKSUM, FAILED, ROWCOUNT
from tablewatch.monitoring.checks import (
    is_failed_checksum,
    is_failed_row_count,
    is_check_type,
)
from tablewatch.monitoring.copies import copy_count, status_count_aggs
from tablewatch.operators.stacking import union_by_name

_COPY_METRICS = (
    "rows_copied",
    "data_written_mb",
    "duration_seconds",
    "throughput_mbps",
)
_CHECK_METRICS = ("source_rows", "bronze_rows", "source_sum", "bronze_sum", "is_match")


def summarize_latest_run(copy_log: DataFrame, validation_log: DataFrame) -> DataFrame:
    """Summarise the run with the latest copy in four dashboard panels: totals, copies, row counts and checksums."""
    latest_run_id = (
        copy_log.orderBy(desc("created_at"), desc("log_id"))
        .select("run_id")
        .limit(1)
        .scalar()
    )
    run_copies_df = copy_log.filter(col("run_id") == latest_run_id)
    run_checks_df = validation_log.filter(
        (col("run_id") == latest_run_id)
        & (is_check_type(ROWCOUNT) | is_check_type(CHECKSUM))
    )
    totals_df = run_copies_df.groupBy("run_id").agg(
        lit("run").alias("panel"),
        col("run_id").alias("item_id"),
        max_by("job_name", struct("created_at", "log_id")).alias("job_name"),
        F.max("created_at").alias("logged_at"),
        F.sum("rows_copied").alias("rows_copied"),
        F.sum("data_written_mb").alias("data_written_mb"),
        avg("throughput_mbps").alias("throughput_mbps"),
        copy_count(),
        *status_count_aggs(),
    )
    copy_items_df = run_copies_df.withColumnsRenamed(
        {"log_id": "item_id", "created_at": "logged_at"}
    )
    check_items_df = run_checks_df.withColumnsRenamed(
        {"check_id": "item_id", "checked_at": "logged_at", "check_type": "panel"}
    )
    return union_by_name(
        [totals_df, copy_items_df.withColumn("panel", lit("copy")), check_items_df]
    ).select(
        "panel",
        "item_id",
        "run_id",
        "job_name",
        "logged_at",
        "table_name",
        "column_name",
        "status",
        *_COPY_METRICS,
        "copies",
        "succeeded",
        "failed",
        *_CHECK_METRICS,
    )


def build_alert_digest(
    copy_log: DataFrame,
    validation_log: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    days: int = 1,
) -> DataFrame:
    """Aggregate recent failed copies, checks and loads into one row per alert type and table."""

    def select_incidents(
        df: DataFrame,
        alert_prefix: Column,
        table_col: str,
        timestamp_col: str,
        run_id: Column,
    ) -> DataFrame:
        return df.filter(within_days(timestamp_col, as_of, days)).select(
            concat(alert_prefix, lit("_failed")).alias("alert_type"),
            col(table_col).alias("table_name"),
            col(timestamp_col).alias("time"),
            run_id.alias("run_id"),
        )

    failed_copies_df = copy_log.filter(col("status") == FAILED)
    failed_checks_df = validation_log.filter(
        is_failed_row_count() | is_failed_checksum()
    )
    failed_loads_df = registry.filter(col("load_status") == FAILED)
    incidents_df = union_by_name(
        [
            select_incidents(
                failed_copies_df, lit("copy"), "table_name", "created_at", col("run_id")
            ),
            select_incidents(
                failed_checks_df,
                col("check_type"),
                "table_name",
                "checked_at",
                col("run_id"),
            ),
            select_incidents(
                failed_loads_df, lit("load"), "source_table", "last_load_at", lit(None)
            ),
        ]
    )
    return incidents_df.groupBy("alert_type", "table_name").agg(
        count("*").alias("incidents"),
        F.min("time").alias("first_at"),
        F.max("time").alias("last_at"),
        F.max(struct("time", "run_id"))["run_id"].alias("last_run_id"),
    )
