"""Jobs that create, populate and archive the logs, reading from a data directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewatch.concurrency import run_in_parallel
from tablewatch.logs import control, copy_metrics
from tablewatch.logs.retention import RetainedLog
from tablewatch.operators.stacking import union_by_name
from tablewatch.settings import AS_OF
from tablewatch.sources.folder import read_table
from tablewatch.sources.warehouse import Warehouse


def control_tables_setup(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the four control tables, backfill them from the existing logs and return their column profiles."""
    read_source = partial(read_table, spark, data_dir)
    return control.create_control_tables(
        Warehouse(spark, warehouse_dir),
        read_source("copy_log"),
        read_source("validation_log"),
    )


def log_copy_metrics(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the copies reported by the scheduler to the copy log, and return the newly added rows."""
    log_df = copy_metrics.copy_log_rows(
        copy_metrics.reported_copies(read_table(spark, data_dir, "activity_events"))
    )
    return control.ControlLog(
        Warehouse(spark, warehouse_dir), control.COPY_ACTIVITY
    ).append_unseen(log_df)


def log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    logs: Sequence[str] = ("copy_log", "validation_log"),
    as_of: datetime = AS_OF,
    days: int = 90,
) -> DataFrame:
    """Archive log rows older than the retention period, and return the storage location of every row.

    ``logs`` may name control tables or the data directory's two logs, which are imported into the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def apply_retention(name: str) -> DataFrame:
        if name in control.CONTROL_TABLES:
            active_table = control.ControlLog(warehouse, name).table
        else:
            active_table = warehouse.table(
                "logs", name, initial=read_table(spark, data_dir, name)
            )
        columns = (
            ("log_id", "created_at")
            if "log_id" in active_table.read().columns
            else ("check_id", "checked_at")
        )
        retained_log = RetainedLog(warehouse, name, active_table, *columns)
        retained_log.retain(as_of, days)
        return retained_log.whereabouts()

    return union_by_name(run_in_parallel(spark, apply_retention, logs))
