"""Streaming jobs over a data directory in which each streamed table is a landing directory for new files.

Each call processes the files that arrived since the last call with the same ``warehouse_dir``, then stops. To
keep a stream running, call the job class's ``start`` method with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.history import VALIDITY_COLUMNS, filter_current
from tablewatch.sources.folder import read_table
from tablewatch.sources.warehouse import Warehouse
from tablewatch.streaming.base import read_file_stream
from tablewatch.streaming.changes import LedgerChanges
from tablewatch.streaming.copies import CopyMetrics, CopyValidation
from tablewatch.streaming.events import ArrivalLag, EventLog

FILES_PER_BATCH = 1000


def follow_ledger_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge inserts, updates and deletes from the ledger export into the ledger, regardless of arrival order."""
    ledger_df = filter_current(read_table(spark, data_dir, "ledger_lines")).drop(
        *VALIDITY_COLUMNS
    )
    job = LedgerChanges(Warehouse(spark, warehouse_dir), ledger_df)
    return job.catch_up(
        *_read_streams(spark, data_dir, files_per_batch, "ledger_export")
    )


def follow_events(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the at-least-once activity feed into an event log."""
    job = EventLog(Warehouse(spark, warehouse_dir))
    return job.catch_up(
        *_read_streams(spark, data_dir, files_per_batch, "activity_events")
    )


def follow_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the hourly arrival lag of events in the activity feed."""
    job = ArrivalLag(Warehouse(spark, warehouse_dir))
    return job.catch_up(
        *_read_streams(spark, data_dir, files_per_batch, "activity_events")
    )


def follow_copy_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate copy counts, failures, volume and throughput per hour and job."""
    job = CopyMetrics(Warehouse(spark, warehouse_dir))
    return job.catch_up(*_read_streams(spark, data_dir, files_per_batch, "copy_log"))


def follow_copy_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join incoming copies to incoming row-count checks and flag copies with no check within an hour."""
    job = CopyValidation(Warehouse(spark, warehouse_dir))
    return job.catch_up(
        *_read_streams(spark, data_dir, files_per_batch, "copy_log", "validation_log")
    )


def _read_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int, *tables: str
) -> list[DataFrame]:
    # The braces make the path a glob pattern, which Spark requires to stream a table that is a single file.
    return [
        read_file_stream(
            spark, f"{data_dir}/{{{table}}}.parquet", table, files_per_batch
        )
        for table in tables
    ]
