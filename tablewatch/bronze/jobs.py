"""Bronze layer jobs for a data directory. Dates use ``yyyyMMdd``; an empty string defaults to the ``as_of`` date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewatch.bronze import copying
from tablewatch.bronze.store import BronzeStore, snapshot_day
from tablewatch.operators.joins import lookup
from tablewatch.settings import AS_OF, MANUAL_RUN
from tablewatch.sources.folder import folder_source
from tablewatch.sources.schemas import ERP_TABLES
from tablewatch.sources.warehouse import Warehouse
from tablewatch.validation.gates import check_row_counts


def bronze_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = (*ERP_TABLES, "ledger_export"),
    run_id: str = MANUAL_RUN,
    snapshot_date: str = "",
    as_of: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Copy the tables into a dated bronze snapshot, log each copy, then validate and log the row counts.

    ``run_passed`` indicates whether all tables passed. With ``strict``, a failed run raises after logging completes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    day = snapshot_day(snapshot_date, as_of)
    source = folder_source(spark, data_dir)
    bronze = BronzeStore(warehouse)
    copy_results = copying.copy_tables(source, bronze, tables, day, run_id, as_of)
    validation = check_row_counts(
        warehouse, source, bronze.source(day), tables, run_id, as_of
    )
    checks = validation.conclude(strict).select(
        "table_name", "bronze_rows", col("status").alias("validation_status")
    )
    return lookup(copy_results, checks, ["table_name"]).select(
        "table_name",
        "target_path",
        "status",
        "rows_read",
        "rows_copied",
        "data_written_mb",
        "duration_seconds",
        "error_message",
        "bronze_rows",
        "validation_status",
        lit(validation.passed).alias("run_passed"),
    )


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str],
    snapshot_dates: Sequence[str],
    warehouse_dir: str,
) -> DataFrame:
    """Backfill snapshots for past dates from the history tables and return the full bronze inventory."""
    bronze = BronzeStore(Warehouse(spark, warehouse_dir))
    days = [snapshot_day(date_str, AS_OF) for date_str in snapshot_dates]
    copying.backfill(folder_source(spark, data_dir), bronze, tables, days)
    return bronze.take_inventory()


def bronze_inventory(
    spark: SparkSession, warehouse_dir: str, *, by_file: bool = False
) -> DataFrame:
    """Report the bronze layer's row counts, file counts and sizes per date and table, or per file."""
    bronze = BronzeStore(Warehouse(spark, warehouse_dir))
    inventory = bronze.take_inventory()
    return bronze.file_list.read() if by_file else inventory
