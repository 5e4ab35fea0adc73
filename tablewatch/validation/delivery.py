"""Validate a dated directory of plain Parquet written by an external tool. The directory is never modified."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import cache

from pyspark.sql.functions import col, lit, when

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.logs.statuses import FAIL, PASS
from tablewatch.operators.joins import lookup
from tablewatch.sources import Source
from tablewatch.sources.filesystem import FileSystem
from tablewatch.sources.folder import folder_source
from tablewatch.sources.warehouse import Warehouse
from tablewatch.validation.gates import TOLERANCE, Verdict, check_row_counts, check_sums


def check_delivery(
    warehouse: Warehouse,
    source: Source,
    delivery_dir: str,
    tables: Sequence[str],
    sum_column_by_table: Mapping[str, str],
    run_id: str,
    as_of: datetime,
    tolerance: Decimal = TOLERANCE,
) -> Verdict:
    """Compare each ``<table>.parquet`` in ``delivery_dir`` with the full source table, and log counts, totals and files.

    A table passes if its row count matches, as well as the total of its ``sum_column_by_table`` column, if any. A missing
    or unreadable table is reported as ``Error`` with both counts 0, and the remaining tables are still checked.
    """
    delivered_tables = _log_delivered_files(warehouse, delivery_dir, run_id, as_of)
    source = cache(source)
    delivery_source = cache(folder_source(warehouse.spark, delivery_dir))
    checksum_columns = {
        table: [sum_column_by_table[table]]
        for table in tables
        if table in sum_column_by_table
    }
    counts_df = check_row_counts(
        warehouse, source, delivery_source, tables, run_id, as_of
    ).report
    checksums_df = check_sums(
        warehouse, source, delivery_source, checksum_columns, run_id, as_of, tolerance
    ).report

    totals_df = checksums_df.select(
        "table_name", "source_sum", "bronze_sum", col("is_match").alias("sums_match")
    )
    report_df = lookup(counts_df, totals_df, ["table_name"]).select(
        "table_name",
        col("table_name").isin(delivered_tables).alias("delivered"),
        "source_rows",
        "bronze_rows",
        "source_sum",
        "bronze_sum",
        when(col("is_match") & ~col("sums_match"), FAIL)
        .otherwise(col("status"))
        .alias("status"),
    )
    failed_tables = sorted(
        name
        for (name,) in report_df.filter(col("status") != PASS)
        .select("table_name")
        .collect()
    )
    return Verdict(
        report_df.withColumn("run_passed", lit(not failed_tables)), failed_tables
    )


def _log_delivered_files(
    warehouse: Warehouse, delivery_dir: str, run_id: str, as_of: datetime
) -> list[str]:
    """Log each file's path and size without reading its contents, and return the names of the delivered tables."""
    names = FileSystem(warehouse.spark, delivery_dir).names("[^._]*.parquet")
    if names:
        files_df = warehouse.spark.read.load(
            delivery_dir, "binaryFile", recursiveFileLookup=True
        )
        audit_columns = [
            lit(run_id).alias("run_id"),
            timestamp_ntz_lit(as_of).alias("checked_at"),
        ]
        warehouse.table("control", "delivered_files").append(
            files_df.select(*audit_columns, "path", "length")
        )
    return [name.removesuffix(".parquet") for name in names]
