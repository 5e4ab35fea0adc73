"""Validation jobs over a data directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewatch.bronze.store import DAY_FORMAT, BronzeStore, snapshot_day
from tablewatch.operators.history import (
    VALIDITY_COLUMNS,
    filter_current,
    make_current_source,
)
from tablewatch.settings import AS_OF, LEDGER_WATERMARK, MANUAL_RUN
from tablewatch.sources.filesystem import child_path
from tablewatch.sources.folder import folder_source, read_table
from tablewatch.sources.schemas import AMOUNT_COLUMNS, ERP_TABLES
from tablewatch.sources.stored import read_location
from tablewatch.sources.warehouse import Warehouse
from tablewatch.validation import (
    delivery,
    drift,
    gates,
    layers,
    reconciliation,
    rules,
    scores,
)

BUSINESS_TABLES = ("ledger_lines", "journal_entries", "hour_trans")


def row_count_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    tables: Sequence[str] = ERP_TABLES,
    run_id: str = MANUAL_RUN,
    snapshot_date: str = "",
    as_of: datetime = AS_OF,
    strict: bool = True,
) -> DataFrame:
    """Compare the row counts of a dated bronze snapshot with the live source, log them and gate the run."""
    warehouse = Warehouse(spark, warehouse_dir)
    source = make_current_source(folder_source(spark, data_dir))
    bronze = BronzeStore(warehouse).source(snapshot_day(snapshot_date, as_of))
    return gates.check_row_counts(
        warehouse, source, bronze, tables, run_id, as_of
    ).conclude(strict)


def checksum_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    columns: Mapping[str, Sequence[str]] = AMOUNT_COLUMNS,
    tolerance: Decimal = gates.TOLERANCE,
    run_id: str = MANUAL_RUN,
    snapshot_date: str = "",
    as_of: datetime = AS_OF,
    strict: bool = True,
) -> DataFrame:
    """Compare the amount and quantity totals of a dated bronze snapshot with the live source, and gate the run."""
    warehouse = Warehouse(spark, warehouse_dir)
    source = make_current_source(folder_source(spark, data_dir))
    bronze = BronzeStore(warehouse).source(snapshot_day(snapshot_date, as_of))
    return gates.check_sums(
        warehouse, source, bronze, columns, run_id, as_of, tolerance
    ).conclude(strict)


def delivery_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    bronze_dir: str,
    tables: Sequence[str],
    as_of: datetime,
    summed: Mapping[str, str] | None = None,
    tolerance: Decimal = gates.TOLERANCE,
    warehouse_dir: str | None = None,
    run_id: str = MANUAL_RUN,
    snapshot_date: str = "",
    strict: bool = True,
) -> DataFrame:
    """Validate the tables that an external tool delivered as ``<bronze_dir>/<yyyyMMdd>/<table>.parquet``.

    ``summed`` maps table names to a column whose total must also match, such as ``{"hour_trans": "qty"}``.
    """
    delivery_dir = child_path(
        bronze_dir, f"{snapshot_day(snapshot_date, as_of):{DAY_FORMAT}}"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    source = folder_source(spark, data_dir)
    result = delivery.check_delivery(
        warehouse, source, delivery_dir, tables, summed or {}, run_id, as_of, tolerance
    )
    return result.conclude(strict)


def compare_layers(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    table: str,
    bronze: str,
    silver: str,
    gold: str,
    as_of: datetime,
    summed: str | None = None,
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Compare row counts and ``summed`` column totals across three layer paths, and log them under ``table``."""
    layer_sources = [
        {table: read_location(spark, path)}.get for path in (bronze, silver, gold)
    ]
    layer_counts = layers.compute_stored_layer_counts(
        *layer_sources, [table], {table: summed} if summed else None
    )
    return layers.log_layer_counts(
        Warehouse(spark, warehouse_dir), layer_counts, run_id, as_of
    )


def stored_layers_validation(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    silver_dir: str,
    gold_dir: str,
    tables: Sequence[str],
    as_of: datetime,
    snapshot_date: str = "",
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Compare and log the row counts of a day's bronze snapshots and the tables in the silver and gold directories."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = BronzeStore(warehouse).source(snapshot_day(snapshot_date, as_of))
    silver = folder_source(spark, silver_dir)
    gold = folder_source(spark, gold_dir)
    return layers.log_layer_counts(
        warehouse,
        layers.compute_stored_layer_counts(bronze, silver, gold, tables),
        run_id,
        as_of,
    )


def medallion_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str = MANUAL_RUN,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare each finance table's row counts across the bronze, silver and gold layers, and log them."""
    bronze = make_current_source(partial(read_table, spark, data_dir))
    layer_counts = layers.compute_derived_layer_counts(
        bronze, layers.build_finance_gold_rules(bronze)
    )
    return layers.log_layer_counts(
        Warehouse(spark, warehouse_dir), layer_counts, run_id, as_of
    )


def delete_reconciliation(
    spark: SparkSession, data_dir: str, *, watermark: datetime = LEDGER_WATERMARK
) -> DataFrame:
    """Find ledger lines that were deleted at the source, and those that watermark-based loads will miss."""
    return reconciliation.find_missed_deletes_and_inserts(
        *_export_and_ledger(spark, data_dir), watermark
    )


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every posting key from source to gold, and report where it is missing or orphaned."""
    source = partial(read_table, spark, data_dir)
    return reconciliation.trace_keys(
        source("ledger_export"), source("ledger_lines"), source("journal_entries")
    )


def row_level_diff(
    spark: SparkSession, data_dir: str, *, watermark: datetime = LEDGER_WATERMARK
) -> DataFrame:
    """Find ledger lines that differ from their source row, and report whether the next load will fix them."""
    return reconciliation.find_mismatched_rows(
        *_export_and_ledger(spark, data_dir), watermark
    )


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between ledger and source totals by account and currency."""
    return reconciliation.compare_totals_by_account(
        *_export_and_ledger(spark, data_dir)
    )


def approximate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per account in the source and ledger, as a low-cost check between reconciliations."""
    return reconciliation.estimate_distinct_keys(*_export_and_ledger(spark, data_dir))


def quality_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_file: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the violations of each rule in a JSON file, and compare them with the expected count."""
    return rules.evaluate_rules(
        make_current_source(folder_source(spark, data_dir)),
        rules.read_rules(rules_file),
        as_of,
    )


def column_completeness(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = BUSINESS_TABLES
) -> DataFrame:
    """Profile the completeness of every column in the business tables."""
    return scores.compute_column_completeness(_current_tables(spark, data_dir, tables))


def quality_score_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = BUSINESS_TABLES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score each business table on completeness, checksums, freshness and consistency across layers."""
    validation_log_df = read_table(spark, data_dir, "validation_log")
    return scores.compute_weighted_scores(
        _current_tables(spark, data_dir, tables), validation_log_df, as_of
    )


def schema_drift(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect added, removed and modified source columns, and return the changes newly recorded in the schema history."""
    changes_df = drift.detect_schema_changes(
        read_table(spark, data_dir, "activity_events")
    )
    return drift.record_changes(
        Warehouse(spark, warehouse_dir).table("control", "schema_history"), changes_df
    )


def _export_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ledger_export"), filter_current(
        read_table(spark, data_dir, "ledger_lines")
    )


def _current_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        name: filter_current(read_table(spark, data_dir, name)).drop(*VALIDITY_COLUMNS)
        for name in table_names
    }
