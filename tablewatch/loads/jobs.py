"""Load jobs that read from a data directory.

The first run initializes the warehouse from the directory's registry and tables. Later runs with the
same ``warehouse_dir`` resume from the stored state.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewatch.errors import JobFailed
from tablewatch.functions.clock import SENTINEL_DATETIME
from tablewatch.functions.keys import has_non_null_key, split_key_list
from tablewatch.functions.numbers import is_true
from tablewatch.loads import (
    audit,
    full,
    incremental,
    previews,
    sequence,
    versioning,
    watermarks,
)
from tablewatch.loads.incremental import changed_since
from tablewatch.loads.registry import RegistryEntry, Registry, build_load_queue
from tablewatch.loads.target import RepeatedKeyError, Repeats, Target
from tablewatch.operators.history import (
    VALIDITY_COLUMNS,
    filter_current,
    filter_as_of,
    make_current_source,
)
from tablewatch.operators.merge import (
    MERGE_ACTION_COLUMN,
    KEPT,
    get_latest_active_records,
)
from tablewatch.settings import AS_OF, LEDGER_WATERMARK, MANUAL_RUN
from tablewatch.sources.folder import folder_source, has_table, read_table
from tablewatch.sources.schemas import HISTORY_TABLES
from tablewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LATEST_VERSION = Repeats(latest_by="row_version")


def load_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime,
    source_schema: str = "erp",
    run_id: str = MANUAL_RUN,
    rest_minutes: int | None = None,
) -> DataFrame:
    """Incrementally load every active registered table, regardless of its name, and log each load.

    A newly registered table gets a full load. If ``rest_minutes`` is set, tables whose last load attempt falls
    within that interval are reported as ``not_due``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = folder_source(spark, data_dir)
    registry = _open_registry(warehouse, data_dir)
    return incremental.load_due(
        warehouse, registry, source, source_schema, as_of, run_id, rest_minutes
    )


def master_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    source_schema: str = "erp",
    tables: Sequence[str] = (*HISTORY_TABLES,),
) -> DataFrame:
    """Like ``load_changes``, but with the source limited to ``tables``. Other registered tables fail to load."""
    warehouse = Warehouse(spark, warehouse_dir)
    registry = _open_registry(warehouse, data_dir)
    source = folder_source(spark, data_dir, tables)
    return incremental.load_registered(
        warehouse, registry, source, source_schema, as_of
    )


def initial_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    source_schema: str = "erp",
    tables: Sequence[str] = (*HISTORY_TABLES,),
) -> DataFrame:
    """Overwrite the targets of the given registered tables with a full load and initialize their watermarks."""
    warehouse = Warehouse(spark, warehouse_dir)
    registry = _open_registry(warehouse, data_dir)
    entries = registry.entries(
        (col("source_schema") == source_schema) & col("source_table").isin(*tables)
    )
    return full.run_full_load(
        warehouse,
        registry,
        make_current_source(folder_source(spark, data_dir)),
        entries,
        as_of,
    )


def watermark_check_and_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    tables: Sequence[str] = (*HISTORY_TABLES, "ledger_export"),
) -> DataFrame:
    """Check each watermark against its source, and reset any that are ahead to one week before ``as_of``."""
    registry = _open_registry(Warehouse(spark, warehouse_dir), data_dir)
    entries = registry.entries(col("source_table").isin(*tables))
    return watermarks.check_and_repair_watermarks(
        spark,
        registry,
        make_current_source(folder_source(spark, data_dir)),
        entries,
        as_of,
    )


def tables_due(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List the active registered tables in load order and flag those that are due for a load."""
    registry = _open_registry(Warehouse(spark, warehouse_dir), data_dir)
    return build_load_queue(registry.rows(), as_of)


def register_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    table: str,
    source_schema: str = "erp",
    key_columns: str = "rec_id",
    watermark_column: str = "modified_at",
    priority: int = 100,
    active: bool = True,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert a table's settings into the registry, preserving any existing watermark."""
    registry = _open_registry(Warehouse(spark, warehouse_dir), data_dir)
    entry = registry.register(
        (source_schema, table), (f"dw_{source_schema}", table), as_of
    )
    column_settings = {"key_columns": key_columns, "watermark_column": watermark_column}
    registry.update(
        {
            entry.table_id: column_settings
            | {"load_priority": priority, "is_active": active}
        },
        as_of,
    )
    return registry.rows().filter(col("table_id") == entry.table_id)


def reset_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    tables: Sequence[str],
    to: datetime = SENTINEL_DATETIME,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reset the watermarks of registered tables so that their next loads reprocess everything after ``to``."""
    registry = _open_registry(Warehouse(spark, warehouse_dir), data_dir)
    table_filter = col("source_table").isin(*tables)
    registry.reset(registry.entries(table_filter), as_of, to)
    return registry.rows().filter(table_filter)


def ledger_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge export rows changed since the watermark into the ledger, quarantining duplicate keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    registry = _open_registry(warehouse, data_dir)
    entry = _ledger_entry(registry, as_of)
    target = _ledger_target(warehouse, data_dir, entry)
    export_df = read_table(spark, data_dir, "ledger_export")
    incremental.load_and_record(
        registry, entry, export_df, target, as_of, Repeats(set_aside=True)
    )
    return target.rows_with_actions()


def reset_full_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reset the ledger's watermark and merge the full export again to backfill late-arriving changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    registry = _open_registry(warehouse, data_dir)
    (entry,) = registry.reset([_ledger_entry(registry, as_of)], as_of)
    target = _ledger_target(warehouse, data_dir, entry)
    export_df = read_table(spark, data_dir, "ledger_export")
    incremental.load_and_record(
        registry, entry, export_df, target, as_of, _LATEST_VERSION
    )
    return target.rows_with_actions()


def deleted_rows_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    allow_empty_export: bool = False,
) -> DataFrame:
    """Purge and return the ledger lines that were hard- or soft-deleted in the source.

    Watermark-based loads do not detect deletes, so run this periodically after a full export. An empty export
    is more likely a failed extract than an empty ledger, so it fails the job unless ``allow_empty_export`` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    entry = _ledger_entry(_open_registry(warehouse, data_dir), as_of)
    versions_df = read_table(spark, data_dir, "ledger_export").select(
        *entry.keys, "row_version", "is_deleted"
    )
    target = _ledger_target(warehouse, data_dir, entry)
    if (
        not allow_empty_export
        and versions_df.filter(has_non_null_key(entry.keys)).isEmpty()
        and not target.rows().isEmpty()
    ):
        raise JobFailed(
            "the export is empty, so the purge would take out the whole ledger"
        )
    return target.remove_all_but(
        get_latest_active_records(versions_df, entry.keys, "row_version", "is_deleted")
    )


def soft_delete_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    watermark: datetime = LEDGER_WATERMARK,
) -> DataFrame:
    """Merge changed ledger lines plus all soft deletes, since a delete may not update ``modified_at``."""
    ledger_df = _ledger(spark, data_dir).withColumn("is_deleted", lit(False))
    target = Target(
        Warehouse(spark, warehouse_dir), "ledger_with_deletions", ["rec_id"], ledger_df
    )
    export_df = read_table(spark, data_dir, "ledger_export")
    changes_df = export_df.filter(
        changed_since("modified_at", watermark) | col("is_deleted")
    )
    target.stage(changes_df.withColumn("is_deleted", is_true("is_deleted")))
    target.merge_staged(_LATEST_VERSION)
    return target.rows()


def sequence_watermark_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append ledger lines whose record id exceeds the highest loaded id, regardless of modification time."""
    target = Target(
        Warehouse(spark, warehouse_dir),
        "ledger_by_id",
        ["rec_id"],
        _ledger(spark, data_dir),
    )
    return sequence.load_new_ids(
        target, read_table(spark, data_dir, "ledger_export"), "row_version"
    )


def composite_key_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    watermark: datetime = datetime(2025, 11, 15),
    key_columns: str = " company , trans_id",
) -> DataFrame:
    """Upsert hours changed since the watermark on a composite business key. Skip the merge on duplicate keys."""
    output_columns = [
        "company",
        "trans_id",
        "rec_id",
        "project_id",
        "resource_id",
        "trans_date",
        "qty",
        "line_property",
    ]
    output_columns += ["hour_text", "modified_at", MERGE_ACTION_COLUMN]
    hours_df = read_table(spark, data_dir, "hour_trans")
    keys = split_key_list(key_columns)
    target = Target(
        Warehouse(spark, warehouse_dir),
        "hours_by_business_key",
        keys,
        filter_as_of(hours_df, watermark),
    )
    target.stage(
        filter_current(hours_df).filter(changed_since("modified_at", watermark))
    )
    try:
        target.merge_staged()
    except RepeatedKeyError as exc:
        log.warning("the merge was refused: %s", exc)
        return (
            target.rows()
            .withColumn(MERGE_ACTION_COLUMN, lit(KEPT))
            .select(*output_columns)
        )
    return target.rows_with_actions().select(*output_columns)


def snapshot_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the full export into the SCD Type 2 ledger: expire changed and deleted lines, insert new versions."""
    lines_df, export_df = (
        read_table(spark, data_dir, name) for name in ("ledger_lines", "ledger_export")
    )
    history = versioning.open_ledger_history(Warehouse(spark, warehouse_dir), lines_df)
    snapshot_df = get_latest_active_records(
        export_df, ["rec_id"], "row_version", "is_deleted", wide=True
    )
    versioning.merge_scd2_snapshot(history, snapshot_df, as_of)
    return history.read()


def ledger_change_audit(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the ledger's audit trail: every insert, update and delete, with before and after values."""
    audit_df = audit.build_ledger_audit_trail(
        read_table(spark, data_dir, "ledger_lines")
    )
    return (
        Warehouse(spark, warehouse_dir).table("audit", "ledger_lines").replace(audit_df)
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, watermark: datetime = LEDGER_WATERMARK
) -> DataFrame:
    """Find duplicate record ids that would fail the merge of the ledger's next incremental batch."""
    changes_df = read_table(spark, data_dir, "ledger_export").filter(
        changed_since("modified_at", watermark)
    )
    return previews.find_duplicate_keys(
        changes_df, ["rec_id"], "row_version", "modified_at"
    )


def upsert_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    marks: Sequence[datetime] = (
        datetime(2025, 12, 15),
        LEDGER_WATERMARK,
        SENTINEL_DATETIME,
    ),
) -> DataFrame:
    """Count the rows a ledger merge would insert, update, reject and keep for each watermark in ``marks``."""
    export_df = read_table(spark, data_dir, "ledger_export")
    return previews.preview_merge_counts(
        _ledger(spark, data_dir), export_df, ["rec_id"], "modified_at", marks
    )


def _open_registry(warehouse: Warehouse, data_dir: str) -> Registry:
    """Open the warehouse's registry, seeded from the data directory's ``table_config`` if present."""
    if not has_table(warehouse.spark, data_dir, "table_config"):
        return Registry(warehouse)
    return Registry(warehouse, read_table(warehouse.spark, data_dir, "table_config"))


def _ledger_target(warehouse: Warehouse, data_dir: str, entry: RegistryEntry) -> Target:
    return Target(
        warehouse, entry.target_name, entry.keys, _ledger(warehouse.spark, data_dir)
    )


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_current(read_table(spark, data_dir, "ledger_lines")).drop(
        *VALIDITY_COLUMNS
    )


def _ledger_entry(registry: Registry, as_of: datetime) -> RegistryEntry:
    """Get or create the export's entry. Its schema is fixed, so the key and watermark columns are overridden."""
    entry = registry.register(
        ("lake", "ledger_export"), ("dw_lake", "ledger_lines"), as_of
    )
    return replace(entry, key_columns="rec_id", watermark_column="modified_at")
