from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewatch.errors import JobFailed
from tablewatch.functions.clock import SENTINEL_DATETIME, timestamp_ntz_lit
from tablewatch.loads import jobs
from tablewatch.loads.full import run_full_load
from tablewatch.loads.registry import Registry
from tablewatch.loads.sequence import load_new_ids
from tablewatch.loads.watermarks import check_and_repair_watermarks
from tablewatch.monitoring.jobs import incremental_efficiency
from tablewatch.settings import AS_OF
from tests.support import create_df, rows_of, table

SCHEMA = "rec_id bigint, value string, modified_at timestamp_ntz"


def day(day_of_month):
    return datetime(2025, 12, day_of_month)


def get_registry_state(registry, *columns):
    return rows_of(registry.rows(), *columns)


@pytest.fixture
def registry(warehouse):
    return Registry(warehouse)


@pytest.fixture
def entry(registry):
    """Return a function that reads the "orders" registry entry from storage on every call."""
    return lambda: registry.register(
        ("erp", "orders"), ("dw", "orders"), day(1), watermark=day(1)
    )


def test_purge_rejects_empty_export_unless_allowed(spark, warehouse, tmp_path):
    table(spark, "ledger_lines", {"rec_id": 1}).write.parquet(
        f"{tmp_path}/ledger_lines.parquet"
    )
    table(spark, "ledger_export").write.parquet(f"{tmp_path}/ledger_export.parquet")
    with pytest.raises(JobFailed, match="empty"):
        jobs.deleted_rows_purge(spark, str(tmp_path), warehouse_dir=warehouse.root)
    purged = jobs.deleted_rows_purge(
        spark, str(tmp_path), warehouse_dir=warehouse.root, allow_empty_export=True
    )
    assert rows_of(purged, "rec_id") == [(1,)]


def test_repairs_only_watermarks_ahead_of_source(spark, registry):
    watermarks = {"ahead": day(30), "level": day(15), "behind": day(2)}
    entries = [
        registry.register(("erp", name), ("dw", name), day(1), watermark=ts)
        for name, ts in watermarks.items()
    ]
    check_and_repair_watermarks(
        spark,
        registry,
        lambda _: create_df(spark, SCHEMA, (1, "a", day(15))),
        entries,
        AS_OF,
    )
    assert get_registry_state(
        registry, "source_table", "watermark_value", "modified_at"
    ) == [
        ("ahead", AS_OF - timedelta(days=7), AS_OF),
        ("behind", day(2), day(1)),
        ("level", day(15), day(1)),
    ]


def test_registry_update_deactivates_entry_and_rejects_unknown_columns(registry, entry):
    registry.update(
        {entry().table_id: {"is_active": False, "load_priority": 999}}, AS_OF
    )
    assert get_registry_state(
        registry, "is_active", "load_priority", "watermark_value"
    ) == [(False, 999, day(1))]
    with pytest.raises(ValueError, match="activ"):
        registry.update({entry().table_id: {"activ": True}}, AS_OF)


@pytest.mark.parametrize(
    "job",
    [
        jobs.ledger_incremental_load,
        jobs.soft_delete_load,
        jobs.composite_key_upsert,
        jobs.snapshot_history_merge,
    ],
)
def test_load_is_idempotent(spark, awkward_dir, warehouse, job):
    first_run = rows_of(job(spark, awkward_dir, warehouse_dir=warehouse.root))
    assert rows_of(job(spark, awkward_dir, warehouse_dir=warehouse.root)) == first_run


def test_full_reload_rerun_merges_again_and_produces_same_rows(
    spark, awkward_dir, warehouse
):
    first_run, second_run = (
        jobs.reset_full_reload(spark, awkward_dir, warehouse_dir=warehouse.root)
        for _ in range(2)
    )
    assert rows_of(second_run.drop("merge_action")) == rows_of(
        first_run.drop("merge_action")
    )
    assert set(rows_of(second_run, "merge_action")) == {("kept",), ("updated",)}


def test_master_incremental_load_rerun_leaves_targets_unchanged(
    spark, sample_dir, warehouse
):
    first_run_counts = rows_of(
        jobs.master_incremental_load(spark, sample_dir, warehouse_dir=warehouse.root),
        "target_rows",
    )
    files = set(Path(warehouse.path("targets")).rglob("*"))
    second_run = jobs.master_incremental_load(
        spark, sample_dir, warehouse_dir=warehouse.root
    )
    assert rows_of(second_run, "target_rows") == first_run_counts
    assert ("loaded",) not in rows_of(second_run, "outcome")
    assert set(Path(warehouse.path("targets")).rglob("*")) == files


def test_registry_jobs_update_only_the_specified_entry(spark, sample_dir, warehouse):
    job_kwargs = {"warehouse_dir": warehouse.root}
    initial_count = jobs.tables_due(spark, sample_dir, **job_kwargs).count()
    jobs.register_table(spark, sample_dir, table="orders", priority=-1, **job_kwargs)
    inactive_entry = jobs.register_table(
        spark, sample_dir, table="ledger_lines", active=False, **job_kwargs
    ).first()
    assert inactive_entry.watermark_value > SENTINEL_DATETIME
    jobs.reset_watermarks(spark, sample_dir, tables=["orders"], to=day(9), **job_kwargs)
    queue = rows_of(
        jobs.tables_due(spark, sample_dir, **job_kwargs),
        "load_order",
        "source_table",
        "watermark_value",
    )
    assert (len(queue), queue[0]) == (initial_count, (1, "orders", day(9)))


def test_purge_deletes_exactly_the_returned_rows(spark, awkward_dir, warehouse):
    def load_ledger():
        return jobs.ledger_incremental_load(
            spark, awkward_dir, warehouse_dir=warehouse.root
        ).drop("merge_action")

    before_purge = load_ledger()
    purged = jobs.deleted_rows_purge(spark, awkward_dir, warehouse_dir=warehouse.root)
    assert not purged.isEmpty()
    assert rows_of(load_ledger().unionByName(purged)) == rows_of(before_purge)
    assert jobs.deleted_rows_purge(
        spark, awkward_dir, warehouse_dir=warehouse.root
    ).isEmpty()
