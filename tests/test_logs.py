from datetime import timedelta
from unittest.mock import patch

import pytest

from tablewatch.logs import jobs
from tablewatch.logs.control import CONTROL_TABLES, ControlLog, MissingValueError
from tablewatch.logs.retention import RetainedLog
from tablewatch.settings import AS_OF
from tests.support import rows_of, stopped_before_publishing, table


def copy(log_id, days_old=0, **overrides):
    return {
        "log_id": log_id,
        "run_id": "r",
        "table_name": "t",
        "created_at": AS_OF - timedelta(days=days_old),
    } | overrides


def test_empty_control_tables_are_readable(warehouse):
    logs = [ControlLog(warehouse, name).read() for name in CONTROL_TABLES]
    assert [(len(df.columns), df.count()) for df in logs] == [
        (18, 0),
        (9, 0),
        (9, 0),
        (9, 0),
    ]


def test_append_rejects_entire_batch_on_null_in_required_column(spark, warehouse):
    log = ControlLog(warehouse, "copy_activity")
    with pytest.raises(MissingValueError, match="run_id"):
        log.append(table(spark, "copy_log", copy("fine"), copy("bad", run_id=None)))
    assert log.read().isEmpty()


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(spark, warehouse):
    log = ControlLog(warehouse, "copy_activity")
    initial_files = set(
        log.append(table(spark, "copy_log", copy("old", load_type="Full"))).inputFiles()
    )
    log.append(
        table(spark, "copy_log", copy("new", load_type="Full")), add_columns=True
    )
    assert rows_of(log.read(), "log_id", "load_type") == [
        ("new", "Full"),
        ("old", None),
    ]
    assert initial_files < set(log.read().inputFiles())


def test_setup_rerun_replaces_control_tables(spark, awkward_dir, warehouse):
    first_run = rows_of(
        jobs.control_tables_setup(spark, awkward_dir, warehouse_dir=warehouse.root)
    )
    assert (
        rows_of(
            jobs.control_tables_setup(spark, awkward_dir, warehouse_dir=warehouse.root)
        )
        == first_run
    )


def test_log_copy_metrics_is_idempotent_and_preserves_existing_entries(
    spark, awkward_dir, warehouse
):
    log = ControlLog(warehouse, "copy_activity")
    log.append(table(spark, "copy_log", copy("earlier")))
    appended_count = jobs.log_copy_metrics(
        spark, awkward_dir, warehouse_dir=warehouse.root
    ).count()
    assert jobs.log_copy_metrics(
        spark, awkward_dir, warehouse_dir=warehouse.root
    ).isEmpty()
    assert log.read().count() == appended_count + 1 > 1


def test_interrupted_retention_does_not_lose_or_duplicate_rows(spark, warehouse):
    df = table(
        spark, "copy_log", copy("old", 91), copy("at the limit", 90), copy("new", 1)
    )
    retained_log = RetainedLog(
        warehouse,
        "copies",
        warehouse.table("copies", initial=df),
        "log_id",
        "created_at",
    )
    with stopped_before_publishing(retained_log.active):
        retained_log.retain(AS_OF, 90)
    assert retained_log.active.read().count() == 3

    for _ in range(2):
        retained_log.retain(AS_OF + timedelta(days=20), 90)
    assert rows_of(
        retained_log.whereabouts(), "entry_id", "stored_in", "archive_folder"
    ) == [
        ("at the limit", "archive", "202601"),
        ("new", "active", None),
        ("old", "archive", "202512"),
    ]
    assert retained_log.archives()["202512"].columns == df.columns


def test_late_arriving_row_appended_during_retention_is_not_lost(spark, warehouse):
    active_table = warehouse.table(
        "copies", initial=table(spark, "copy_log", copy("old", 91))
    )
    retained_log = RetainedLog(
        warehouse, "copies", active_table, "log_id", "created_at"
    )

    def simulate_concurrent_append():
        active_table.append(table(spark, "copy_log", copy("straggler", 99)))
        return {}

    with patch.object(
        RetainedLog, "archives", side_effect=simulate_concurrent_append
    ), pytest.raises(FileExistsError):
        retained_log.retain(AS_OF, 90)
    retained_log.retain(AS_OF, 90)
    assert rows_of(retained_log.whereabouts(), "entry_id", "stored_in") == [
        ("old", "archive"),
        ("straggler", "archive"),
    ]


def test_log_retention_supports_control_tables(spark, sample_dir, warehouse):
    log = ControlLog(warehouse, "copy_activity")
    log.append(table(spark, "copy_log", copy("old", 8), copy("new", 6)))
    jobs.log_retention(
        spark, sample_dir, warehouse_dir=warehouse.root, logs=["copy_activity"], days=7
    )
    assert rows_of(log.read(), "log_id") == [("new",)]
