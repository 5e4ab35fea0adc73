"""Streaming job tests. Each restart replays the previous run's last micro-batch before processing new files."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewatch.streaming import jobs
from tablewatch.streaming.base import read_file_stream
from tablewatch.streaming.events import EventLog
from tests.support import get_query_plan, rows_of, table

NIGHT = datetime(2025, 11, 30, 23, 30)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def deliver(spark, tmp_path):
    file_counter = count()

    def write_input_file(table_name, *rows):
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            table(spark, table_name, *rows).toArrow(),
            source_dir / f"{next(file_counter)}.parquet",
        )

    return write_input_file


@pytest.fixture
def run(spark, tmp_path, warehouse):
    def run_and_delete_last_commit(job):
        result_df = job(
            spark, str(tmp_path), warehouse_dir=warehouse.root, files_per_batch=1
        )
        (commits_dir,) = Path(warehouse.path("checkpoints")).glob("*/commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return result_df

    return run_and_delete_last_commit


def make_change(rec_id, row_version, is_deleted=None):
    return {"rec_id": rec_id, "row_version": row_version, "is_deleted": is_deleted}


def make_event(event_id, event_at=NIGHT, lag_seconds=0.0):
    enqueued_at = event_at + timedelta(seconds=lag_seconds)
    return {
        "event_id": event_id,
        "activity_type": "Run",
        "event_at": event_at,
        "enqueued_at": enqueued_at,
    }


def copy(log_id, created_at=NIGHT, **overrides):
    base_fields = {
        "log_id": log_id,
        "run_id": log_id,
        "table_name": "t",
        "status": "Success",
    }
    return base_fields | {"created_at": created_at} | overrides


def make_check(check_id, run_id, checked_at, status="Pass"):
    base_fields = {
        "check_id": check_id,
        "check_type": "rowcount",
        "run_id": run_id,
        "table_name": "t",
    }
    return base_fields | {"checked_at": checked_at, "status": status}


def test_out_of_order_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    deliver, run, warehouse
):
    deliver("ledger_lines", *[{"rec_id": rec_id} for rec_id in (1, 1, 2, 3, 3)])
    deliver(
        "ledger_export",
        make_change(1, 10),
        make_change(2, 20, True),
        make_change(4, 40, True),
        make_change(None, 50),
    )
    run(jobs.follow_ledger_changes)
    deliver(
        "ledger_export",
        make_change(1, 9, True),
        make_change(2, 19),
        make_change(4, 41),
        make_change(4, 41),
    )
    result_df = run(jobs.follow_ledger_changes)
    assert rows_of(result_df, "rec_id", "row_version") == [
        (1, 10),
        (3, None),
        (3, None),
        (4, 41),
    ]
    assert rows_of(
        warehouse.table("rejects", "ledger_changes").read(), "row_version"
    ) == [(50,)]


def test_deduplicates_events_without_dropping_late_arrivals(deliver, run):
    min_timestamp = datetime.min
    deliver(
        "activity_events",
        make_event("a"),
        make_event("a"),
        make_event("old", min_timestamp),
    )
    run(jobs.follow_events)
    deliver("activity_events", make_event("A", NIGHT + timedelta(days=400)))
    deliver(
        "activity_events",
        make_event("a"),
        make_event("old", min_timestamp),
        make_event("older", min_timestamp),
    )
    assert rows_of(run(jobs.follow_events), "event_id") == [
        ("A",),
        ("a",),
        ("old",),
        ("older",),
    ]


def test_arrival_lag_counts_each_event_once_by_event_hour(deliver, run):
    deliver(
        "activity_events",
        make_event("a", lag_seconds=3600),
        make_event("next day", NIGHT + 30 * MINUTE, -1.5),
    )
    run(jobs.follow_arrival_lag)
    deliver(
        "activity_events",
        make_event("a", lag_seconds=3600),
        make_event("b", lag_seconds=3600.5),
    )
    assert rows_of(run(jobs.follow_arrival_lag)) == [
        (datetime(2025, 11, 30, 23), "Run", 2, 1, 3600.25, 3600.5),
        (datetime(2025, 12, 1, 0), "Run", 1, 0, -1.5, -1.5),
    ]


def test_hourly_metrics_include_late_rows_without_double_counting(deliver, run):
    deliver(
        "copy_log",
        copy("a", rows_copied=1, throughput_mbps=1.0),
        copy("b", NIGHT + timedelta(days=90)),
    )
    run(jobs.follow_copy_metrics)
    deliver(
        "copy_log", copy("late", status="Failed", rows_copied=2, throughput_mbps=2.0)
    )
    assert rows_of(run(jobs.follow_copy_metrics)) == [
        (datetime(2025, 11, 30, 23), None, 2, 1, 1, 3, None, 1.5),
        (datetime(2026, 2, 28, 23), None, 1, 1, 0, None, None, None),
    ]


def test_joins_copies_to_checks_in_any_arrival_order_across_midnight(deliver, run):
    deliver("copy_log", copy("waits"), copy("missed"), copy("failed", status="Failed"))
    deliver("validation_log", make_check("early", "comes late", NIGHT + 45 * MINUTE))
    first_run_df = run(jobs.follow_copy_validation)
    assert rows_of(first_run_df, "log_id", "outcome") == [
        ("missed", "unvalidated"),
        ("waits", "unvalidated"),
    ]

    deliver("copy_log", copy("comes late"))
    run(jobs.follow_copy_validation)
    deliver(
        "validation_log", make_check("at the limit", "waits", NIGHT + 60 * MINUTE, None)
    )
    deliver(
        "validation_log",
        make_check("at once", "waits", NIGHT),
        make_check("too soon", "missed", NIGHT - MINUTE),
        make_check("too late", "missed", NIGHT + 61 * MINUTE),
    )
    assert rows_of(
        run(jobs.follow_copy_validation), "log_id", "check_id", "outcome"
    ) == [
        ("comes late", "early", "passed"),
        ("missed", None, "unvalidated"),
        ("waits", "at once", "passed"),
        ("waits", "at the limit", "failed"),
    ]


def test_batch_scans_only_affected_hours(spark, warehouse):
    job = EventLog(warehouse)
    historical_events = [
        make_event(str(hours), NIGHT - timedelta(hours=hours))
        for hours in (0, 1, 2, 2000)
    ]
    job.apply(job.prepare(table(spark, "activity_events", *historical_events)), 0)
    pruned_df = job.log.read(
        job.log.hours_of(table(spark, "activity_events", make_event("late")))
    )
    assert rows_of(pruned_df, "event_id") == [("0",)]
    assert len(pruned_df.inputFiles()) == 1 and "EqualTo(stored_hour" in get_query_plan(
        pruned_df
    )


def test_running_stream_processes_new_files(spark, tmp_path, warehouse, deliver):
    deliver("activity_events", make_event("a"))
    job = EventLog(warehouse)
    query = job.start(
        read_file_stream(
            spark, str(tmp_path / "activity_events.parquet"), "activity_events"
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        deliver("activity_events", make_event("a"), make_event("b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result(), "event_id") == [("a",), ("b",)]
