"""Record loads in the copy log, which reports use to compare incremental and full loads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.loads.registry import RegistryEntry
from tablewatch.logs.control import COPY_ACTIVITY, ControlLog
from tablewatch.logs.copy_metrics import copy_log_rows
from tablewatch.logs.statuses import FAILED, SUCCESS
from tablewatch.operators.merge import latest_per_key
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.warehouse import Warehouse

_METRICS_SCHEMA = """
    log_id string, run_id string, job_name string, table_schema string, table_name string, status string,
    error_message string, rows_read bigint, rows_copied bigint, data_read bigint, data_written bigint,
    duration_seconds int, started_at timestamp_ntz, ended_at timestamp_ntz, target_path string,
    load_type string, watermark_column string, old_mark timestamp_ntz, new_mark timestamp_ntz"""

# Columns that are logged for loads but not for plain copies.
_LOAD_COLUMNS = ("load_type", "watermark_column", "old_mark", "new_mark")


@dataclass(frozen=True)
class LoadAttempt:
    """The result of one table load: the row count and stored size in bytes, or the error if it failed.

    The load started from the entry's watermark. ``new_mark`` is the maximum watermark value found in the source.
    """

    entry: RegistryEntry
    load_type: str
    seconds: float
    rows: int = 0
    size: int = 0
    new_mark: datetime | None = None
    error: str | None = None


def log_loads(
    warehouse: Warehouse, attempts: Sequence[LoadAttempt], run_id: str, as_of: datetime
) -> None:
    """Append one row per attempt to the copy log in a single write."""
    if not attempts:
        return
    rows = [
        {
            "log_id": str(uuid4()),
            "run_id": run_id,
            "job_name": f"{attempt.load_type.lower()}_load",
            "table_schema": attempt.entry.source_schema,
            "table_name": attempt.entry.source_table,
            "status": FAILED if attempt.error else SUCCESS,
            "error_message": attempt.error,
            **dict.fromkeys(("rows_read", "rows_copied"), attempt.rows),
            **dict.fromkeys(("data_read", "data_written"), attempt.size),
            "duration_seconds": round(attempt.seconds),
            "started_at": as_of,
            "ended_at": as_of + timedelta(seconds=attempt.seconds),
            "target_path": f"targets/{attempt.entry.target_name}",
            "load_type": attempt.load_type,
            "watermark_column": attempt.entry.watermark_column,
            "old_mark": attempt.entry.watermark,
            "new_mark": attempt.new_mark,
        }
        for attempt in attempts
    ]
    metrics_df = create_local_df(warehouse.spark, rows, _METRICS_SCHEMA)
    log_df = copy_log_rows(
        metrics_df, target_path=col("target_path"), keep=_LOAD_COLUMNS
    )
    ControlLog(warehouse, COPY_ACTIVITY).append(log_df.coalesce(1), add_columns=True)


def read_load_log(
    warehouse: Warehouse, source_schema: str, run_id: str, as_of: datetime
) -> DataFrame:
    """Return the logged result for each table a run attempted, using the latest attempt if the run was retried."""
    log_df = union_by_name(
        [
            create_local_df(warehouse.spark, [], _METRICS_SCHEMA),
            ControlLog(warehouse, COPY_ACTIVITY).read(),
        ]
    )
    is_load = (col("table_schema") == source_schema) & col("old_mark").isNotNull()
    run_df = log_df.filter(
        is_load
        & (col("run_id") == run_id)
        & (col("started_at") == timestamp_ntz_lit(as_of))
    )
    # A failure can be followed by a success from the same watermark, but any load after a success starts from a later one.
    latest_df = latest_per_key(
        run_df, ["table_name"], struct("old_mark", col("status") == SUCCESS, "new_mark")
    )
    return latest_df.select(
        "table_name", "status", "load_type", "old_mark", "new_mark", "rows_copied"
    )
