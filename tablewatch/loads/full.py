"""Full loads, which populate a table and set the initial watermark for incremental loads."""

import logging
from collections.abc import Sequence
from datetime import datetime
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tablewatch.concurrency import run_in_parallel
from tablewatch.errors import format_error
from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.loads.journal import LoadAttempt, log_loads
from tablewatch.loads.registry import RegistryEntry, Registry
from tablewatch.loads.target import Target
from tablewatch.loads.watermarks import has_timestamp_column
from tablewatch.logs.statuses import FAILED, FULL, INITIAL_LOAD_COMPLETE
from tablewatch.operators.joins import lookup
from tablewatch.settings import MANUAL_RUN
from tablewatch.sources import Source
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_full_load(
    warehouse: Warehouse,
    registry: Registry,
    source: Source,
    entries: Sequence[RegistryEntry],
    as_of: datetime,
    id_column: str = "rec_id",
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Overwrite each entry's target with its full source table and set its watermark to the latest loaded timestamp.

    Counts and the watermark are read back from the written target, so rows that arrive in the source during the
    copy are not skipped. If a table fails, its target and watermark are unchanged and the other loads continue.
    """

    def load_table(entry: RegistryEntry) -> tuple[dict, dict, LoadAttempt]:
        start_time = monotonic()
        try:
            table = Target(warehouse, entry.target_name, entry.keys).table
            target_df = table.replace(source(entry.source_table))
            watermark_col = (
                entry.watermark_column
                if has_timestamp_column(target_df, entry.watermark_column)
                else timestamp_ntz_lit(None)
            )
            key_cols = (
                [id_column]
                if id_column in target_df.columns
                else [key for key in entry.keys if key in target_df.columns]
            )
            aggs = [
                count("*"),
                count_distinct(*key_cols) if key_cols else lit(None),
                F.max(watermark_col).cast("timestamp_ntz"),
            ]
            row_count, key_count, watermark = target_df.agg(*aggs).first()
        except Exception as error:
            log.warning(
                "%s was not loaded: %s", entry.source_table, format_error(error)
            )
            failure = LoadAttempt(
                entry, FULL, monotonic() - start_time, error=format_error(error)
            )
            return {"load_status": FAILED, "error_message": failure.error}, {}, failure
        state = {
            "load_status": INITIAL_LOAD_COMPLETE,
            "watermark_value": watermark,
            "rows_loaded": row_count,
        }
        size_bytes = table.version().files.size(warehouse.spark)
        attempt = LoadAttempt(
            entry, FULL, monotonic() - start_time, row_count, size_bytes, watermark
        )
        return (
            state | {"error_message": None},
            {"target_rows": row_count, "target_keys": key_count},
            attempt,
        )

    results = dict(
        zip(
            [entry.table_id for entry in entries],
            run_in_parallel(warehouse.spark, load_table, entries),
        )
    )
    registry.update(
        {
            table_id: state | {"last_load_at": as_of}
            for table_id, (state, _, _) in results.items()
        },
        as_of,
    )
    log_loads(warehouse, [attempt for _, _, attempt in results.values()], run_id, as_of)
    counts_df = create_local_df(
        warehouse.spark,
        [
            {"table_id": table_id, **counts}
            for table_id, (_, counts, _) in results.items()
        ],
        "table_id bigint, target_rows bigint, target_keys bigint",
    )
    return lookup(registry.rows(), counts_df, ["table_id"], "inner").select(
        "table_id",
        "source_table",
        "target_rows",
        "target_keys",
        "watermark_value",
        "load_status",
        "last_load_at",
    )
