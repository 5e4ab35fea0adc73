"""Check watermarks against their sources. A watermark that is ahead of the data silently blocks every load."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tablewatch.concurrency import run_in_parallel
from tablewatch.functions.clock import SENTINEL_DATETIME, timestamp_ntz_lit
from tablewatch.loads.registry import RegistryEntry, Registry
from tablewatch.sources import Source
from tablewatch.sources.frames import create_local_df

CHANGED = "changed"
UNCHANGED = "unchanged"
AHEAD = "ahead"

_REPORT_SCHEMA = """
    table_id bigint, source_table string, old_mark timestamp_ntz, source_max timestamp_ntz, state string,
    next_mark timestamp_ntz, pending_rows bigint, unstamped_rows bigint"""


def has_timestamp_column(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes).get(name, "").startswith("timestamp")


def get_watermark_state(
    entry: RegistryEntry, source_df: DataFrame, fallback: datetime
) -> DataFrame:
    """Return one row comparing an entry's watermark with its source, using a single scan of the watermark column.

    ``next_mark`` is the starting watermark for the next load, which is ``fallback`` if the current one is ahead.
    """
    changed_at = col(entry.watermark_column).cast("timestamp_ntz")
    old_watermark = timestamp_ntz_lit(entry.watermark)
    source_max = coalesce(F.max(changed_at), timestamp_ntz_lit(SENTINEL_DATETIME))
    is_ahead = source_max < old_watermark
    return source_df.agg(
        lit(entry.table_id).alias("table_id"),
        lit(entry.source_table).alias("source_table"),
        old_watermark.alias("old_mark"),
        source_max.alias("source_max"),
        when(is_ahead, AHEAD)
        .when(source_max > old_watermark, CHANGED)
        .otherwise(UNCHANGED)
        .alias("state"),
        when(is_ahead, timestamp_ntz_lit(fallback))
        .otherwise(old_watermark)
        .alias("next_mark"),
        when(is_ahead, count_if(changed_at > timestamp_ntz_lit(fallback)))
        .otherwise(count_if(changed_at > old_watermark))
        .alias("pending_rows"),
        count_if(changed_at.isNull()).alias("unstamped_rows"),
    )


def check_and_repair_watermarks(
    spark: SparkSession,
    registry: Registry,
    source: Source,
    entries: Sequence[RegistryEntry],
    as_of: datetime,
    fallback_days: int = 7,
) -> DataFrame:
    """Report on every entry whose source has a valid watermark column, and reset the watermarks that are ahead."""

    def check_entry(entry: RegistryEntry) -> dict | None:
        source_df = source(entry.source_table)
        if not has_timestamp_column(source_df, entry.watermark_column):
            return None
        return (
            get_watermark_state(entry, source_df, as_of - timedelta(days=fallback_days))
            .first()
            .asDict()
        )

    states = [state for state in run_in_parallel(spark, check_entry, entries) if state]
    ahead_states = [state for state in states if state["state"] == AHEAD]
    registry.update(
        {
            state["table_id"]: {"watermark_value": state["next_mark"]}
            for state in ahead_states
        },
        as_of,
    )
    return create_local_df(spark, states, _REPORT_SCHEMA)
