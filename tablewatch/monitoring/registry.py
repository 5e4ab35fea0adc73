"""Reports on the load registry: table freshness and load health."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    format_number,
    inline,
    lit,
    struct,
    when,
)

from tablewatch.functions.clock import (
    boundaries_between,
    format_timestamp,
    timestamp_ntz_lit,
    within_days,
)
from tablewatch.functions.numbers import is_true
from tablewatch.logs.statuses import FAILED, NOT_STARTED, SUCCESS

# Exclusive upper bound, in hours since the last load, for each freshness category; anything older is "Very Stale".
FRESHNESS_THRESHOLDS = {1: "Fresh", 4: "Recent", 24: "Stale"}


def get_load_states(registry: DataFrame, as_of: datetime) -> DataFrame:
    """Return each table's load state, time since its last load and freshness category."""
    hours_since_load = boundaries_between(
        "hour", "last_load_at", timestamp_ntz_lit(as_of)
    )
    freshness_cases = [
        when(hours_since_load < threshold, label)
        for threshold, label in FRESHNESS_THRESHOLDS.items()
    ]
    return registry.select(
        "table_id",
        "source_table",
        "load_status",
        "is_active",
        "load_priority",
        "watermark_value",
        "last_load_at",
        "rows_loaded",
        boundaries_between("minute", "last_load_at", timestamp_ntz_lit(as_of)).alias(
            "minutes_since"
        ),
        hours_since_load.alias("hours_since"),
        coalesce(
            when(hours_since_load.isNull(), "Never loaded"),
            *freshness_cases,
            lit("Very Stale")
        ).alias("freshness"),
        format_timestamp("last_load_at").alias("last_load_text"),
        format_number("rows_loaded", 0).alias("rows_text"),
    )


def find_unhealthy_tables(
    registry: DataFrame, as_of: datetime, stale_hours: int = 2, overdue_hours: int = 24
) -> DataFrame:
    """Return tables that failed to load, are active but stale, or are overdue."""
    hours_since_load = boundaries_between(
        "hour", "last_load_at", timestamp_ntz_lit(as_of)
    )
    is_failed = col("load_status").eqNullSafe(FAILED)
    is_stale = col("is_active") & (
        hours_since_load.isNull() | (hours_since_load > stale_hours)
    )
    is_overdue = is_true(hours_since_load > overdue_hours)
    return registry.filter(is_failed | is_stale | is_overdue).select(
        "table_id",
        "source_table",
        "load_status",
        "last_load_at",
        "rows_loaded",
        "error_message",
        hours_since_load.alias("hours_since"),
        is_failed.alias("is_failed"),
        is_stale.alias("is_stale"),
        is_overdue.alias("is_overdue"),
        (is_failed | is_overdue).alias("fails_daily_check"),
    )


def totals(registry: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of totals per scope (all, active, loaded in the last day), even if the scope is empty."""

    def aggregate_scope(scope: str, in_scope: Column) -> Column:
        status, rows_loaded, last_load_at = (
            when(in_scope, col(name))
            for name in ("load_status", "rows_loaded", "last_load_at")
        )
        return struct(
            lit(scope).alias("scope"),
            count_if(in_scope).alias("total_tables"),
            count_if(in_scope & col("is_active")).alias("active_tables"),
            count_if(status == SUCCESS).alias("succeeded"),
            count_if(status == FAILED).alias("failed"),
            count_if(status == NOT_STARTED).alias("not_started"),
            F.sum(rows_loaded).alias("total_rows"),
            avg(rows_loaded).alias("avg_rows"),
            F.max(last_load_at).alias("newest_load"),
            F.min(last_load_at).alias("oldest_load"),
        )

    scopes = array(
        aggregate_scope("all", lit(True)),
        aggregate_scope("active", col("is_active")),
        aggregate_scope("last_24h", within_days("last_load_at", as_of, 1)),
    )
    return registry.agg(scopes.alias("scopes")).select(inline("scopes"))
