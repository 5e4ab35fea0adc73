"""Reports on the copy log. Statuses and names are case-sensitive, so ``'success'`` does not count as a success."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    format_number,
    format_string,
    grouping,
    hour,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tablewatch.functions.clock import (
    boundaries_between,
    format_timestamp,
    timestamp_ntz_lit,
    within_days,
)
from tablewatch.functions.numbers import count_equal, count_percent
from tablewatch.logs.statuses import FAILED, SUCCESS
from tablewatch.operators.ordering import add_row_number

# Maps the output alias of each average to its source column in the copy log.
_AVG_COLUMNS = {
    "avg_rows": "rows_copied",
    "avg_mb": "data_written_mb",
    "avg_duration": "duration_seconds",
    "avg_throughput": "throughput_mbps",
}


def filter_successful(copy_log: DataFrame) -> DataFrame:
    """Return only the successful copies."""
    return copy_log.filter(col("status") == SUCCESS)


def filter_recent(copy_log: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the copies logged in the last ``days`` days."""
    return copy_log.filter(within_days("created_at", as_of, days))


def log_date() -> Column:
    """Return the date part of ``created_at`` as ``log_date``."""
    return to_date("created_at").alias("log_date")


def copy_count() -> Column:
    """Return an aggregate expression that counts log rows, including retries."""
    return count("*").alias("copies")


def avg_aggs(*aliases: str) -> list[Column]:
    """Return aggregate expressions for the averages with the given output aliases."""
    return [avg(_AVG_COLUMNS[alias]).alias(alias) for alias in aliases]


def volume_aggs() -> list[Column]:
    """Return aggregate expressions for the total rows and megabytes copied."""
    return [
        F.sum("rows_copied").alias("total_rows"),
        F.sum("data_written_mb").alias("total_mb"),
    ]


def status_count_aggs() -> list[Column]:
    """Return aggregate expressions that count successful and failed copies. Other statuses are ignored."""
    return [
        count_equal("status", SUCCESS).alias("succeeded"),
        count_equal("status", FAILED).alias("failed"),
    ]


def summarize_latest_batch(copy_log: DataFrame) -> DataFrame:
    """Aggregate the log rows with the latest ``created_at`` by job and run."""
    latest_timestamp = copy_log.agg(F.max("created_at")).scalar()
    logged_at = F.max("created_at").alias("logged_at")
    return (
        copy_log.filter(col("created_at") == latest_timestamp)
        .groupBy("job_name", "run_id")
        .agg(
            copy_count(),
            *volume_aggs(),
            *avg_aggs("avg_throughput"),
            logged_at,
            *status_count_aggs(),
        )
    )


def list_copy_history(copy_log: DataFrame) -> DataFrame:
    """List the full copy log, numbered newest first in ``list_position`` for pagination."""
    output_cols = [
        "table_name",
        "rows_copied",
        "data_written_mb",
        "throughput_mbps",
        "status",
        "created_at",
    ]
    numbered_df = add_row_number(
        copy_log.select("log_id", *output_cols),
        [desc("created_at"), "log_id"],
        "list_position",
    )
    return numbered_df.select("log_id", "list_position", *output_cols)


def compute_daily_performance(
    copy_log: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute run count, volume, duration, throughput and success rate per day."""
    return (
        filter_recent(copy_log, as_of, days)
        .groupBy(log_date())
        .agg(
            copy_count(),
            count_distinct("run_id").alias("runs"),
            count_distinct("table_name").alias("tables_copied"),
            *volume_aggs(),
            *avg_aggs("avg_duration", "avg_throughput"),
            *status_count_aggs(),
        )
        .withColumn("success_pct", count_percent("succeeded", "copies"))
    )


def compute_table_performance(
    copy_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute volume, duration and throughput statistics for each table's recent successful copies."""
    return (
        filter_recent(filter_successful(copy_log), as_of, days)
        .groupBy("table_name")
        .agg(
            copy_count(),
            *avg_aggs("avg_rows"),
            F.max("rows_copied").alias("max_rows"),
            F.min("rows_copied").alias("min_rows"),
            *avg_aggs("avg_mb", "avg_duration", "avg_throughput"),
            F.max("created_at").alias("last_copy_at"),
        )
    )


def get_slowest_tables(
    copy_log: DataFrame, as_of: datetime, days: int = 7, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` tables by mean duration of successful copies. The limit is applied before ranking."""
    sort_order = [desc_nulls_last("avg_duration"), asc("table_name")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("slow_rank")
    slowest_df = (
        compute_table_performance(copy_log, as_of, days)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return slowest_df.select(
        "table_name", rank, "avg_duration", "avg_rows", "avg_throughput", "copies"
    )


def failures(copy_log: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return all failed copies with their error and age; ``is_recent`` flags those in the last ``days`` days."""
    return copy_log.filter(col("status") == FAILED).select(
        "log_id",
        "run_id",
        "table_name",
        "error_message",
        "created_at",
        boundaries_between("hour", "created_at", timestamp_ntz_lit(as_of)).alias(
            "hours_ago"
        ),
        within_days("created_at", as_of, days).alias("is_recent"),
    )


def compute_daily_volume(
    copy_log: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute the mean row count and size of successful copies per day and table."""
    copies_df = filter_recent(filter_successful(copy_log), as_of, days)
    return copies_df.groupBy(log_date(), "table_name").agg(
        *avg_aggs("avg_rows", "avg_mb")
    )


def compute_hourly_pattern(
    copy_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute the copy count, mean duration and mean throughput by hour of day."""
    return (
        filter_recent(copy_log, as_of, days)
        .groupBy(hour("created_at").alias("hour_of_day"))
        .agg(copy_count(), *avg_aggs("avg_duration", "avg_throughput"))
    )


def summarize_runs(copy_log: DataFrame) -> DataFrame:
    """Summarise each run in long format: one start-time row per job, plus four run-level metric rows."""

    def build_report_row(
        section: str, metric: Column, value_number: Column, value_text: Column
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            metric.alias("metric"),
            value_number.cast("double").alias("value_number"),
            value_text.alias("value_text"),
        )

    def format_two_decimals(value: Column) -> Column:
        return when(value.isNotNull(), format_string("%.2f", F.round(value, 2)))

    num_copies, total_rows, total_mb, avg_throughput = map(
        col, ("copies", "total_rows", "total_mb", "avg_throughput")
    )
    job_rows = array(
        build_report_row(
            "Run Summary", col("job_name"), lit(None), format_timestamp("started_at")
        )
    )
    run_rows = array(
        build_report_row(
            "Execution Metrics",
            lit("Total Tables"),
            num_copies,
            num_copies.cast("string"),
        ),
        build_report_row(
            "Execution Metrics",
            lit("Total Rows Copied"),
            total_rows,
            format_number(total_rows, 0),
        ),
        build_report_row(
            "Execution Metrics",
            lit("Total Data Written (MB)"),
            total_mb,
            format_two_decimals(total_mb),
        ),
        build_report_row(
            "Performance",
            lit("Avg Throughput (MB/s)"),
            avg_throughput,
            format_two_decimals(avg_throughput),
        ),
    )
    totals_df = copy_log.groupingSets(
        [["run_id", "job_name"], ["run_id"]], "run_id", "job_name"
    ).agg(
        grouping("job_name").alias("whole_run"),
        F.min("created_at").alias("started_at"),
        copy_count(),
        *volume_aggs(),
        *avg_aggs("avg_throughput"),
    )
    return totals_df.select(
        "run_id", inline(when(col("whole_run") == 1, run_rows).otherwise(job_rows))
    )
