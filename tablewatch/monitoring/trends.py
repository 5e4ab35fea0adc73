"""Copy log trend metrics. Window functions run over daily, monthly or per-table aggregates, never raw log rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    lag,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
)

from tablewatch.functions.clock import truncate_to_month, within_days
from tablewatch.functions.numbers import count_equal, percent
from tablewatch.logs.statuses import FULL, INCREMENTAL
from tablewatch.monitoring.copies import (
    copy_count,
    log_date,
    avg_aggs,
    filter_recent,
    filter_successful,
    volume_aggs,
)


def find_degraded_tables(
    copy_log: DataFrame,
    as_of: datetime,
    threshold: float = 0.8,
    recent_days: int = 3,
    baseline_days: tuple[int, int] = (14, 7),
) -> DataFrame:
    """Return tables whose recent average throughput is below ``threshold`` times their baseline average."""
    baseline_start_days, baseline_end_days = baseline_days
    throughput = col("throughput_mbps")
    recent_avg = col("recent_avg")
    baseline_avg = col("previous_avg")
    return (
        filter_recent(filter_successful(copy_log), as_of, baseline_start_days)
        .groupBy("table_name")
        .agg(
            avg(when(within_days("created_at", as_of, recent_days), throughput)).alias(
                "recent_avg"
            ),
            avg(
                when(~within_days("created_at", as_of, baseline_end_days), throughput)
            ).alias("previous_avg"),
        )
        .filter(recent_avg < baseline_avg * threshold)
        .withColumn("change_pct", percent(recent_avg - baseline_avg, baseline_avg))
    )


def compute_throughput_moving_average(
    copy_log: DataFrame, as_of: datetime, days: int = 30, window_size: int = 7
) -> DataFrame:
    """Compute daily average throughput and its moving average over the last ``window_size`` days with copies."""
    daily_df = (
        filter_recent(copy_log, as_of, days)
        .groupBy(log_date())
        .agg(*avg_aggs("avg_throughput"))
    )
    moving_window = Window.orderBy("log_date").rowsBetween(
        1 - window_size, Window.currentRow
    )
    return daily_df.withColumn("moving_avg", avg("avg_throughput").over(moving_window))


def compute_monthly_growth(copy_log: DataFrame) -> DataFrame:
    """Compute each table's monthly copy volume and its growth over the previous calendar month."""
    monthly_df = (
        filter_successful(copy_log)
        .groupBy("table_name", truncate_to_month("created_at").alias("month_start"))
        .agg(copy_count(), *volume_aggs())
    )
    month_window = Window.partitionBy("table_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    lagged_df = monthly_df.withColumn(
        "previous_rows", when(is_consecutive, lag("total_rows").over(month_window))
    )
    growth = col("total_rows").cast("decimal(20,0)") - col("previous_rows")
    return lagged_df.withColumn("growth_pct", percent(growth, "previous_rows"))


def compute_weekday_seasonality(copy_log: DataFrame) -> DataFrame:
    """Compute each table's average incremental load size by weekday (Monday = 1) and its ratio to the table average."""
    weekday_df = (
        filter_successful(copy_log)
        .filter((col("load_type") == INCREMENTAL) & col("rows_copied").isNotNull())
        .groupBy(
            "table_name", (weekday(to_date("created_at")) + 1).alias("day_of_week")
        )
        .agg(
            copy_count(),
            *avg_aggs("avg_rows"),
            F.sum(col("rows_copied").cast("double")).alias("rows")
        )
    )
    table_window = Window.partitionBy("table_name")
    overall_avg = F.sum("rows").over(table_window) / F.sum("copies").over(table_window)
    return weekday_df.withColumn(
        "seasonal_index", try_divide("avg_rows", overall_avg)
    ).drop("rows")


def compute_incremental_savings(copy_log: DataFrame) -> DataFrame:
    """Compute the percentage of rows, bytes and time saved by incremental versus full loads for each table."""

    def avg_metric(metric: str, load_type: str) -> Column:
        return avg(when(col("load_type") == load_type, col(metric)))

    def savings_pct(metric: str) -> Column:
        return 100 * (
            1 - try_divide(avg_metric(metric, INCREMENTAL), avg_metric(metric, FULL))
        )

    return (
        filter_successful(copy_log)
        .filter(col("load_type").isin(FULL, INCREMENTAL))
        .groupBy("table_name")
        .agg(
            count_equal("load_type", FULL).alias("full_loads"),
            count_equal("load_type", INCREMENTAL).alias("incremental_loads"),
            avg_metric("rows_copied", FULL).alias("full_avg_rows"),
            avg_metric("rows_copied", INCREMENTAL).alias("incremental_avg_rows"),
            savings_pct("rows_copied").alias("rows_saved_pct"),
            savings_pct("data_written_mb").alias("mb_saved_pct"),
            savings_pct("duration_seconds").alias("time_saved_pct"),
        )
    )


def estimate_daily_cost(copy_log: DataFrame, units_per_hour: float = 10) -> DataFrame:
    """Estimate each table's daily copy cost in capacity units, with its share of the day's cost and running total."""

    def to_capacity_units(seconds: Column) -> Column:
        return seconds / 3600 * units_per_hour

    daily_df = copy_log.groupBy(log_date(), "table_name").agg(
        copy_count(), coalesce(F.sum("duration_seconds"), lit(0)).alias("total_seconds")
    )
    day_window = Window.partitionBy("log_date")
    cumulative_window = Window.partitionBy("table_name").orderBy("log_date")
    return daily_df.withColumns(
        {
            "cost_units": to_capacity_units(col("total_seconds")),
            "day_share_pct": percent(
                "total_seconds", F.sum("total_seconds").over(day_window)
            ),
            "cumulative_units": to_capacity_units(
                F.sum("total_seconds").over(cumulative_window)
            ),
        }
    )
