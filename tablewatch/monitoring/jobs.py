"""Monitoring jobs that read from a data folder, or from a warehouse folder holding this library's own run logs.

Lookback windows such as "the last week" end at ``as_of``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewatch.monitoring import (
    anomalies,
    baselines,
    checks,
    copies,
    forecast,
    lineage,
    overview,
    registry,
    trends,
)
from tablewatch.monitoring.inputs import read_monitored
from tablewatch.settings import AS_OF


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latest run: its totals, its copies, and its row-count and checksum results."""
    read_input = partial(read_monitored, spark, data_dir)
    return overview.summarize_latest_run(
        read_input("copy_log"), read_input("validation_log")
    )


def daily_alert_digest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the last day's failed copies, checks and loads into alert rows."""
    read_input = partial(read_monitored, spark, data_dir)
    return overview.build_alert_digest(
        read_input("copy_log"),
        read_input("validation_log"),
        read_input("table_config"),
        as_of,
    )


def copy_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the copies with the latest log timestamp."""
    return copies.summarize_latest_batch(read_monitored(spark, data_dir, "copy_log"))


def copy_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full copy log, numbered newest first for pagination."""
    return copies.list_copy_history(read_monitored(spark, data_dir, "copy_log"))


def copy_daily_performance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report run count, volume, throughput and success rate per day for the last 30 days."""
    return copies.compute_daily_performance(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def copy_table_performance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the volume, duration and throughput of each table's successful copies in the last week."""
    return copies.compute_table_performance(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def copy_failures(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List all failed copies with their errors and age."""
    return copies.failures(read_monitored(spark, data_dir, "copy_log"), as_of)


def copy_slowest_tables(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the ten tables with the longest mean copy duration in the last week."""
    return copies.get_slowest_tables(read_monitored(spark, data_dir, "copy_log"), as_of)


def copy_volume_by_day(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Track each table's mean copied rows and size per day for the last 30 days."""
    return copies.compute_daily_volume(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def copy_hourly_pattern(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report copy count, duration and throughput by hour of day for the last week."""
    return copies.compute_hourly_pattern(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def copy_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run as long-format report rows of section, metric and value."""
    return copies.summarize_runs(read_monitored(spark, data_dir, "copy_log"))


def throughput_degradation(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag tables whose throughput fell below 80 percent of their historical baseline."""
    return trends.find_degraded_tables(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def throughput_moving_average(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Show daily mean throughput with its seven-day moving average."""
    return trends.compute_throughput_moving_average(
        read_monitored(spark, data_dir, "copy_log"), as_of
    )


def volume_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each table's copied volume month over month."""
    return trends.compute_monthly_growth(read_monitored(spark, data_dir, "copy_log"))


def load_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's incremental load volume by day of week with its baseline."""
    return trends.compute_weekday_seasonality(
        read_monitored(spark, data_dir, "copy_log")
    )


def incremental_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's savings from incremental loads compared with full loads."""
    return trends.compute_incremental_savings(
        read_monitored(spark, data_dir, "copy_log")
    )


def copy_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's daily copy cost in capacity units."""
    return trends.estimate_daily_cost(read_monitored(spark, data_dir, "copy_log"))


def copy_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration and throughput percentiles per table, as baselines for alerts."""
    return baselines.compute_percentiles(read_monitored(spark, data_dir, "copy_log"))


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag copies whose row count, throughput or duration is a z-score outlier for their table and load type."""
    return baselines.detect_outliers(read_monitored(spark, data_dir, "copy_log"))


def copy_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised anomaly detection and flag the most anomalous 10 percent of copies."""
    return anomalies.detect_copy_anomalies(read_monitored(spark, data_dir, "copy_log"))


def expected_row_count_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict row counts for the last week's copies, using a model fitted on earlier ones."""
    return forecast.expected_rows(read_monitored(spark, data_dir, "copy_log"), as_of)


def validation_latest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the most recent row-count, checksum and cross-layer checks with pass/fail indicators."""
    return checks.get_latest_checks(read_monitored(spark, data_dir, "validation_log"))


def validation_last_day(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the last day's row-count checks, newest first."""
    return checks.list_recent_checks(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def validation_failures(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the last week's row-count checks that failed or errored."""
    return checks.get_failed_row_counts(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def checksum_failures(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the last week's checksum mismatches with their percentage difference and age."""
    return checks.get_failed_checksums(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def validation_success_rate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Track the daily pass rate of row-count checks for the last 30 days."""
    return checks.compute_daily_pass_rate(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def validation_persistent_issues(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List tables with row-count mismatches in the last 30 days, with their failure rates."""
    return checks.find_persistent_issues(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def validation_completeness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each table's source-to-bronze row-count match rate and average mismatch for the last 30 days."""
    return checks.compute_completeness(
        read_monitored(spark, data_dir, "validation_log"), as_of
    )


def validation_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run passed its row-count and checksum quality gates."""
    return checks.summarize_gates(read_monitored(spark, data_dir, "validation_log"))


def validation_lag(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the lag between each copy and its row-count check."""
    read_input = partial(read_monitored, spark, data_dir)
    return checks.compute_validation_lag(
        read_input("validation_log"), read_input("copy_log"), as_of
    )


def validation_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that every recently copied table has been validated since its last copy."""
    read_input = partial(read_monitored, spark, data_dir)
    return checks.compute_validation_coverage(
        read_input("validation_log"), read_input("copy_log"), as_of
    )


def validation_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    require_checksums: bool = True
) -> DataFrame:
    """Grade each table on its recent row-count checks, its checksums and the time since the last check."""
    validation_log = read_monitored(spark, data_dir, "validation_log")
    return checks.build_scorecard(
        validation_log, as_of, require_checksums=require_checksums
    )


def registry_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Show every registered table's load state, time since its last load and freshness category."""
    return registry.get_load_states(
        read_monitored(spark, data_dir, "table_config"), as_of
    )


def registry_attention(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the registered tables whose load failed, is stale or is overdue."""
    return registry.find_unhealthy_tables(
        read_monitored(spark, data_dir, "table_config"), as_of
    )


def registry_stats(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate registry statistics for all tables, active tables and tables loaded in the last day."""
    return registry.totals(read_monitored(spark, data_dir, "table_config"), as_of)


def run_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up copy metrics through the parent-child run hierarchy, to any depth."""
    read_input = partial(read_monitored, spark, data_dir)
    return lineage.roll_up_run_totals(
        read_input("activity_events"), read_input("copy_log")
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's direct and transitive downstream dependents."""
    return lineage.find_table_dependencies(
        read_monitored(spark, data_dir, "activity_events")
    )
