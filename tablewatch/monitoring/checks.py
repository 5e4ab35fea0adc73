"""Reports on the validation log. A null match flag never counts as a match."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    map_from_arrays,
    to_date,
    try_element_at,
    when,
)

from tablewatch.functions.clock import (
    boundaries_between,
    timestamp_ntz_lit,
    timeliness_score,
    within_days,
)
from tablewatch.functions.numbers import count_equal, count_percent, percent
from tablewatch.logs.statuses import CHECKSUM, ERROR, FAIL, MEDALLION, PASS, ROWCOUNT
from tablewatch.monitoring import copies
from tablewatch.operators.joins import many_to_many_join
from tablewatch.operators.ordering import add_row_number

# Scorecard weights in percent, and the minimum overall score for each grade.
COMPLETENESS_WEIGHT = 40
ACCURACY_WEIGHT = 40
TIMELINESS_WEIGHT = 20
GRADE_THRESHOLDS = {90: "🟢 Excellent", 75: "🟡 Good", 50: "🟠 Fair", 0: "🔴 Poor"}


def is_check_type(check_type: str) -> Column:
    """Return a predicate matching checks of the given type."""
    return col("check_type") == check_type


def is_failed_row_count() -> Column:
    """Return a predicate matching row-count checks that failed or errored."""
    return is_check_type(ROWCOUNT) & col("status").isin(FAIL, ERROR)


def is_failed_checksum() -> Column:
    """Return a predicate matching checksum checks whose ``is_match`` is false (not null)."""
    return is_check_type(CHECKSUM) & ~col("is_match")


def _get_recent_row_count_checks(
    validation_log: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    return validation_log.filter(
        is_check_type(ROWCOUNT) & within_days("checked_at", as_of, days)
    )


def _check_count() -> Column:
    return count("*").alias("checks")


def get_latest_checks(validation_log: DataFrame) -> DataFrame:
    """Return the checks at the latest timestamp for each check type, with pass/fail indicators."""

    def format_layer_match(flag_col: str) -> Column:
        return when(is_check_type(MEDALLION), when(col(flag_col), "✓").otherwise("✗"))

    check_types = [ROWCOUNT, CHECKSUM, MEDALLION]
    max_timestamps = array(
        *[
            F.max(when(is_check_type(check_type), col("checked_at")))
            for check_type in check_types
        ]
    )
    latest_by_type = validation_log.agg(
        map_from_arrays(lit(check_types), max_timestamps)
    ).scalar()
    return validation_log.filter(
        col("checked_at") == try_element_at(latest_by_type, "check_type")
    ).select(
        "check_id",
        "check_type",
        "table_name",
        "column_name",
        "checked_at",
        "source_rows",
        "bronze_rows",
        "silver_rows",
        "gold_rows",
        "mismatch_count",
        "status",
        "source_sum",
        "bronze_sum",
        "difference",
        when(
            ~is_check_type(MEDALLION),
            when(col("is_match"), "✓ Pass").otherwise("✗ Fail"),
        ).alias("verdict"),
        format_layer_match("bronze_silver_match").alias("bronze_to_silver"),
        format_layer_match("silver_gold_match").alias("silver_to_gold"),
    )


def list_recent_checks(
    validation_log: DataFrame, as_of: datetime, days: int = 1
) -> DataFrame:
    """List recent row-count checks, numbered newest first in ``list_position``."""
    output_cols = [
        "table_name",
        "source_rows",
        "bronze_rows",
        "is_match",
        "status",
        "checked_at",
    ]
    checks_df = _get_recent_row_count_checks(validation_log, as_of, days).select(
        "check_id", *output_cols
    )
    numbered_df = add_row_number(
        checks_df, [desc("checked_at"), "check_id"], "list_position"
    )
    return numbered_df.select("check_id", "list_position", *output_cols)


def get_failed_row_counts(
    validation_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return recent failed or errored row-count checks, with the mismatch as a percentage of source rows."""
    return validation_log.filter(
        is_failed_row_count() & within_days("checked_at", as_of, days)
    ).select(
        "check_id",
        "checked_at",
        "run_id",
        "table_name",
        "source_rows",
        "bronze_rows",
        "mismatch_count",
        count_percent("mismatch_count", "source_rows").alias("mismatch_pct"),
        "status",
    )


def get_failed_checksums(
    validation_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return recent checksum mismatches, with their percentage difference and age in hours."""
    return validation_log.filter(
        is_failed_checksum() & within_days("checked_at", as_of, days)
    ).select(
        "check_id",
        "table_name",
        "column_name",
        "source_sum",
        "bronze_sum",
        "difference",
        percent("difference", "source_sum")
        .try_cast("decimal(10,4)")
        .alias("difference_pct"),
        "checked_at",
        boundaries_between("hour", "checked_at", timestamp_ntz_lit(as_of)).alias(
            "hours_ago"
        ),
    )


def compute_daily_pass_rate(
    validation_log: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute the daily status counts and pass rate of row-count checks."""
    return (
        _get_recent_row_count_checks(validation_log, as_of, days)
        .groupBy(to_date("checked_at").alias("check_date"))
        .agg(
            _check_count(),
            count_equal("status", PASS).alias("passed"),
            count_equal("status", FAIL).alias("failed"),
            count_equal("status", ERROR).alias("errors"),
        )
        .withColumn("success_pct", count_percent("passed", "checks"))
    )


def find_persistent_issues(
    validation_log: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return tables with row-count mismatches and their failure rates. Errored checks are not mismatches."""
    failure_count = count_equal("status", FAIL)
    return (
        _get_recent_row_count_checks(validation_log, as_of, days)
        .groupBy("table_name")
        .agg(
            _check_count(),
            failure_count.alias("failures"),
            count_percent(failure_count, count("*")).alias("failure_pct"),
            avg("mismatch_count").alias("avg_mismatch"),
            F.max("checked_at").alias("last_checked_at"),
        )
        .filter(col("failures") > 0)
    )


def compute_completeness(
    validation_log: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute each table's source-to-bronze row-count match rate and average mismatch."""
    return (
        _get_recent_row_count_checks(validation_log, as_of, days)
        .groupBy("table_name")
        .agg(
            _check_count(),
            avg("source_rows").alias("avg_source_rows"),
            avg("bronze_rows").alias("avg_bronze_rows"),
            avg("mismatch_count").alias("avg_mismatch"),
            count_percent(count_if("is_match"), count("*")).alias("completeness_pct"),
        )
    )


def summarize_gates(validation_log: DataFrame) -> DataFrame:
    """Summarise the row-count and checksum gates per run. Any check that did not pass counts as failed."""
    passed_count = count_if(
        when(is_check_type(ROWCOUNT), col("status") == PASS).otherwise(col("is_match"))
    )
    total_count = count("*")
    return (
        validation_log.filter(is_check_type(ROWCOUNT) | is_check_type(CHECKSUM))
        .groupBy("run_id", "check_type")
        .agg(
            total_count.alias("total_checks"),
            passed_count.alias("passed"),
            (total_count - passed_count).alias("failed"),
            count_percent(passed_count, total_count).alias("success_pct"),
            (passed_count == total_count).alias("gate_passed"),
            F.max("checked_at").alias("last_checked_at"),
        )
    )


def compute_validation_lag(
    validation_log: DataFrame, copy_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute the lag in minutes from each copy to each recent row-count check of the same run and table."""
    join_keys = ["run_id", "table_name"]
    checks_df = _get_recent_row_count_checks(
        validation_log, as_of, days
    ).withColumnRenamed("status", "validation_status")
    copies_df = copy_log.select(
        *join_keys, "log_id", "rows_copied", col("created_at").alias("copied_at")
    )
    return many_to_many_join(checks_df, copies_df, join_keys, "inner").select(
        "check_id",
        "log_id",
        "table_name",
        "copied_at",
        "checked_at",
        boundaries_between("minute", "copied_at", "checked_at").alias("lag_minutes"),
        "rows_copied",
        "source_rows",
        "validation_status",
    )


def compute_validation_coverage(
    validation_log: DataFrame, copy_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Report whether each recently copied table has had a row-count check since its last successful copy."""
    last_copy_df = copies.compute_table_performance(copy_log, as_of, days).select(
        "table_name", "last_copy_at"
    )
    last_check_df = (
        validation_log.filter(is_check_type(ROWCOUNT))
        .groupBy("table_name")
        .agg(F.max("checked_at").alias("last_checked_at"))
    )
    return last_copy_df.join(last_check_df, "table_name", "left").withColumn(
        "coverage",
        when(col("last_checked_at").isNull(), "✗ Never Validated")
        .when(col("last_checked_at") < col("last_copy_at"), "⚠ Validation Outdated")
        .otherwise("✓ Up to Date"),
    )


def build_scorecard(
    validation_log: DataFrame,
    as_of: datetime,
    days: int = 7,
    require_checksums: bool = True,
) -> DataFrame:
    """Grade each table on completeness (row counts), accuracy (checksums) and timeliness (last row-count check).

    Each recent row-count check is paired with every checksum of the same run and table, and all pairs have
    equal weight. A check with no checksums counts as one pair, which fails on accuracy if
    ``require_checksums`` is set. Pair counts are computed by multiplication, without materializing the join.
    """

    def count_pairs(check_count_col: str, checksum_count: Column) -> Column:
        return F.sum(
            col(check_count_col).cast("decimal(13,0)")
            * checksum_count.cast("decimal(13,0)")
        )

    is_recent_row_count = is_check_type(ROWCOUNT) & within_days(
        "checked_at", as_of, days
    )
    is_checksum = is_check_type(CHECKSUM)
    matched_checksum_count = when(
        bool_or(is_checksum), count_if(is_checksum & col("is_match"))
    )
    run_stats_df = (
        validation_log.filter(is_recent_row_count | is_checksum)
        .groupBy("run_id", "table_name")
        .agg(
            count_if(is_recent_row_count).alias("counts"),
            count_if(is_recent_row_count & col("is_match")).alias("good_counts"),
            greatest(count_if(is_checksum), lit(1)).alias("sums"),
            matched_checksum_count.otherwise(0 if require_checksums else 1).alias(
                "good_sums"
            ),
            F.max(when(is_recent_row_count, col("checked_at"))).alias("counted_at"),
        )
    )
    table_stats_df = (
        run_stats_df.filter(col("counts") > 0)
        .groupBy("table_name")
        .agg(
            count_pairs("counts", col("sums")).alias("pairings"),
            count_pairs("good_counts", col("sums")).alias("complete"),
            count_pairs("counts", col("good_sums")).alias("accurate"),
            timeliness_score(F.max("counted_at"), as_of).alias("timeliness"),
        )
    )
    # Use integer arithmetic so floating-point error cannot turn a score of 90 into 89.999... and lower the grade.
    weighted_sum = (
        COMPLETENESS_WEIGHT * col("complete")
        + ACCURACY_WEIGHT * col("accurate")
        + (TIMELINESS_WEIGHT * col("timeliness") / 100).cast("int") * col("pairings")
    )
    grade_cases = [
        when(weighted_sum >= min_score * col("pairings"), grade)
        for min_score, grade in GRADE_THRESHOLDS.items()
    ]
    return table_stats_df.select(
        "table_name",
        percent("complete", "pairings").alias("completeness"),
        percent("accurate", "pairings").alias("accuracy"),
        "timeliness",
        (weighted_sum.cast("double") / col("pairings")).alias("overall_score"),
        coalesce(*grade_cases).alias("grade"),
    )
