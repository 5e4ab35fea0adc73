"""The finance dataset: postings partitioned by month and hours partitioned by quarter."""

from dataclasses import replace
from datetime import MAXYEAR, MINYEAR, date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, zeroifnull

from tablewatch.facts.hours import hour_fact_columns, join_hour_sources
from tablewatch.facts.postings import (
    join_current_entries,
    posting_fact_columns,
    join_posting_sources,
)
from tablewatch.functions.clock import UNDATED, month_label, quarter_label
from tablewatch.functions.numbers import decimal_sum
from tablewatch.operators.history import filter_current
from tablewatch.operators.stacking import union_by_name
from tablewatch.refresh.dataset import PARTITION_COLUMN, PartitionedFact
from tablewatch.sources import Source, UnknownTableError

DATASET = "finance"
POSTINGS = "postings"
HOURS = "hours"
FACTS = FACT_POSTING, FACT_HOURS = "fact_posting", "fact_hours"
TABLES = (POSTINGS, HOURS, *FACTS)

_QUARTER_PARTITION_PATTERN = rf"[0-9]+Q[1-4]|{UNDATED}"
_MONTH_PARTITION_PATTERN = rf"[0-9]+Q(10[1-3]|20[4-6]|30[7-9]|41[0-2])|{UNDATED}"


def build_report_postings(
    ledger_lines: DataFrame, journal_entries: DataFrame
) -> DataFrame:
    """Join ledger lines to their current journal entries and select the reporting columns."""
    return join_current_entries(ledger_lines, journal_entries).select(
        "rec_id", "company", "accounting_date", "main_account", "amount"
    )


def partition_postings_by_month(postings: DataFrame) -> PartitionedFact:
    """Partition postings by month (e.g. ``2025Q206``), with a row count and total amount per partition."""
    period_columns = [
        month_label("accounting_date").alias(PARTITION_COLUMN),
        quarter_label("accounting_date").alias("quarter_name"),
    ]
    aggregates = [count("*").alias("rows"), decimal_sum("amount").alias("amount")]
    return PartitionedFact(
        postings.select(*period_columns, "*"),
        aggregates,
        _MONTH_PARTITION_PATTERN,
        partial(_partition_date_filter, "accounting_date"),
    )


def partition_hours_by_quarter(hours: DataFrame) -> PartitionedFact:
    """Partition hours by quarter (e.g. ``2025Q2``), with a row count and total hours per partition."""
    aggregates = [count("*").alias("rows"), decimal_sum("qty").alias("hours")]
    labelled_df = hours.select(quarter_label("trans_date").alias(PARTITION_COLUMN), "*")
    return PartitionedFact(
        labelled_df,
        aggregates,
        _QUARTER_PARTITION_PATTERN,
        partial(_partition_date_filter, "trans_date"),
    )


def build_fact(source: Source, table: str) -> PartitionedFact:
    """Build a finance fact table from the current records of the history tables."""
    if table == POSTINGS:
        return partition_postings_by_month(
            build_report_postings(
                filter_current(source("ledger_lines")), source("journal_entries")
            )
        )
    if table == HOURS:
        return partition_hours_by_quarter(filter_current(source("hour_trans")))
    if table == FACT_POSTING:
        columns = [PARTITION_COLUMN, "quarter_name", *posting_fact_columns()]
        return replace(
            partition_postings_by_month(join_posting_sources(source)), columns=columns
        )
    if table == FACT_HOURS:
        return replace(
            partition_hours_by_quarter(join_hour_sources(source)),
            columns=[PARTITION_COLUMN, *hour_fact_columns()],
        )
    raise UnknownTableError(
        f"the {DATASET} dataset has the tables {list(TABLES)}, not {table!r}"
    )


def combine_partition_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Combine totals with distinct column names into one row per partition, filling missing values with 0."""
    unioned_df = union_by_name(totals_dfs)
    metric_columns = [name for name in unioned_df.columns if name != PARTITION_COLUMN]
    return unioned_df.groupBy(PARTITION_COLUMN).agg(
        *[zeroifnull(F.max(name)).alias(name) for name in metric_columns]
    )


def _partition_date_filter(column: str, partition: str) -> Column:
    """Build the date predicate for a month or quarter partition. Years outside Python's date range match all rows."""
    if partition == UNDATED:
        return col(column).isNull()
    year_str, _, period = partition.partition("Q")
    year, (start_month, num_months) = int(year_str), (
        (int(period[1:]), 1) if period[1:] else (3 * int(period) - 2, 3)
    )
    if not MINYEAR <= year < MAXYEAR:
        return lit(True)
    start_date = lit(date(year, start_month, 1).isoformat()).cast("date")
    return (col(column) >= start_date) & (
        col(column) < add_months(start_date, num_months)
    )
