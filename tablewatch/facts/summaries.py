"""Monthly totals of postings and hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tablewatch.facts import codes
from tablewatch.facts.hours import (
    TRANSACTION_KEYS,
    group_price_details,
    filter_project_hours,
)
from tablewatch.facts.postings import join_current_entries
from tablewatch.functions.clock import truncate_to_month
from tablewatch.functions.numbers import decimal_sum
from tablewatch.operators.history import filter_current
from tablewatch.operators.joins import lookup


def compute_monthly_balances(
    ledger_lines: DataFrame, journal_entries: DataFrame
) -> DataFrame:
    """Compute debit, credit, net and running balance per company, account and month.

    The window runs over one pre-aggregated row per month, regardless of how many postings an account has.
    """
    is_credit = col("is_credit").eqNullSafe(1)
    dated_entries = journal_entries.filter(col("accounting_date").isNotNull())
    monthly_totals = (
        join_current_entries(filter_current(ledger_lines), dated_entries)
        .groupBy(
            "company",
            "main_account",
            truncate_to_month("accounting_date").alias("month_start"),
        )
        .agg(
            count("*").alias("postings"),
            decimal_sum(when(~is_credit, col("amount"))).alias("debit_amount"),
            decimal_sum(when(is_credit, col("amount"))).alias("credit_amount"),
        )
        .withColumn("net_amount", col("debit_amount") + col("credit_amount"))
    )
    cumulative_window = Window.partitionBy("company", "main_account").orderBy(
        "month_start"
    )
    return monthly_totals.withColumn(
        "balance", F.sum("net_amount").over(cumulative_window)
    )


def compute_monthly_project_hours(
    hour_trans: DataFrame, hour_details: DataFrame
) -> DataFrame:
    """Sum hours, cost and chargeable sales per project and month, counting each booking once at its latest price."""

    def latest_price(record_type: str) -> Column:
        return F.max(
            when(col("record_type") == record_type, struct("rec_id", "price"))
        )["price"]

    prices = group_price_details(hour_details).agg(
        latest_price("cost").alias("cost_price"),
        latest_price("sale").alias("sales_price"),
    )
    chargeable_hours = when(codes.is_chargeable(), col("qty"))
    return (
        lookup(filter_project_hours(hour_trans), prices, TRANSACTION_KEYS)
        .groupBy(
            "company",
            "project_id",
            truncate_to_month("trans_date").alias("month_start"),
        )
        .agg(
            count("*").alias("bookings"),
            decimal_sum("qty").alias("total_hours"),
            decimal_sum(chargeable_hours).alias("chargeable_hours"),
            decimal_sum(col("cost_price") * col("qty"), scale=4).alias("cost_amount"),
            decimal_sum(col("sales_price") * chargeable_hours, scale=4).alias(
                "sales_amount"
            ),
        )
    )
