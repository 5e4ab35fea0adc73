"""Reconcile fact totals with their sources by finding rows that joins duplicate or drop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tablewatch.facts.hours import (
    TRANSACTION_KEYS,
    get_cost_postings,
    group_price_details,
    filter_project_hours,
)
from tablewatch.facts.postings import get_dimension_versions, get_entry_versions
from tablewatch.facts.vendors import with_vendor_voucher
from tablewatch.functions.numbers import count_equal
from tablewatch.operators.history import RETIRED_COLUMN, filter_current
from tablewatch.operators.joins import lookup
from tablewatch.sources import Source


def audit_posting_fanout(source: Source) -> DataFrame:
    """Return current posting lines that are dropped or duplicated in the fact, with the cause and amount difference.

    The sum of ``excess_amount`` equals the fact total minus the ledger total.
    """
    is_active = ~col(RETIRED_COLUMN)
    headers = get_entry_versions(source("journal_entries")).withColumn(
        "has_header", is_active
    )
    entries = (
        with_vendor_voucher(headers, source("vendor_vouchers"))
        .groupBy("entry_id")
        .agg(
            count_if(is_active).alias("entry_rows"),
            bool_or("has_header").alias("has_header"),
        )
        .filter(col("entry_rows") != 1)
    )
    dimensions = get_dimension_versions(source("master_data")).groupBy("dimension_id")
    dimensions = dimensions.agg(count_if(is_active).alias("dimension_rows"))

    entry_rows, dimension_rows = (
        coalesce(name, lit(1)) for name in ("entry_rows", "dimension_rows")
    )
    fact_rows = entry_rows * dimension_rows
    cause = (
        when(~col("has_header"), "entry_deleted")
        .when(dimension_rows == 0, "dimension_deleted")
        .when(entry_rows == 0, "voucher_link_deleted")
        .when(entry_rows > 1, "several_entries_or_vouchers")
        .otherwise("several_dimensions")
    )
    lines = lookup(
        lookup(filter_current(source("ledger_lines")), entries, ["entry_id"]),
        dimensions,
        ["dimension_id"],
    )
    return lines.filter(fact_rows != 1).select(
        "rec_id",
        "entry_id",
        "dimension_id",
        "amount",
        fact_rows.alias("fact_rows"),
        cause.alias("cause"),
        (col("amount") * (fact_rows - 1)).cast("decimal(38,2)").alias("excess_amount"),
    )


def audit_hour_fanout(hour_trans: DataFrame, hour_details: DataFrame) -> DataFrame:
    """Return bookings with multiple cost, sale or posting rows, and the excess hours they add to the fact.

    The fan-out factor is the product of the match counts, so the many-to-many join is never materialized.
    """
    price_counts = group_price_details(hour_details).agg(
        count_equal("record_type", "cost").alias("cost_rows"),
        count_equal("record_type", "sale").alias("sale_rows"),
    )
    posting_keys = [*TRANSACTION_KEYS, "voucher"]
    posting_counts = (
        get_cost_postings(hour_details)
        .groupBy(*posting_keys)
        .agg(count("*").alias("posting_rows"))
    )
    count_cols = ["cost_rows", "sale_rows", "posting_rows"]
    cost_rows, sale_rows, posting_rows = (greatest(name, lit(1)) for name in count_cols)
    return (
        lookup(
            lookup(filter_project_hours(hour_trans), price_counts, TRANSACTION_KEYS),
            posting_counts,
            posting_keys,
        )
        .fillna(0, count_cols)
        .select(
            "rec_id",
            *TRANSACTION_KEYS,
            "project_id",
            "qty",
            *count_cols,
            (cost_rows * sale_rows * posting_rows).alias("factor")
        )
        .filter(col("factor") > 1)
        .withColumn(
            "excess_hours", (col("qty") * (col("factor") - 1)).cast("decimal(38,2)")
        )
    )
