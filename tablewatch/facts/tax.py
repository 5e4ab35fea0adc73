"""Aggregate tax transactions by posting line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_sum

from tablewatch.facts import codes
from tablewatch.operators.history import filter_current
from tablewatch.operators.joins import lookup

_ATTRIBUTES = (
    "voucher",
    "trans_date",
    "tax_code",
    "tax_direction",
    "tax_group",
    "item_group",
    "tax_currency",
)
_AMOUNTS = ("base_amount", "tax_value", "tax_amount", "tax_in_cost")


def aggregate_tax_by_line(tax_records: DataFrame) -> DataFrame:
    """Return one row per ``line_id`` with the sums of its taxed amounts and the maximum of every other column.

    The source stores the same link under multiple ids, so links are deduplicated before aggregation.
    """
    links = filter_current(tax_records, "link").select(
        "line_id", "relationship", "company", "tax_id"
    )
    taxed_transactions = (
        filter_current(tax_records, "trans")
        .filter(col("tax_code") != codes.UNTAXED_CODE)
        .select(col("rec_id").alias("tax_id"), "company", *_ATTRIBUTES, *_AMOUNTS)
    )
    return (
        lookup(links.distinct(), taxed_transactions, ["tax_id", "company"], "inner")
        .groupBy("line_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("relationship", "company", *_ATTRIBUTES)
            ],
            *[
                try_sum(name).try_cast("decimal(32,16)").alias(name)
                for name in _AMOUNTS
            ],
        )
    )
