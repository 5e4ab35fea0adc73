"""Reconcile the source's full ledger export with the warehouse to find changes that incremental loads miss.

The source row for a key is its export row with the highest ``row_version``. Checks that compare only keys
and totals union both sides and aggregate once, which avoids a join and reduces hot keys before the shuffle.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    lit,
    max_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.functions.numbers import decimal_sum, is_true
from tablewatch.operators.joins import lookup
from tablewatch.operators.merge import latest_per_key, get_latest_active_records
from tablewatch.operators.stacking import union_by_name
from tablewatch.validation.gates import TOLERANCE

KEY = "rec_id"
VERSION = "row_version"
DELETED = "is_deleted"
CHANGED_AT = "modified_at"


def find_missed_deletes_and_inserts(
    export: DataFrame, target: DataFrame, watermark: datetime
) -> DataFrame:
    """Return target keys hard- or soft-deleted in the source, and unloaded keys the watermark has already passed."""
    combined = union_by_name(
        [export.select(KEY, VERSION, DELETED, CHANGED_AT), target.select(KEY, "amount")]
    )
    key_summary = (
        combined.filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            count_if(col(VERSION).isNull()).alias("target_rows"),
            F.sum("amount").cast("decimal(38,2)").alias("target_amount"),
            F.max(VERSION).isNotNull().alias("in_source"),
            is_true(max_by(DELETED, VERSION)).alias(DELETED),
            max_by(CHANGED_AT, VERSION).alias("source_modified_at"),
        )
    )
    in_target = col("target_rows") > 0
    pending = is_true(col("source_modified_at") > timestamp_ntz_lit(watermark))
    finding = (
        when(~col("in_source"), "hard_deleted")
        .when(in_target & col(DELETED), "soft_deleted")
        .when(~in_target & ~col(DELETED) & ~pending, "never_loaded")
    )
    return key_summary.filter(finding.isNotNull()).select(
        KEY,
        finding.alias("finding"),
        "target_rows",
        "target_amount",
        "source_modified_at",
    )


def trace_keys(
    export: DataFrame, ledger_lines: DataFrame, journal_entries: DataFrame
) -> DataFrame:
    """Return keys absent from the source or any layer, classified as orphaned, retired or missing in a layer.

    Bronze holds all versions of a line, silver the current ones, and gold the current ones whose entry is not deleted.
    """
    is_current = col("valid_to").isNull()
    deleted_entries = (
        journal_entries.groupBy(col("rec_id").alias("entry_id"))
        .agg((~bool_or(is_current)).alias("entry_deleted"))
        .filter(col("entry_deleted"))
    )
    warehouse_keys = lookup(ledger_lines, deleted_entries, ["entry_id"]).select(
        KEY,
        lit(True).alias("in_bronze"),
        is_current.alias("in_silver"),
        (is_current & col("entry_deleted").isNull()).alias("in_gold"),
    )
    layer_flags = ["in_source", "in_bronze", "in_silver", "in_gold"]
    in_source, in_bronze, in_silver, in_gold = map(col, layer_flags)
    finding = (
        when(~in_source & in_silver, "orphaned")
        .when(~in_source, "retired")
        .when(~in_bronze, "missing_in_bronze")
        .when(~in_silver, "missing_in_silver")
        .when(~in_gold, "missing_in_gold")
    )
    return (
        union_by_name(
            [export.select(KEY, lit(True).alias("in_source")), warehouse_keys]
        )
        .filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*[is_true(bool_or(flag)).alias(flag) for flag in layer_flags])
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def find_mismatched_rows(
    export: DataFrame, target: DataFrame, watermark: datetime
) -> DataFrame:
    """Return target rows that differ from the source, the differing columns, and whether a later load will fix them."""
    compare_columns = sorted(
        set(export.columns) & set(target.columns) - {KEY, CHANGED_AT}
    )
    source = col("source")
    latest = latest_per_key(export, [KEY], VERSION).select(
        KEY, struct(*compare_columns, CHANGED_AT).alias("source")
    )
    mismatches = concat_ws(
        ",",
        *[when(~col(name).eqNullSafe(source[name]), name) for name in compare_columns]
    )
    return (
        lookup(target, latest, [KEY], "inner")
        .filter(mismatches != "")
        .select(
            KEY,
            mismatches.alias("differing_columns"),
            source["amount"].alias("source_amount"),
            col("amount").alias("target_amount"),
            when(source[CHANGED_AT] > timestamp_ntz_lit(watermark), "pending")
            .otherwise("missed")
            .alias("cause"),
        )
    )


def compare_totals_by_account(
    export: DataFrame, target: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare source and target row counts and amounts by account and currency to locate checksum failures."""
    group_by = ["main_account", "currency"]
    active = get_latest_active_records(
        export.select(KEY, VERSION, DELETED, *group_by, "amount"),
        [KEY],
        VERSION,
        DELETED,
    )
    combined, in_source = _union_source_and_target(active, target, *group_by, "amount")
    totals = combined.groupBy(*group_by).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
        decimal_sum(when(in_source, col("amount"))).alias("source_sum"),
        decimal_sum(when(~in_source, col("amount"))).alias("target_sum"),
    )
    difference = F.abs(col("source_sum") - col("target_sum"))
    return totals.withColumns(
        {
            "difference": difference,
            "rows_match": col("source_rows") == col("target_rows"),
            "sum_match": difference < tolerance,
        }
    )


def estimate_distinct_keys(
    export: DataFrame, target: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct keys per account in the source, the target and their union, without shuffling the keys.

    A theta sketch retains the ``2 ** sketch_bits`` smallest key hashes: it is exact up to that many keys and within
    about 1% beyond. A union trims it to exactly those hashes, so row order and duplicates do not affect the estimate.
    """

    def estimate_union(left: str, right: str) -> Column:
        return theta_sketch_estimate(theta_union(left, right, sketch_bits))

    combined, in_source = _union_source_and_target(export, target, "main_account", KEY)
    sketches = combined.groupBy("main_account").agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
        theta_sketch_agg(when(in_source, col(KEY)), sketch_bits).alias("source"),
        theta_sketch_agg(when(~in_source, col(KEY)), sketch_bits).alias("target"),
    )
    return sketches.withColumns(
        {
            "source_keys": estimate_union("source", "source"),
            "target_keys": estimate_union("target", "target"),
            "combined_keys": estimate_union("source", "target"),
        }
    ).drop("source", "target")


def _union_source_and_target(
    source: DataFrame, target: DataFrame, *columns: str
) -> tuple[DataFrame, Column]:
    tagged = [
        df.select(*columns, lit(flag).alias("_in_source"))
        for df, flag in ((source, True), (target, False))
    ]
    return union_by_name(tagged), col("_in_source")
