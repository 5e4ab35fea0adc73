"""Streaming views of the copy log: hourly totals and the validation status of each copy."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from tablewatch.functions.clock import truncate_to_hour
from tablewatch.logs.statuses import PASS, ROWCOUNT
from tablewatch.monitoring.copies import (
    copy_count,
    status_count_aggs,
    filter_successful,
    volume_aggs,
)
from tablewatch.operators.joins import lookup, anti_join
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources.folder import create_empty_df
from tablewatch.sources.partitioning import partition_by_month
from tablewatch.sources.scratch import materialize
from tablewatch.sources.warehouse import Warehouse
from tablewatch.streaming.base import (
    HourlyLog,
    StreamJob,
    is_batch_committed,
    rewrite_batch,
)

_WINDOW_KEYS = ("window_start", "job_name")

# A check matches a copy if it ran within this interval after the copy.
_CHECK_WINDOW = timedelta(hours=1)
_JOIN_KEYS = ("run_id", "table_name")


class CopyMetrics(StreamJob):
    """Aggregate copy counts, failures, volume and throughput per hour and job.

    Each batch adds its totals to those stored in the affected monthly partitions, so the query itself is stateless.
    """

    name = "copy_metrics"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        empty_df = _compute_hourly_totals(create_empty_df(warehouse.spark, "copy_log"))
        self.table = warehouse.table(
            "streams",
            self.name,
            initial=empty_df,
            partition_by=partition_by_month("window_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        totals_df = materialize(_compute_hourly_totals(batch_df), "totals")
        sum_aggs = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in _WINDOW_KEYS
        ]
        rewrite_batch(
            self.table,
            lambda existing_df: existing_df.unionByName(totals_df)
            .groupBy(*_WINDOW_KEYS)
            .agg(*sum_aggs),
            totals_df,
            batch_id,
        )

    def result(self) -> DataFrame:
        avg_throughput = try_divide("throughput_sum", "throughput_count")
        return (
            self.table.read()
            .withColumn("avg_throughput", avg_throughput)
            .drop("throughput_sum", "throughput_count")
        )


class CopyValidation(StreamJob):
    """Join successful copies to row-count checks for the same run and table within the following hour.

    A single log holds three record types: copies, stored as ``unvalidated``; checks, which have a null ``log_id``;
    and matches, which supersede the corresponding copy record. Each batch appends all three atomically.
    """

    name = "copy_validation"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        empty_df = self.prepare(
            create_empty_df(warehouse.spark, "copy_log"),
            create_empty_df(warehouse.spark, "validation_log"),
        )
        self.log = HourlyLog(
            warehouse, self.name, empty_df, coalesce("copied_at", "checked_at")
        )

    def prepare(
        self, copy_log_df: DataFrame, validation_log_df: DataFrame
    ) -> DataFrame:
        copies_df = filter_successful(copy_log_df).select(
            "log_id",
            *_JOIN_KEYS,
            col("created_at").alias("copied_at"),
            lit("unvalidated").alias("outcome")
        )
        outcome = (
            when(col("status") == PASS, "passed").otherwise("failed").alias("outcome")
        )
        checks_df = validation_log_df.filter(col("check_type") == ROWCOUNT)
        return union_by_name(
            [
                copies_df,
                checks_df.select("check_id", *_JOIN_KEYS, "checked_at", outcome),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.log.table, batch_id):
            return
        batch_df = materialize(batch_df, "batch")
        existing_df = self.log.read(
            {
                hour + offset
                for hour in self.log.hours_of(batch_df)
                for offset in (-1, 0, 1)
            }
        )
        matched_df = union_by_name(
            [
                _join_copies_to_checks(
                    batch_df, union_by_name([existing_df, batch_df])
                ),
                _join_copies_to_checks(existing_df, batch_df),
            ]
        )
        self.log.append(
            matched_df.select(*batch_df.columns).unionByName(batch_df), batch_id
        )

    def result(self) -> DataFrame:
        copies_df = self.log.read().filter(col("log_id").isNotNull())
        matched_df = copies_df.filter(col("check_id").isNotNull())
        unmatched_df = anti_join(
            copies_df.filter(col("check_id").isNull()), matched_df, ["log_id"]
        )
        return matched_df.unionByName(unmatched_df).select(
            "log_id",
            "check_id",
            "run_id",
            "table_name",
            "copied_at",
            "checked_at",
            "outcome",
        )


def _compute_hourly_totals(copies_df: DataFrame) -> DataFrame:
    throughput_aggs = F.sum("throughput_mbps").alias("throughput_sum"), count(
        "throughput_mbps"
    ).alias("throughput_count")
    hourly_groups = copies_df.groupBy(
        truncate_to_hour("created_at").alias("window_start"), "job_name"
    )
    return hourly_groups.agg(
        copy_count(), *status_count_aggs(), *volume_aggs(), *throughput_aggs
    )


def _join_copies_to_checks(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the copy records in ``left_df`` to the check records in ``right_df``.

    The copy's hour bucket is part of the join key, which avoids a Cartesian product when a run copies and
    checks the same table throughout the day.
    """
    copies_df = left_df.filter(col("check_id").isNull()).select(
        *_JOIN_KEYS,
        truncate_to_hour("copied_at").alias("copy_hour"),
        "log_id",
        "copied_at"
    )
    candidate_hours = array(
        truncate_to_hour("checked_at"), truncate_to_hour("checked_at") - _CHECK_WINDOW
    )
    checks_df = right_df.filter(col("log_id").isNull()).select(
        *_JOIN_KEYS,
        explode(candidate_hours).alias("copy_hour"),
        "check_id",
        "checked_at",
        "outcome"
    )
    is_within_window = col("checked_at").between(
        col("copied_at"), col("copied_at") + _CHECK_WINDOW
    )
    return lookup(
        copies_df,
        checks_df,
        [*_JOIN_KEYS, "copy_hour"],
        "inner",
        where=is_within_window,
    )
