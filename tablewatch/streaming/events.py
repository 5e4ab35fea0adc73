"""Deduplicate the scheduler's at-least-once event feed and measure its arrival lag."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tablewatch.functions.clock import truncate_to_hour, seconds_between
from tablewatch.operators.joins import anti_join
from tablewatch.sources.folder import create_empty_df
from tablewatch.sources.partitioning import partition_by_month
from tablewatch.sources.scratch import materialize
from tablewatch.sources.warehouse import Warehouse
from tablewatch.streaming.base import HourlyLog, StreamJob, is_batch_committed

LATE_THRESHOLD_SECONDS = 3600

_TIMING_COLUMNS = ("event_id", "activity_type", "event_at", "enqueued_at")


def _append_deduplicated(
    log: HourlyLog, events_df: DataFrame, hours: Collection[int], batch_id: int
) -> None:
    """Append new events. Even late duplicates share the original's ``event_at``, so only that hour is scanned."""
    if not is_batch_committed(log.table, batch_id):
        log.append(
            anti_join(events_df.distinct(), log.read(hours), ["event_id"]), batch_id
        )


class EventLog(StreamJob):
    """An append-only, deduplicated log of the event feed."""

    name = "event_log"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        empty_df = self.prepare(create_empty_df(warehouse.spark, "activity_events"))
        self.log = HourlyLog(warehouse, self.name, empty_df, "event_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "event_id",
            "activity_type",
            "run_id",
            "job_name",
            "table_name",
            "status",
            "event_at",
            "enqueued_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _append_deduplicated(self.log, batch_df, self.log.hours_of(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


def compute_hourly_lag(events_df: DataFrame) -> DataFrame:
    """Compute arrival lag metrics per event-time hour and activity type."""
    lag_seconds = seconds_between("event_at", "enqueued_at")
    return events_df.groupBy(
        truncate_to_hour("event_at").alias("window_start"), "activity_type"
    ).agg(
        count("*").alias("event_count"),
        count_if(lag_seconds > LATE_THRESHOLD_SECONDS).alias("late_events"),
        (F.sum(lag_seconds).cast("double") / count("*")).alias("avg_lag_seconds"),
        F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
    )


class ArrivalLag(StreamJob):
    """Track hourly arrival lag. Each batch recomputes its hours from deduplicated events to avoid double counting."""

    name = "arrival_lag"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        empty_df = self.prepare(create_empty_df(warehouse.spark, "activity_events"))
        self.seen = HourlyLog(warehouse, f"{self.name}_events", empty_df, "event_at")
        monthly_partitioning = partition_by_month("window_start")
        self.table = warehouse.table(
            "streams",
            self.name,
            initial=compute_hourly_lag(empty_df),
            partition_by=monthly_partitioning,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_TIMING_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = self.seen.hours_of(batch_df)
        _append_deduplicated(self.seen, batch_df, hours, batch_id)
        updates_df = materialize(compute_hourly_lag(self.seen.read(hours)), "lag")
        self.table.rewrite(
            lambda existing_df: anti_join(
                existing_df, updates_df, ["window_start"]
            ).unionByName(updates_df),
            updates_df,
        )

    def result(self) -> DataFrame:
        return self.table.read()
