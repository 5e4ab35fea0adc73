"""Determine whether a dataset can be refreshed, based on its latest refresh status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tablewatch.logs.statuses import FAILED
from tablewatch.operators.merge import latest_per_key

# An in-progress refresh is reported with status "Unknown".
RUNNING, DISABLED = "Unknown", "Disabled"
GO, WAIT, BLOCKED = "go", "wait", "blocked"


def get_refresh_decisions(activity_events: DataFrame) -> DataFrame:
    """Return a decision per dataset: ``wait`` if refreshing, ``blocked`` if disabled, else ``go`` (even if failed)."""
    refresh_events = activity_events.filter(
        (col("activity_type") == "Refresh") & col("table_name").isNotNull()
    )
    refresh_events = refresh_events.select(
        "table_name", "event_at", "event_id", "status", "error_message"
    )
    status = coalesce("status", lit(RUNNING))
    return latest_per_key(
        refresh_events, ["table_name"], struct("event_at", "event_id")
    ).select(
        col("table_name").alias("dataset"),
        col("event_at").alias("last_refresh_at"),
        status.alias("last_status"),
        when(status == RUNNING, WAIT)
        .when(status == DISABLED, BLOCKED)
        .otherwise(GO)
        .alias("decision"),
        when(status == FAILED, col("error_message")).alias("error_message"),
    )


def get_dataset_decision(activity_events: DataFrame, dataset: str) -> str:
    """Return the refresh decision for one dataset, defaulting to ``go`` if it has never been refreshed."""
    decision_row = get_refresh_decisions(
        activity_events.filter(col("table_name") == dataset)
    ).first()
    return decision_row.decision if decision_row else GO
