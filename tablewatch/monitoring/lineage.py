"""Table lineage and parent-child run hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tablewatch.functions.numbers import count_equal
from tablewatch.logs.statuses import FAILED, SUCCESS
from tablewatch.operators.graph import reachable, roll_up
from tablewatch.operators.joins import lookup

_RUN_TOTAL_COLUMNS = ("copies", "failed_copies", "total_rows", "total_seconds")


def find_table_dependencies(activity_events: DataFrame) -> DataFrame:
    """Return all direct and transitive table dependencies, with the shortest path length in ``hops``."""
    transforms_df = activity_events.filter(
        (col("activity_type") == "Transform") & (col("status") == SUCCESS)
    )
    edges_df = transforms_df.select(
        "upstream_table", col("table_name").alias("downstream_table")
    )
    return reachable(edges_df, "upstream_table", "downstream_table")


def roll_up_run_totals(activity_events: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Compute copy totals for each run, including all of its descendants.

    A run with multiple parents, or in a cycle, is counted once per ancestor. Copies are pre-aggregated per
    run before being joined to the hierarchy.
    """
    run_events_df = activity_events.filter(
        (col("activity_type") == "Run") & col("run_id").isNotNull()
    )
    edges_df = run_events_df.select(col("parent_run_id").alias("top"), "run_id")
    endpoints = array(
        struct("run_id", (col("top") != col("run_id")).alias("has_parent")),
        struct(col("top").alias("run_id"), lit(False).alias("has_parent")),
    )
    runs_df = (
        edges_df.select(inline(endpoints))
        .filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg((count_if("has_parent") == 0).alias("is_root"))
    )
    run_totals_df = copy_log.groupBy("run_id").agg(
        count("*").alias("copies"),
        count_equal("status", FAILED).alias("failed_copies"),
        F.sum("rows_copied").alias("total_rows"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
    node_metrics_df = lookup(runs_df, run_totals_df, ["run_id"]).select(
        col("run_id").alias("node"),
        lit(1).cast("bigint").alias("runs"),
        *[zeroifnull(name).alias(name) for name in _RUN_TOTAL_COLUMNS],
    )
    rollup_df = roll_up(
        edges_df.toDF("parent", "node"), node_metrics_df
    ).withColumnRenamed("node", "run_id")
    return lookup(rollup_df, runs_df, ["run_id"]).select(
        "run_id",
        "is_root",
        (col("runs") - 1).alias("descendants"),
        col("depth").alias("depth_below"),
        *_RUN_TOTAL_COLUMNS,
    )
