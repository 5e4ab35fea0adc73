"""Per-table baselines for copy metrics: percentiles and z-score outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnan,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tablewatch.monitoring.copies import filter_successful
from tablewatch.operators.joins import lookup, materialize_for_broadcast

METRICS = ("rows_copied", "throughput_mbps", "duration_seconds")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_percentiles(
    copy_log: DataFrame,
    metrics: Sequence[str] = ("duration_seconds", "throughput_mbps"),
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per table and metric, each within ``relative_error`` of its true rank.

    Tasks build small mergeable quantile sketches, so no task has to hold all the values for a table.
    """
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(
                col(metric).cast("double"),
                [*QUANTILES.values()],
                int(1 / relative_error),
            ).alias("estimates"),
        )
        for metric in metrics
    ]
    percentile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_successful(copy_log)
        .groupBy("table_name")
        .agg(array(*summaries).alias("summaries"))
        .select("table_name", inline("summaries"))
        .filter(col("value_count") > 0)
        .select("table_name", "metric", "value_count", *percentile_cols)
    )


def detect_outliers(copy_log: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return the metrics of successful copies whose absolute z-score exceeds ``z_threshold``.

    The mean and standard deviation are aggregated per table and load type, then joined back. A window
    function would shuffle all of a table's copies into one task.
    """
    group_keys = ["table_name", "load_type"]
    copies_df = filter_successful(copy_log).select(
        "log_id", *group_keys, *[col(name).cast("double") for name in METRICS]
    )
    stats_df = copies_df.groupBy(*group_keys).agg(
        *[avg(name).alias(f"{name}_mean") for name in METRICS],
        *[
            when(F.min(name) < F.max(name), stddev_samp(name)).alias(f"{name}_stddev")
            for name in METRICS
        ],
    )
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            *group_keys,
            col(name).alias("metric_value"),
            col(f"{name}_mean").alias("group_mean"),
            col(f"{name}_stddev").alias("group_stddev"),
        )
        for name in METRICS
    ]
    return (
        lookup(
            copies_df,
            materialize_for_broadcast(stats_df),
            group_keys,
            "inner",
            nulls_match=True,
        )
        .select("log_id", inline(array(*metric_structs)))
        .withColumn(
            "z_score",
            try_divide(col("metric_value") - col("group_mean"), "group_stddev"),
        )
        .filter((F.abs("z_score") > z_threshold) & ~isnan("z_score"))
    )
