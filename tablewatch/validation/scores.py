"""Data quality scores for the business tables: completeness, accuracy, timeliness and consistency."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from tablewatch.functions.clock import timeliness_score, within_days
from tablewatch.functions.numbers import percent
from tablewatch.logs.statuses import CHECKSUM, MEDALLION
from tablewatch.operators.profiling import profile_columns
from tablewatch.operators.stacking import union_by_name

WEIGHTS = {"completeness": 0.3, "accuracy": 0.3, "timeliness": 0.2, "consistency": 0.2}


def compute_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count, blank count and non-null percentage. Blank strings count as non-null."""
    non_null_count = col("row_count") - col("null_count")
    return profile_columns(tables).withColumn(
        "filled_pct", percent(non_null_count, "row_count")
    )


def compute_weighted_scores(
    tables: Mapping[str, DataFrame],
    validation_log: DataFrame,
    as_of: datetime,
    lookback_days: int = 7,
) -> DataFrame:
    """Score each table on its non-null rate, latest modification, and recent checksum and layer check pass rates.

    A check type with no recent runs scores 100, so the table is not penalized for it.
    """

    def pass_rate(check_type: str, passed: Column) -> Column:
        matches_type = col("check_type") == check_type
        return coalesce(
            percent(count_if(matches_type & passed), count_if(matches_type)), lit(100.0)
        )

    table_stats = [
        df.agg(
            lit(name).alias("table_name"),
            percent(sum(map(count, df.columns)), count("*") * len(df.columns)).alias(
                "filled"
            ),
            F.max("modified_at").alias("changed_at"),
        )
        for name, df in tables.items()
    ]
    checks = validation_log.filter(
        col("table_name").isin(*tables)
        & within_days("checked_at", as_of, lookback_days)
    )
    scores = (
        union_by_name([*table_stats, checks])
        .groupBy("table_name")
        .agg(
            zeroifnull(F.max("filled")).alias("completeness"),
            pass_rate(CHECKSUM, col("is_match")).alias("accuracy"),
            timeliness_score(F.max("changed_at"), as_of).alias("timeliness"),
            pass_rate(
                MEDALLION, col("bronze_silver_match") & col("silver_gold_match")
            ).alias("consistency"),
        )
    )
    return scores.withColumn(
        "quality_score", sum(col(name) * weight for name, weight in WEIGHTS.items())
    )
