"""Predict the expected row count of each copy, so that unusually high or low volumes can be detected.

The log row count is decomposed into additive effects by median polish (Tukey, "Exploratory Data Analysis",
1977). Medians are robust to outliers such as empty or oversized copies, and do not depend on row order.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    percentile,
    to_date,
    weekday,
)

from tablewatch.functions.clock import boundaries_between, timestamp_ntz_lit
from tablewatch.monitoring.copies import filter_successful
from tablewatch.operators.joins import lookup
from tablewatch.sources.scratch import materialize

# Effect -> (group keys, shrinkage constant: the sample count at which the effect is halved), coarse to fine.
_EFFECTS = {
    "level": (["load_type"], 0),
    "table_size": (["table_name"], 0),
    "weekend_lull": (["load_type", "weekend"], 3),
    "table_change_rate": (["table_name", "load_type"], 1),
    "table_weekend": (["table_name", "load_type", "weekend"], 2),
}

# Tables grow over time, so sample weights decay from this maximum to a floor of 1, with a four-week half-life.
_MAX_RECENCY_WEIGHT = 32
_HALF_LIFE_HOURS = 28 * 24


def _add_weekend_flag(copies_df: DataFrame) -> DataFrame:
    return copies_df.withColumn("weekend", weekday(to_date("created_at")) >= 5)


@dataclass(frozen=True)
class RowCountModel:
    """Additive model of log row counts. ``effects`` has one row per table, load type and weekend flag."""

    effects: DataFrame

    @classmethod
    def fit(cls, copies_df: DataFrame, cutoff: datetime) -> "RowCountModel":
        """Fit on the copies before ``cutoff`` in one scan; later steps use only a few aggregated rows per table."""
        age_hours = boundaries_between("hour", "created_at", timestamp_ntz_lit(cutoff))
        weight = greatest(
            ceil(_MAX_RECENCY_WEIGHT * F.pow(0.5, age_hours / _HALF_LIFE_HOURS)), lit(1)
        )
        # An exact median stores a count per distinct value; rounding to two decimals keeps cardinality under 4,400.
        log_row_count = F.round(log1p("rows_copied"), 2)
        effects_df = (
            _add_weekend_flag(
                copies_df.filter(col("created_at") < timestamp_ntz_lit(cutoff))
            )
            .groupBy("table_name", "load_type", "weekend")
            .agg(
                percentile(log_row_count, 0.5, weight).alias("unexplained"),
                count("*").alias("copies"),
            )
        )
        for name, (keys, shrinkage) in _EFFECTS.items():
            window = Window.partitionBy(*keys)
            sample_count = F.sum("copies").over(window)
            median_residual = percentile("unexplained", 0.5, col("copies")).over(window)
            effects_df = effects_df.withColumn(
                name, median_residual * sample_count / (sample_count + shrinkage)
            )
            effects_df = effects_df.withColumn(
                "unexplained", col("unexplained") - col(name)
            )
        return cls(materialize(effects_df, "row-count-model"))

    def predict(self, copies_df: DataFrame) -> DataFrame:
        """Add an ``expected_rows`` column. Unseen tables or load types fall back to the remaining effects."""
        enriched_df = _add_weekend_flag(copies_df)
        for name, (keys, _) in _EFFECTS.items():
            enriched_df = lookup(
                enriched_df,
                self.effects.select(*keys, name).distinct(),
                keys,
                nulls_match=True,
            )
        enriched_df = enriched_df.withColumn(
            "level", coalesce("level", self.effects.agg(median("level")).scalar())
        )
        log_row_count = sum(coalesce(name, lit(0.0)) for name in _EFFECTS)
        return enriched_df.select(
            *copies_df.columns,
            expm1(greatest(log_row_count, lit(0.0))).alias("expected_rows")
        )


def expected_rows(copy_log: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Predict row counts for successful copies in the last ``days`` days, using a model fitted on earlier ones."""
    cutoff = as_of - timedelta(days=days)
    valid_df = filter_successful(copy_log).filter(col("rows_copied") >= 0)
    valid_df = valid_df.select(
        "log_id", "table_name", "load_type", "created_at", "rows_copied"
    )
    return RowCountModel.fit(valid_df, cutoff).predict(
        valid_df.filter(col("created_at") >= timestamp_ntz_lit(cutoff))
    )
