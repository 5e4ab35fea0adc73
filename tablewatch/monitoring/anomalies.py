"""Unsupervised anomaly detection for copies, based on empirical tail probabilities in the copy log.

The method follows ECOD (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions", 2022). The model stores exact quantiles per feature, spaced more densely towards both tails.
It is fitted on all rows, is deterministic, and grows only logarithmically with the row count.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    nanvl,
    posexplode,
)

from tablewatch.monitoring.baselines import METRICS
from tablewatch.operators.ordering import add_row_number

# Ratio between the tail sizes of consecutive quantiles.
_TAIL_GROWTH_FACTOR = 1.25


def _build_features() -> dict[str, Column]:
    """Return the three metrics plus the implied bytes per row, which exposes inconsistencies between them."""
    row_count, throughput, duration_seconds = (
        col(name).cast("double") for name in METRICS
    )
    features = dict(zip(METRICS, (row_count, throughput, duration_seconds)))
    features["bytes_per_row"] = (
        throughput * duration_seconds * 2**20 / greatest(row_count, lit(1.0))
    )
    return {name: nanvl(value, lit(math.inf)) for name, value in features.items()}


@dataclass(frozen=True)
class TailModel:
    """Per-feature quantiles. ``edges`` holds each feature's values at the 1-based ``ranks`` in the training data."""

    edges: dict[str, list[float]]
    ranks: list[int]
    copies_seen: int

    @classmethod
    def fit(cls, copies_df: DataFrame) -> "TailModel":
        features = _build_features()
        count = copies_df.count()
        tail_sizes = {
            int(_TAIL_GROWTH_FACTOR**step)
            for step in range(math.ceil(math.log(count / 2 + 1, _TAIL_GROWTH_FACTOR)))
        }
        ranks = sorted(tail_sizes | {count + 1 - size for size in tail_sizes})
        values_df = copies_df.select(
            posexplode(array(*features.values())).alias("signal", "value")
        )
        ranked_df = add_row_number(values_df, ["signal", "value"], "position")
        quantile_rows = sorted(
            ranked_df.filter(
                (col("position") - col("signal").cast("bigint") * count).isin(ranks)
            ).collect()
        )
        edges = {
            name: [row.value for row in quantile_rows if row.signal == index]
            for index, name in enumerate(features)
        }
        return cls(edges, ranks, count)

    def score(self, copies_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the log of the summed inverse tail probabilities, so one extreme feature can dominate."""
        inverse_tail_probs = [
            self._rarity(value, self.edges[name])
            for name, value in _build_features().items()
        ]
        return copies_df.withColumn("anomaly_score", log(sum(inverse_tail_probs)))

    def _rarity(self, value: Column, edges: list[float]) -> Column:
        """Return the inverse empirical tail probability. Values outside the training range score highest."""
        quantiles = lit(edges).cast("array<double>")
        ranks = lit([0, *self.ranks, self.copies_seen + 1])
        upper_tail_count = (
            self.copies_seen
            - ranks[F.size(F.filter(quantiles, lambda edge: edge < value))]
        )
        lower_tail_count = (
            ranks[F.size(F.filter(quantiles, lambda edge: edge <= value)) + 1] - 1
        )
        return (self.copies_seen + 1) / greatest(
            least(upper_tail_count, lower_tail_count), lit(0.5)
        )


def detect_copy_anomalies(
    copy_log_df: DataFrame, contamination: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Score every copy that has all three metrics, and flag the top ``contamination`` fraction, rounded up."""
    copies_df = copy_log_df.select("log_id", "table_name", *METRICS)
    for name in METRICS:
        copies_df = copies_df.filter(col(name).isNotNull())
    model = TailModel.fit(copies_df)
    ranked_df = add_row_number(
        model.score(copies_df), [desc("anomaly_score"), "log_id"], "rank"
    )
    return ranked_df.withColumn(
        "is_anomaly", col("rank") <= math.ceil(model.copies_seen * contamination)
    ).drop("rank")
