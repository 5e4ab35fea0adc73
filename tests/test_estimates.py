"""Validate approximate jobs against exact results and evaluate models on held-out copy log records."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p, when

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.monitoring import jobs
from tablewatch.monitoring.anomalies import TailModel, detect_copy_anomalies
from tablewatch.monitoring.baselines import (
    METRICS,
    QUANTILES,
    detect_outliers,
    compute_percentiles,
)
from tablewatch.monitoring.forecast import expected_rows
from tablewatch.settings import AS_OF
from tablewatch.sources.folder import read_table
from tablewatch.validation.jobs import approximate_key_counts
from tablewatch.validation.reconciliation import estimate_distinct_keys
from tests.support import assert_same_rows, rows_of, run_sql, table

WEEK_AGO = AS_OF - timedelta(days=7)


def assert_quantiles(estimates, values):
    values, count = sorted(values), len(values)
    assert estimates.value_count == count
    for name, quantile in QUANTILES.items():
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count) + 1
        assert (
            values[max(min_rank, 1) - 1]
            <= estimates[name]
            <= values[min(max_rank, count) - 1]
        )


def copies(spark, *metric_rows):
    defaults = {"table_name": "t", "status": "Success"}
    rows = [
        {"log_id": f"{i:04d}", **defaults, **dict(zip(METRICS, row))}
        for i, row in enumerate(metric_rows)
    ]
    return table(spark, "copy_log", *rows)


def test_percentiles_are_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        """SELECT table_name, metric, list(value)
           FROM (FROM copy_log WHERE status = 'Success')
           UNPIVOT (value FOR metric IN (duration_seconds, throughput_mbps))
           GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        (row.table_name, row.metric): row
        for row in jobs.copy_metric_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for table_name, metric, values in groups:
        assert_quantiles(estimates[table_name, metric], values)


def test_percentiles_are_accurate_across_many_partitions(spark):
    log_df = spark.range(300_000, numPartitions=40).select(
        lit("t").alias("table_name"),
        lit("Success").alias("status"),
        F.pow("id", 2).alias("speed"),
    )
    assert_quantiles(
        compute_percentiles(log_df, ["speed"]).first(),
        [float(i) ** 2 for i in range(300_000)],
    )


def test_key_counts_are_exact_for_small_accounts(spark, data_dir):
    _, exact_counts = run_sql(
        """SELECT main_account, count(*) FILTER (exported), count(*) FILTER (NOT exported),
                  count(DISTINCT rec_id) FILTER (exported), count(DISTINCT rec_id) FILTER (NOT exported),
                  count(DISTINCT rec_id)
           FROM (SELECT main_account, rec_id, true AS exported FROM ledger_export
                 UNION ALL SELECT main_account, rec_id, false FROM ledger_lines WHERE valid_to IS NULL)
           GROUP BY main_account""",
        data_dir,
    )
    assert_same_rows(rows_of(approximate_key_counts(spark, data_dir)), exact_counts)


def test_large_account_key_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    source_df, target_df = (
        spark.range(start, start + 400_000).select(
            lit(1).alias("main_account"), col("id").alias("rec_id")
        )
        for start in (0, 100_000)
    )
    columns = ("source_keys", "target_keys", "combined_keys")
    (estimates,) = rows_of(estimate_distinct_keys(source_df, target_df), *columns)
    assert estimates == pytest.approx((400_000, 400_000, 500_000), rel=0.04)
    assert rows_of(
        estimate_distinct_keys(
            source_df.union(source_df).repartition(5), target_df.coalesce(1)
        ),
        *columns,
    ) == [estimates]


def test_outlier_detection_ignores_constant_metrics_nulls_and_nans(spark):
    log_df = copies(spark, *[(10, 0.1, 1)] * 20, (1000, 0.1, None), (None, math.nan, 1))
    assert rows_of(detect_outliers(log_df), "log_id", "metric") == [
        ("0020", "rows_copied")
    ]


def test_flags_exactly_top_decile_by_anomaly_score(spark, data_dir):
    scored_pdf = jobs.copy_anomaly_model(spark, data_dir).toArrow().to_pandas()
    ranked_pdf = scored_pdf.sort_values(
        ["anomaly_score", "log_id"], ascending=[False, True]
    )
    num_flagged = math.ceil(len(scored_pdf) / 10)
    assert (
        len(scored_pdf)
        == read_table(spark, data_dir, "copy_log").dropna(subset=list(METRICS)).count()
    )
    assert list(ranked_pdf.is_anomaly) == [True] * num_flagged + [False] * (
        len(scored_pdf) - num_flagged
    )
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert (scored_pdf.groupby(list(METRICS)).anomaly_score.nunique() == 1).all()


def test_flags_extreme_values_of_each_metric_regardless_of_row_order(spark, large_dir):
    log_df = read_table(spark, large_dir, "copy_log")
    result_df = detect_copy_anomalies(log_df)
    scored_pdf = result_df.toArrow().to_pandas()
    for metric in METRICS:
        assert scored_pdf.nlargest(
            math.ceil(len(scored_pdf) / 1000), metric, keep="all"
        ).is_anomaly.all()
    assert rows_of(detect_copy_anomalies(log_df.repartition(5))) == rows_of(result_df)


def test_flags_extreme_values_in_narrow_range(spark):
    rng = random.Random(6)
    metric_rows = [
        (100_000_000 + i, rng.uniform(1, 100), rng.randrange(1, 1000))
        for i in range(5000)
    ]
    largest_df = detect_copy_anomalies(copies(spark, *metric_rows)).where(
        "rows_copied >= 100004995"
    )
    assert rows_of(largest_df, "is_anomaly") == [(True,)] * 5


def test_flags_multivariate_outlier(spark):
    rng = random.Random(5)
    samples = [(rng.uniform(1, 100), rng.randrange(1, 100)) for _ in range(500)]
    inliers = [
        (int(throughput * duration * 1000), throughput, duration)
        for throughput, duration in samples
    ]
    log_df = copies(spark, (500_000, 80.0, 80), *inliers)
    assert (
        detect_copy_anomalies(log_df).where(col("log_id") == "0000").first().is_anomaly
    )


def test_out_of_range_and_invalid_values_get_high_finite_scores(spark):
    model = TailModel.fit(copies(spark, *[(size, 1.0, size) for size in range(1, 50)]))
    holdout_df = copies(spark, (25, 1.0, 25), (-5, math.nan, 25), (25, math.inf, 0))
    scores = rows_of(model.score(holdout_df), "log_id", "anomaly_score")
    assert all(scores[0][1] < score < math.inf for _, score in scores[1:])


@pytest.mark.parametrize("sample", ["medium_dir", "large_dir"])
def test_row_count_predictions_outperform_per_table_mean_on_holdout_week(
    spark, request, sample
):
    log_df = read_table(spark, request.getfixturevalue(sample), "copy_log")
    train_df = log_df.where("status = 'Success' AND rows_copied >= 0").where(
        col("created_at") < timestamp_ntz_lit(WEEK_AGO)
    )
    baseline_df = train_df.groupBy("table_name").agg(
        avg(log1p("rows_copied")).alias("mean"), F.count("*").alias("seen")
    )
    actual = log1p("rows_copied")
    model_error, baseline_error = (
        expected_rows(log_df, AS_OF)
        .join(baseline_df.where("seen >= 20"), "table_name")
        .agg(
            avg(F.abs(log1p("expected_rows") - actual)),
            avg(F.abs(col("mean") - actual)),
        )
        .first()
    )
    assert model_error < 0.4 * baseline_error


def test_predictions_are_independent_of_holdout_metrics_and_row_order(
    spark, medium_dir
):
    log_df = read_table(spark, medium_dir, "copy_log")
    factor = when(col("created_at") < timestamp_ntz_lit(WEEK_AGO), 1).otherwise(9)
    perturbed_df = log_df.withColumn(
        "rows_copied", factor * col("rows_copied")
    ).repartition(5)
    expected, actual = (
        rows_of(expected_rows(df, AS_OF), "log_id", "expected_rows")
        for df in (log_df, perturbed_df)
    )
    assert expected == actual


def test_predicts_for_unseen_tables_unseen_load_types_and_empty_history(spark):
    def make_log_row(table_name, load_type, rows_copied, days_ago):
        values = {
            "table_name": table_name,
            "load_type": load_type,
            "rows_copied": rows_copied,
        }
        return values | {
            "status": "Success",
            "created_at": AS_OF - timedelta(days=days_ago),
        }

    holdout_rows = [
        make_log_row("t", "Full", 0, 1),
        make_log_row("new", "Full", 0, 1),
        make_log_row("t", None, 0, 1),
    ]
    train_rows = [
        make_log_row("t", "Full", 1000, 30),
        make_log_row("t", "Full", -1, 30),
    ]
    predictions_df = expected_rows(
        table(spark, "copy_log", *train_rows, *holdout_rows), AS_OF
    )
    assert [
        row_count for (row_count,) in rows_of(predictions_df, "expected_rows")
    ] == pytest.approx([1000] * 3, rel=0.01)
    assert (
        rows_of(
            expected_rows(table(spark, "copy_log", *holdout_rows), AS_OF),
            "expected_rows",
        )
        == [(0.0,)] * 3
    )
