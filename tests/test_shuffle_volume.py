"""Tests that merges and refreshes of large tables avoid shuffling unnecessary rows and columns."""

import re
from datetime import datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tablewatch.facts.hours import hours_fact
from tablewatch.facts.postings import posting_fact
from tablewatch.loads import jobs, versioning
from tablewatch.operators import merge
from tablewatch.operators.joins import split_by_bloom_filter
from tablewatch.refresh.dataset import Dataset, RefreshRequest
from tablewatch.refresh.finance import build_fact
from tablewatch.sources.folder import read_table
from tests import awkward
from tests.support import assert_matches_sql, create_df, get_query_plan, rows_of


@pytest.fixture
def tiny_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.tablewatch.taskRows": "1000",
        }
    )


@pytest.fixture
def written():
    """Yield a function that returns the DataFrames written to Parquet so far."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        yield lambda: [call.args[0]._df for call in parquet_spy.call_args_list]


@pytest.mark.parametrize(("filter_bytes", "most"), [(16, 2000), (16_000, 240)])
def test_bloom_filter_split_preserves_rows_and_matches_even_when_saturated(
    spark, tiny_broadcasts, configure, filter_bytes, most
):
    configure({"spark.tablewatch.bloomFilterBytes": str(filter_bytes)})
    df = spark.range(2000).selectExpr("id", "nullif(id div 2, 0) as key")
    candidates, unmatched = (
        rows_of(part, "id")
        for part in split_by_bloom_filter(df, df.filter("id % 20 = 0"), ["key"])
    )
    assert sorted(candidates + unmatched) == [(row_id,) for row_id in range(2000)]
    assert all(row_id % 20 > 1 for (row_id,) in unmatched)
    assert len(candidates) <= most


def test_bloom_filter_split_handles_mixed_types_signed_zero_and_collation(
    spark, tiny_broadcasts
):
    collated_schema = "key string collate UTF8_LCASE"
    for left, right in [
        (create_df(spark, "key int", (1,)), create_df(spark, "key bigint", (1,))),
        (
            create_df(spark, "key double", (0.0,)),
            create_df(spark, "key double", (-0.0,)),
        ),
        (
            create_df(spark, collated_schema, ("a",)),
            create_df(spark, collated_schema, ("A",)),
        ),
    ]:
        assert [
            part.count() for part in split_by_bloom_filter(left, right, ["key"])
        ] == [1, 0]


def test_scd2_merge_joins_only_versions_that_may_expire(
    spark, warehouse, tiny_broadcasts
):
    validity_exprs = (
        "timestamp_ntz'2025-01-01' as valid_from",
        "cast(null as timestamp_ntz) as valid_to",
    )
    ids = spark.range(3000, numPartitions=3).toDF("rec_id")
    history = versioning.open_ledger_history(
        warehouse, ids.selectExpr("rec_id", "int(null) as amount", *validity_exprs)
    )
    snapshot = ids.selectExpr("rec_id", "if(rec_id % 50 = 0, 1, null) as amount")
    with patch.object(versioning, "lookup", wraps=versioning.lookup) as lookup_spy:
        versioning.merge_scd2_snapshot(history, snapshot, datetime(2025, 2, 1))
    assert lookup_spy.call_args.args[0].count() < 100
    version_counts = history.read().groupBy("amount", col("valid_to").isNull()).count()
    assert rows_of(version_counts) == [
        (None, False, 60),
        (None, True, 2940),
        (1, True, 60),
    ]


def test_wide_export_deduplication_groups_only_candidate_duplicates(
    spark, tiny_broadcasts
):
    rows = [
        (1, 1, None),
        (1, 2, True),
        (2, 3, True),
        (2, 4, False),
        (3, None, True),
        (None, 5, False),
    ]
    export = create_df(
        spark,
        "id int, version int, deleted boolean",
        *rows,
        (4, 6, False),
        (5, 7, True),
    )
    with patch.object(
        merge, "latest_per_key", wraps=merge.latest_per_key
    ) as latest_per_key_spy:
        records = merge.get_latest_active_records(
            export, ["id"], "version", "deleted", wide=True
        )
    assert latest_per_key_spy.call_args.args[0].count() == 5
    assert rows_of(records) == rows_of(
        merge.get_latest_active_records(export, ["id"], "version", "deleted")
    )
    assert rows_of(records) == [(2,), (3,), (4,)]


@pytest.mark.parametrize(("partition_by", "files"), [("id div 120", 12), ("id % 2", 2)])
def test_rewrite_shuffles_unchanged_rows_only_if_not_clustered_by_partition(
    spark, warehouse, tiny_broadcasts, partition_by, files
):
    table = warehouse.table(
        "t", initial=spark.range(240, numPartitions=12), partition_by=partition_by
    )
    table.rewrite(lambda df: df.filter("id > 0"), spark.range(1), on=["id"])
    assert rows_of(table.read()) == [(row_id,) for row_id in range(1, 240)]
    assert len(table.read().inputFiles()) == files


@pytest.mark.parametrize(
    "job", [jobs.ledger_incremental_load, jobs.snapshot_history_merge]
)
def test_bloom_filtered_merges_match_reference_sql(
    spark, tmp_path, tiny_broadcasts, configure, job
):
    configure({"spark.tablewatch.bloomFilterBytes": "160"})
    data_dir = awkward.write_tables(tmp_path, seed=3, size=200)
    assert_matches_sql(job, job(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    ("name", "fact"), [("fact_posting", posting_fact), ("fact_hours", hours_fact)]
)
def test_refresh_writes_full_fact_without_shuffling_derived_surrogate_keys(
    spark, awkward_dir, warehouse, written, name, fact
):
    read_source = partial(read_table, spark, awkward_dir)
    dataset = Dataset(warehouse, "finance", {name: build_fact(read_source, name)})
    dataset.refresh(RefreshRequest({name: []}))
    (written_df,) = (df for df in written() if "department_key" in df.columns)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_query_plan(written_df))
    assert shuffle_inputs and not any(
        re.search("department_key|main_account_key", columns)
        for columns in shuffle_inputs
    )

    actual = dataset.rows(name).drop("partition_name", "quarter_name")
    expected = fact(read_source)
    assert (actual.dtypes, rows_of(actual)) == (expected.dtypes, rows_of(expected))
