from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from tablewatch.refresh import finance
from tablewatch.refresh.dataset import Dataset, RefreshRequest
from tablewatch.refresh.jobs import RefreshError, refresh_partitions
from tests.support import create_df, rows_of, table

Q1 = date(2025, 1, 1)
Q2 = date(2025, 4, 1)
Q3 = date(2025, 7, 1)
INITIAL_ROWS = [(Q1, 1), (Q2, 1), (None, 1)]


@pytest.fixture
def dataset(spark, warehouse):
    """Seed tables "a" and "b" with ``INITIAL_ROWS`` and return a dataset factory that takes new source rows."""

    def create_dataset(*rows, qty=col("qty")):
        hours = (
            create_df(spark, "trans_date date, qty int", *rows)
            .repartition(1)
            .withColumn("qty", qty)
        )
        return Dataset(
            warehouse,
            "finance",
            dict.fromkeys("ab", finance.partition_hours_by_quarter(hours)),
        )

    create_dataset(*INITIAL_ROWS).refresh(RefreshRequest({"a": [], "b": []}))
    return create_dataset


def get_stored_hours(dataset, table_name="a"):
    return dict(rows_of(dataset.recount(table_name), "partition_name", "hours"))


def totals(dataset, table_name="a"):
    return dict(rows_of(dataset.totals(table_name), "partition_name", "hours"))


def qty_failing_on(trans_date):
    return when(col("trans_date") == trans_date, raise_error("made to fail")).otherwise(
        col("qty")
    )


@pytest.mark.parametrize(
    "arguments", [({},), ({"a": []}, "Full"), ({"a": []}, "full", "partial")]
)
def test_refresh_request_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        RefreshRequest(*arguments)


def test_full_refresh_overwrites_only_requested_partitions(dataset):
    finance_dataset = dataset((Q1, 2), (Q3, 2), (None, 2))
    undated_files = finance_dataset.rows("a", ["undated"]).inputFiles()
    result = finance_dataset.refresh(RefreshRequest({"a": ["2025Q1", "2025Q2"]}))
    assert (result.succeeded, result.refreshed) == (True, {"a": {"2025Q1", "2025Q2"}})
    assert (
        get_stored_hours(finance_dataset)
        == totals(finance_dataset)
        == {"2025Q1": 2, "undated": 1}
    )
    assert finance_dataset.rows("a", ["undated"]).inputFiles() == undated_files

    finance_dataset.refresh(RefreshRequest({"b": []}))
    assert (
        get_stored_hours(finance_dataset, "b")
        == totals(finance_dataset, "b")
        == {"2025Q1": 2, "2025Q3": 2, "undated": 2}
    )


def test_rows_and_totals_can_be_refreshed_independently_and_cleared(dataset):
    finance_dataset = dataset((Q1, 2))
    finance_dataset.refresh(RefreshRequest({"a": ["2025Q1"]}, "dataOnly"))
    assert (
        get_stored_hours(finance_dataset)["2025Q1"],
        totals(finance_dataset)["2025Q1"],
    ) == (2, 1)
    dataset((Q1, 3)).refresh(RefreshRequest({"a": ["2025Q1"]}, "calculate"))
    assert (
        get_stored_hours(finance_dataset)["2025Q1"],
        totals(finance_dataset)["2025Q1"],
    ) == (2, 2)
    finance_dataset.refresh(RefreshRequest({"a": ["2025Q1", "undated"]}, "clearValues"))
    assert get_stored_hours(finance_dataset) == totals(finance_dataset) == {"2025Q2": 1}


def test_automatic_refresh_detects_changes_that_do_not_affect_totals(dataset):
    auto_request = RefreshRequest({"a": []}, "automatic")
    assert dataset(*INITIAL_ROWS).refresh(auto_request).refreshed == {"a": set()}
    updated_rows = [(date(2025, 1, 2), 1), (Q2, 1), (Q3, None)]
    assert dataset(*updated_rows).refresh(auto_request).refreshed == {
        "a": {"2025Q1", "2025Q3", "undated"}
    }
    dataset_with_duplicate = dataset(*updated_rows, (Q3, None))
    assert dataset_with_duplicate.refresh(
        RefreshRequest({"a": ["2025Q1"]}, "automatic")
    ).refreshed == {"a": set()}
    dataset_with_duplicate.refresh(RefreshRequest({"a": ["2025Q3"]}, "dataOnly"))
    assert dataset_with_duplicate.refresh(auto_request).refreshed == {"a": {"2025Q3"}}


def test_dropped_column_triggers_automatic_refresh_only_once(spark, warehouse):
    def refresh(hours):
        facts = {"a": finance.partition_hours_by_quarter(hours)}
        return (
            Dataset(warehouse, "finance", facts)
            .refresh(RefreshRequest({"a": []}, "automatic"))
            .refreshed["a"]
        )

    df = create_df(spark, "trans_date date, qty int, note string", (Q1, 1, "x"))
    assert [refresh(df), refresh(df.drop("note")), refresh(df.drop("note"))] == [
        {"2025Q1"},
        {"2025Q1"},
        set(),
    ]


def test_transactional_refresh_leaves_all_tables_unchanged_on_failure(dataset):
    finance_dataset = dataset((Q1, 2), (Q2, 2), qty=qty_failing_on(Q2))
    assert not finance_dataset.refresh(
        RefreshRequest({"a": ["2025Q1", "bad"]})
    ).succeeded
    assert not finance_dataset.refresh(
        RefreshRequest({"a": ["2025Q1"], "unknown": []})
    ).succeeded
    with pytest.raises(Exception, match="made to fail"):
        finance_dataset.refresh(RefreshRequest({"a": ["2025Q1"], "b": ["2025Q2"]}))
    assert (
        set(get_stored_hours(finance_dataset).values())
        == set(totals(finance_dataset).values())
        == {1}
    )


def test_partial_batch_commits_successful_partitions_and_reports_errors(dataset):
    finance_dataset = dataset((Q1, 2), (Q2, 2), qty=qty_failing_on(Q2))
    result = finance_dataset.refresh(
        RefreshRequest(
            {"a": ["2025Q1", "2025Q2", "bad"], "b": ["bad"]}, "full", "partialBatch"
        )
    )
    assert (result.refreshed, len(result.errors)) == ({"a": {"2025Q1"}}, 3)
    assert get_stored_hours(finance_dataset) == {"2025Q1": 2, "2025Q2": 1, "undated": 1}
    assert set(get_stored_hours(finance_dataset, "b").values()) == {1}


def test_refresh_if_idle_skips_refreshing_or_disabled_dataset(spark, dataset):
    finance_dataset = dataset((Q1, 2))

    def refresh_with_history(*statuses):
        events = [
            {
                "activity_type": "Refresh",
                "table_name": "finance",
                "event_at": datetime(2025, 1, day),
                "status": status,
            }
            for day, status in enumerate(statuses, start=1)
        ]
        return finance_dataset.refresh_if_idle(
            RefreshRequest({"a": ["2025Q1"]}), table(spark, "activity_events", *events)
        ).succeeded

    assert not any(
        refresh_with_history("Completed", status)
        for status in ("Unknown", "Disabled", None)
    )
    assert get_stored_hours(finance_dataset)["2025Q1"] == 1
    assert refresh_with_history() and refresh_with_history("Disabled", "Failed")


def test_refresh_partitions_rejects_month_outside_its_quarter(
    spark, sample_dir, warehouse
):
    with pytest.raises(RefreshError, match="2025Q207"):
        refresh_partitions(
            spark,
            sample_dir,
            warehouse_dir=warehouse.root,
            partitions=["2025Q207"],
            check_status=False,
        )
