"""Dataset refresh jobs that read from a data directory."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewatch.errors import JobFailed
from tablewatch.operators.stacking import union_by_name
from tablewatch.refresh import finance, status
from tablewatch.refresh.dataset import (
    FULL,
    PARTITION_COLUMN,
    TRANSACTIONAL,
    Dataset,
    RefreshRequest,
    Result,
)
from tablewatch.sources.folder import read_table
from tablewatch.sources.warehouse import Warehouse


class RefreshError(JobFailed):
    """Raised when a refresh is not allowed to start or cannot be fully applied."""


def refresh_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each dataset can be refreshed, based on its latest refresh status."""
    return status.get_refresh_decisions(read_table(spark, data_dir, "activity_events"))


def refresh_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    table: str = finance.POSTINGS,
    partitions: Sequence[str] = (),
    refresh_type: str = FULL,
    commit_mode: str = TRANSACTIONAL,
    check_status: bool = True,
) -> DataFrame:
    """Refresh the given partitions of a finance table (all by default) and return its totals before and after."""
    if table not in finance.TABLES:
        raise RefreshError(f"{finance.DATASET} has no table {table!r}")
    request = RefreshRequest({table: partitions}, refresh_type, commit_mode)
    dataset = _build_finance_dataset(spark, data_dir, warehouse_dir, request)
    previous_totals_df = dataset.totals(table)
    result = _apply_refresh(
        dataset,
        request,
        read_table(spark, data_dir, "activity_events") if check_status else None,
    )
    comparison_df = finance.combine_partition_totals(
        _add_column_suffix(previous_totals_df, "before"),
        _add_column_suffix(dataset.totals(table), "after"),
    )
    is_refreshed = (
        col(PARTITION_COLUMN).isin(*result.refreshed[table]).alias("refreshed")
    )
    return comparison_df.select(
        PARTITION_COLUMN, is_refreshed, *comparison_df.columns[1:]
    )


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    partitions: Mapping[str, Sequence[str]],
    refresh_type: str = FULL,
    commit_mode: str = TRANSACTIONAL,
    check_status: bool = True,
) -> DataFrame:
    """Refresh partitions of multiple finance tables in one request and return their updated totals.

    ``partitions`` is keyed by table, e.g. ``{"fact_posting": ["2025Q206"], "fact_hours": []}``.
    An empty list refreshes the entire table.
    """
    request = RefreshRequest(partitions, refresh_type, commit_mode)
    dataset = _build_finance_dataset(spark, data_dir, warehouse_dir, request)
    result = _apply_refresh(
        dataset,
        request,
        read_table(spark, data_dir, "activity_events") if check_status else None,
    )
    return union_by_name(
        dataset.totals(table)
        .filter(col(PARTITION_COLUMN).isin(*names))
        .select(lit(table).alias("table_name"), "*")
        for table, names in result.refreshed.items()
    )


def _build_finance_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str, request: RefreshRequest
) -> Dataset:
    """Build a dataset of the requested tables. Unknown tables are skipped here and reported by the refresh."""
    source = partial(read_table, spark, data_dir)
    facts = {
        table: finance.build_fact(source, table)
        for table in request.partitions
        if table in finance.TABLES
    }
    return Dataset(Warehouse(spark, warehouse_dir), finance.DATASET, facts)


def _apply_refresh(
    dataset: Dataset, request: RefreshRequest, activity_events: DataFrame | None
) -> Result:
    result = (
        dataset.refresh(request)
        if activity_events is None
        else dataset.refresh_if_idle(request, activity_events)
    )
    if not result.succeeded:
        raise RefreshError("; ".join(result.errors))
    return result


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != PARTITION_COLUMN}
    )
