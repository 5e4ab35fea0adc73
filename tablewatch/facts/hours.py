"""The project hours fact table and its enrichment steps.

Every step is a left join: unmatched rows get nulls, and multiple matches cause fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, when

from tablewatch.facts import codes
from tablewatch.facts.invoicing import classify_invoice_statuses
from tablewatch.functions import ColumnOrName
from tablewatch.functions.clock import (
    SENTINEL_DATETIME,
    to_local_date,
    nullify_sentinel_date,
)
from tablewatch.functions.keys import (
    surrogate_key_columns,
    surrogate_key,
    unknown_member_key,
)
from tablewatch.operators.history import filter_current
from tablewatch.operators.joins import (
    JoinOrigins,
    many_to_many_join,
    lookup,
    materialize_for_broadcast,
    date_range_join,
)
from tablewatch.sources import Source

TRANSACTION_KEYS = ("trans_id", "company")
RATE_JOIN_KEYS = (
    "customer_account",
    "service_type",
    "payment_type",
    "management_service",
)


def filter_project_hours(hour_trans: DataFrame) -> DataFrame:
    """Return current project hour bookings, excluding absences."""
    return filter_current(hour_trans).filter(codes.is_project_work())


def get_cost_postings(hour_details: DataFrame) -> DataFrame:
    """Return the distinct ledger cost postings for hour transactions."""
    return (
        filter_current(hour_details, "posting")
        .filter(col("trans_type") == codes.HOUR_TRANS_TYPE)
        .filter(col("posting_type").isin(*codes.COST_POSTING_TYPES))
        .filter(~col("ledger_origin").isin(*codes.ELIMINATION_ORIGINS))
        .select(
            *TRANSACTION_KEYS, "voucher", "posting_type", "ledger_date", "dimension_id"
        )
        .distinct()
    )


def group_price_details(hour_details: DataFrame) -> GroupedData:
    """Group the current cost and sale rows by transaction."""
    return (
        filter_current(hour_details)
        .filter(col("record_type").isin("cost", "sale"))
        .groupBy(*TRANSACTION_KEYS)
    )


def get_resource_worker_mapping(master_data: DataFrame) -> DataFrame:
    """Map ``resource_id`` to ``personnel_number`` for person resources."""
    person_resources = (
        filter_current(master_data, "resource")
        .filter(col("ref_table") == codes.PERSON_RESOURCE_TABLE)
        .select(col("rec_id").alias("resource_id"), "worker_id")
    )
    return lookup(
        person_resources, _current_workers(master_data), ["worker_id"], "inner"
    ).drop("worker_id")


def get_employment_periods(master_data: DataFrame) -> DataFrame:
    """Return the distinct employment periods per personnel number and department, as local dates."""
    employments = filter_current(master_data, "employment").select(
        "worker_id", "dimension_id", "from_utc", "to_utc"
    )
    employments = lookup(
        employments, _current_workers(master_data), ["worker_id"], "inner"
    )
    employments = lookup(
        employments,
        _current_dimensions(master_data, "department"),
        ["dimension_id"],
        "inner",
    )
    return employments.select(
        "personnel_number",
        col("department").alias("worker_department"),
        to_local_date("from_utc", codes.EMPLOYMENT_ZONE).alias("period_from"),
        to_local_date("to_utc", codes.EMPLOYMENT_ZONE).alias("period_to"),
    ).distinct()


def with_worker(hours: DataFrame, master_data: DataFrame) -> DataFrame:
    """Add the worker, along with their department and employment period as of ``trans_date``."""
    hours = lookup(
        hours,
        materialize_for_broadcast(get_resource_worker_mapping(master_data)),
        ["resource_id"],
    )
    periods = materialize_for_broadcast(get_employment_periods(master_data))
    return date_range_join(
        hours, periods, ["personnel_number"], "trans_date", "period_from", "period_to"
    )


def with_share_and_rate(hours: DataFrame, master_data: DataFrame) -> DataFrame:
    """Add the project attributes, and the ``share_key`` and ``rate_key`` effective on ``trans_date``."""
    projects = filter_current(master_data, "project").select(
        "project_id", "company", "in_portfolio", *RATE_JOIN_KEYS
    )
    hours = lookup(hours, projects, ["project_id", "company"])
    hours = _with_point_in_time_key(
        hours, filter_current(master_data, "share"), ["project_id"], "share_key"
    )
    return _with_point_in_time_key(
        hours, filter_current(master_data, "rate"), RATE_JOIN_KEYS, "rate_key"
    )


def with_ledger_account(
    hours: DataFrame,
    hour_details: DataFrame,
    master_data: DataFrame,
    origins: JoinOrigins | None = None,
) -> DataFrame:
    """Add ``posting_type``, ``ledger_date`` and ``main_account`` from the matching cost postings."""
    postings = lookup(
        get_cost_postings(hour_details),
        _current_dimensions(master_data, "main_account"),
        ["dimension_id"],
    )
    postings = postings.withColumn(
        "ledger_date", nullify_sentinel_date("ledger_date")
    ).drop("dimension_id")
    join_keys = [*TRANSACTION_KEYS, "voucher"]
    return many_to_many_join(
        hours,
        postings,
        join_keys,
        origins=origins
        or JoinOrigins(join_keys, hours, filter_current(hour_details, "posting")),
    )


def hours_fact(source: Source) -> DataFrame:
    """Build the hours fact with prices, amounts, share, rate, worker, account, invoice status and surrogate keys."""
    return join_hour_sources(source).select(*hour_fact_columns())


def join_hour_sources(source: Source) -> DataFrame:
    """Join the source tables of the hours fact to produce the input for ``hour_fact_columns``.

    Shuffle joins run first, while rows are narrow; master data is broadcast joined afterwards.
    Details are joined to the hours, never to each other, so orphaned detail rows cannot fan out.
    """
    hour_trans = source("hour_trans")
    details = source("hour_details")
    master_data = source("master_data")
    costs = filter_current(details, "cost").select(
        *TRANSACTION_KEYS, col("price").alias("cost_price")
    )
    sales = filter_current(details, "sale").select(
        *TRANSACTION_KEYS,
        col("price").alias("sales_price"),
        col("ledger_date").alias("sale_date")
    )
    statuses = classify_invoice_statuses(details, hour_trans, master_data).drop(
        "rec_id"
    )

    project_hours = filter_project_hours(hour_trans)
    origins = JoinOrigins(
        TRANSACTION_KEYS,
        project_hours,
        filter_current(details, "posting"),
        costs,
        sales,
    )
    hours = with_ledger_account(project_hours, details, master_data, origins)
    for detail in (costs, sales, statuses):
        hours = many_to_many_join(hours, detail, TRANSACTION_KEYS, origins=origins)
    hours = with_worker(with_share_and_rate(hours, master_data), master_data)
    hours = lookup(
        hours, _current_dimensions(master_data, "department"), ["dimension_id"]
    )
    return lookup(
        hours,
        filter_current(master_data, "origin").select("origin_code", "origin_label"),
        ["origin_code"],
    )


def _current_workers(master_data: DataFrame) -> DataFrame:
    return filter_current(master_data, "worker").select(
        col("rec_id").alias("worker_id"), "personnel_number"
    )


def _current_dimensions(master_data: DataFrame, column: str) -> DataFrame:
    return filter_current(master_data, "dimension").select(
        col("rec_id").alias("dimension_id"), column
    )


def _undated_member_key(values: Sequence[ColumnOrName]) -> Column:
    return surrogate_key(*values, lit(SENTINEL_DATETIME.date().isoformat()))


def _with_point_in_time_key(
    hours: DataFrame, members: DataFrame, on: Sequence[str], key_col: str
) -> DataFrame:
    """Add the key of the dimension member effective on ``trans_date``, falling back to the unknown member key."""
    member_keys = members.select(
        *on,
        "from_date",
        "to_date",
        coalesce("member_key", _undated_member_key(on)).alias(key_col)
    )
    joined = date_range_join(
        hours, member_keys, on, "trans_date", "from_date", "to_date"
    ).drop("from_date", "to_date")
    return joined.withColumn(
        key_col, coalesce(key_col, _undated_member_key([lit(None)] * len(on)))
    )


def hour_fact_columns() -> list[ColumnOrName]:
    """Return the fact columns for ``join_hour_sources``. Hashed keys widen rows, so select them after any shuffle."""
    project_key, department_key, worker_department_key = map(
        surrogate_key, ("project_id", "department", "worker_department")
    )
    status = col("invoice_status")
    reported_status = when(codes.is_chargeable() | (status == codes.ADJUSTED), status)
    sales_amount = when(codes.is_chargeable(), col("sales_price") * col("qty"))
    return [
        project_key.alias("project_id_key"),
        when(col("in_portfolio"), project_key)
        .otherwise(unknown_member_key())
        .alias("portfolio_key"),
        surrogate_key("category", "company").alias("category_key"),
        *surrogate_key_columns("activity"),
        codes.hierarchy_key(department_key),
        department_key.alias("department_key"),
        worker_department_key.alias("worker_hierarchy_key"),
        worker_department_key.alias("worker_department_key"),
        *surrogate_key_columns("tax_group", "item_group"),
        unknown_member_key().alias("tax_direction_key"),
        unknown_member_key().alias("tax_code_key"),
        "trans_date",
        coalesce("ledger_date", "sale_date").alias("finance_date"),
        "share_key",
        "rate_key",
        *surrogate_key_columns("main_account"),
        surrogate_key(lit(codes.HOUR_TRANS_TYPE)).alias("trans_type_key"),
        *surrogate_key_columns("personnel_number"),
        "personnel_number",
        "rec_id",
        "project_id",
        "trans_id",
        "qty",
        codes.flag_label("from_distribution").alias("from_distribution"),
        codes.flag_label("is_distributed").alias("is_distributed"),
        "distribution_id",
        (col("cost_price") * col("qty")).cast("decimal(38,4)").alias("cost_amount"),
        sales_amount.cast("decimal(38,4)").alias("sales_amount"),
        "company",
        "cost_price",
        "sales_price",
        "voucher",
        "line_property",
        "origin_label",
        "hour_text",
        coalesce(reported_status, lit(codes.NOT_BILLABLE)).alias("invoice_status"),
    ]
