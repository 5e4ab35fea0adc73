"""Fact table jobs for a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewatch.facts import audits, hours, invoicing, postings, summaries, tax, vendors
from tablewatch.operators.history import filter_current, drop_retired
from tablewatch.sources.folder import read_table
from tablewatch.sources.warehouse import Warehouse


def fact_posting(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the ledger posting fact and overwrite its warehouse table."""
    fact = postings.posting_fact(partial(read_table, spark, data_dir))
    return Warehouse(spark, warehouse_dir).table("facts", "fact_posting").replace(fact)


def fact_hours(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the project hours fact and overwrite its warehouse table."""
    fact = hours.hours_fact(partial(read_table, spark, data_dir))
    return Warehouse(spark, warehouse_dir).table("facts", "fact_hours").replace(fact)


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current posting lines to their entry and dimension, dropping lines that reference deleted ones."""
    source = partial(read_table, spark, data_dir)
    entries = postings.get_entry_versions(source("journal_entries"))
    dimensions = postings.get_dimension_versions(source("master_data"))
    return postings.with_entry_and_dimension(
        filter_current(source("ledger_lines")), entries, dimensions
    ).select(
        "rec_id",
        "main_account",
        "amount",
        "fin_tag",
        "company",
        "voucher",
        "accounting_date",
        "posting_date",
        "department",
        "cost_center",
        "project_id",
    )


def latest_vendor_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest vendor transaction per voucher, so that joining to it cannot duplicate postings."""
    return vendors.get_latest_transactions(
        read_table(spark, data_dir, "vendor_vouchers")
    )


def vendor_voucher_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each journal entry's vendor voucher, using the original if it was renumbered."""
    source = partial(read_table, spark, data_dir)
    entries = filter_current(source("journal_entries")).select(
        col("rec_id").alias("entry_id"), "voucher", "company"
    )
    return drop_retired(vendors.with_vendor_voucher(entries, source("vendor_vouchers")))


def tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taxed transactions per posting line."""
    return tax.aggregate_tax_by_line(read_table(spark, data_dir, "tax_records"))


def invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sales of hours as partially or fully invoiced, on hold, billable or adjusted."""
    source = partial(read_table, spark, data_dir)
    return invoicing.classify_invoice_statuses(
        source("hour_details"), source("hour_trans"), source("master_data")
    )


def hour_worker_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each booking with its worker and the worker's department as of the transaction date."""
    source = partial(read_table, spark, data_dir)
    return hours.with_worker(
        filter_current(source("hour_trans")), source("master_data")
    ).select(
        "rec_id",
        "trans_date",
        "qty",
        "personnel_number",
        "worker_department",
        "period_from",
        "period_to",
    )


def hour_shares_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each project booking with the customer share and project rate keys effective on its transaction date."""
    source = partial(read_table, spark, data_dir)
    return hours.with_share_and_rate(
        hours.filter_project_hours(source("hour_trans")), source("master_data")
    ).select(
        "rec_id", "company", "project_id", "trans_date", "qty", "share_key", "rate_key"
    )


def hour_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each booking with the ledger account and date of its cost postings."""
    source = partial(read_table, spark, data_dir)
    enriched = hours.with_ledger_account(
        filter_current(source("hour_trans")),
        source("hour_details"),
        source("master_data"),
    )
    return enriched.select(
        "rec_id",
        "trans_id",
        "company",
        "qty",
        "posting_type",
        "ledger_date",
        "main_account",
    )


def hour_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bookings that the hours fact counts more than once."""
    source = partial(read_table, spark, data_dir)
    return audits.audit_hour_fanout(source("hour_trans"), source("hour_details"))


def posting_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the posting fact with the ledger by listing dropped or duplicated lines."""
    return audits.audit_posting_fanout(partial(read_table, spark, data_dir))


def ledger_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate monthly debit, credit and running balance per company and account."""
    source = partial(read_table, spark, data_dir)
    return summaries.compute_monthly_balances(
        source("ledger_lines"), source("journal_entries")
    )


def project_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours, cost and chargeable sales per project and month, counting each booking once."""
    source = partial(read_table, spark, data_dir)
    return summaries.compute_monthly_project_hours(
        source("hour_trans"), source("hour_details")
    )
