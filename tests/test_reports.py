"""Edge case tests for fact tables and reports, using small hand-written inputs."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tablewatch.bronze.jobs import bronze_snapshot_ingest
from tablewatch.facts.audits import audit_posting_fanout
from tablewatch.facts.invoicing import classify_invoice_statuses
from tablewatch.facts.postings import posting_fact
from tablewatch.facts.tax import aggregate_tax_by_line
from tablewatch.facts.vendors import with_vendor_voucher
from tablewatch.monitoring.checks import build_scorecard
from tablewatch.monitoring.copies import summarize_runs
from tablewatch.monitoring.jobs import daily_alert_digest, monitoring_dashboard
from tablewatch.operators.history import filter_current, drop_retired
from tablewatch.settings import AS_OF
from tablewatch.sources.folder import read_table
from tablewatch.validation import rules
from tablewatch.validation.jobs import schema_drift
from tests.support import create_df, rows_of, table


def test_invoice_statuses(spark):
    sales = {
        1: [("own", 4, 0)],
        2: [("own", 4, 0), ("own", 2, 0)],
        3: [("own", 5, 3)],
        4: [("own", 6, 0), ("own", 3, 2), ("foreign", 4, 3)],
        5: [("unbooked", 2, 2)],
        6: [("unbooked", 9, None)],
        7: [("foreign", 4, 0), ("unbooked", 4, 0), ("own", 2, 3)],
    }
    details = [
        {
            "record_type": "sale",
            "rec_id": rec_id,
            "trans_id": trans_id,
            "trans_status": status,
            "funding_type": funding,
        }
        for rec_id, rows in sales.items()
        for trans_id, status, funding in rows
    ]
    hours = [
        {"trans_id": name, "company": name, "line_property": "FAK"}
        for name in ("own", "foreign")
    ]
    billable_property = {
        "record_type": "line_property",
        "line_property": "FAK",
        "company": "own",
        "to_be_invoiced": 1,
    }
    master_data = table(spark, "master_data", billable_property)
    statuses = classify_invoice_statuses(
        table(spark, "hour_details", *details),
        table(spark, "hour_trans", *hours),
        master_data,
    )
    assert rows_of(statuses, "rec_id", "invoice_status") == [
        (1, "Fuldt ud faktureret"),
        (2, "PartiallyInvoiced"),
        (3, "FullyInvoicedWithOnhold"),
        (4, "PartiallyInvoicedWithOnhold"),
        (5, "Fakturerbar"),
        (6, "Reguleret"),
    ]


def test_renumbered_voucher_resolves_to_original(spark):
    def create_link(voucher, group, version, valid_to=None):
        values = {
            "voucher": voucher,
            "voucher_group": group,
            "rec_version": version,
            "valid_to": valid_to,
        }
        return values | {"record_type": "link", "company": "1000"}

    vouchers = table(
        spark,
        "vendor_vouchers",
        *[
            create_link(voucher, 1, version)
            for version, voucher in enumerate(["K-1", "K-2", "K-3", "k-4"], start=1)
        ],
        create_link("K-5", 2, 1, valid_to=AS_OF),
        create_link("K-6", 2, 2),
        {"record_type": "trans", "voucher": "K-3", "company": "1000"},
    )
    posted_vouchers = ["K-2", "K-3", "k-4", "K-5", "K-6"]
    entries = create_df(
        spark,
        "voucher string, company string",
        *[(voucher, "1000") for voucher in posted_vouchers],
    )
    assert rows_of(
        drop_retired(with_vendor_voucher(entries, vouchers)),
        "voucher",
        "vendor_voucher",
        "found_by",
    ) == [
        ("K-2", "K-1", "group"),
        ("K-3", "K-3", "trans"),
        ("k-4", "-1", "none"),
    ]


def test_tax_aggregation_returns_null_on_overflow_and_deduplicates_links(spark):
    link = {
        "record_type": "link",
        "company": "1000",
        "line_id": 1,
        "tax_id": 7,
        "relationship": 2,
    }
    amounts = {
        "base_amount": Decimal("9999999999999999.99"),
        "tax_amount": Decimal("0.25"),
    }
    trans = {
        "record_type": "trans",
        "company": "1000",
        "rec_id": 7,
        "tax_code": "U25",
    } | amounts
    totals = aggregate_tax_by_line(
        table(spark, "tax_records", link, link, trans, trans)
    )
    assert rows_of(totals, "base_amount", "tax_amount") == [(None, Decimal("0.5"))]


def test_posting_fanout_audit_reconciles_ledger_and_fact_totals(spark, awkward_dir):
    read_source = partial(read_table, spark, awkward_dir)
    (ledger_total,) = (
        filter_current(read_source("ledger_lines")).agg(F.sum("amount")).first()
    )
    (fact_total,) = posting_fact(read_source).agg(F.sum("amount")).first()
    assert (
        audit_posting_fanout(read_source).agg(F.sum("excess_amount")).first()[0]
        == fact_total - ledger_total
        != 0
    )


def test_reports_read_warehouse_logs(spark, sample_dir, warehouse):
    bronze_snapshot_ingest(
        spark,
        sample_dir,
        warehouse_dir=warehouse.root,
        tables=["budget_lines"],
        run_id="mine",
    )
    dashboard = monitoring_dashboard(spark, warehouse.root)
    assert rows_of(dashboard, "panel", "run_id") == [
        ("copy", "mine"),
        ("rowcount", "mine"),
        ("run", "mine"),
    ]
    assert rows_of(daily_alert_digest(spark, warehouse.root), "alert_type") == [
        ("copy_failed",),
        ("rowcount_failed",),
    ]


def test_run_summary_formats_values(spark):
    started_at = datetime(2025, 12, 1, 2, 3, 4, 999_999)
    log = table(
        spark,
        "copy_log",
        {
            "run_id": "r",
            "job_name": "nightly",
            "rows_copied": 9007199254740992,
            "created_at": started_at,
        },
        {
            "run_id": "r",
            "rows_copied": 1,
            "data_written_mb": 1234.5,
            "created_at": started_at + timedelta(days=1),
        },
    )
    assert rows_of(summarize_runs(log), "metric", "value_text") == [
        (None, "2025-12-02 02:03:04"),
        ("Avg Throughput (MB/s)", None),
        ("Total Data Written (MB)", "1234.50"),
        ("Total Rows Copied", "9,007,199,254,740,993"),
        ("Total Tables", "2"),
        ("nightly", "2025-12-01 02:03:04"),
    ]


def test_scorecard_grade_threshold_is_inclusive(spark):
    def create_checks(check_type, num_passed, num_failed):
        base_row = {
            "check_type": check_type,
            "run_id": "r",
            "table_name": "t",
            "checked_at": AS_OF,
        }
        return [base_row | {"is_match": True}] * num_passed + [base_row] * num_failed

    log = table(
        spark,
        "validation_log",
        *create_checks("rowcount", 5, 1),
        *create_checks("checksum", 11, 1),
    )
    assert rows_of(build_scorecard(log, AS_OF), "overall_score", "grade") == [
        (90.0, "🟢 Excellent")
    ]


def test_missing_checksums_score_zero_accuracy_unless_optional(spark):
    log = table(
        spark,
        "validation_log",
        {"check_type": "rowcount", "checked_at": AS_OF, "is_match": True},
    )
    assert rows_of(build_scorecard(log, AS_OF), "accuracy", "overall_score") == [
        (0.0, 60.0)
    ]
    assert rows_of(
        build_scorecard(log, AS_OF, require_checksums=False),
        "accuracy",
        "overall_score",
    ) == [(100.0, 100.0)]


def test_quality_rules_are_configurable_from_json(spark, tmp_path):
    customer_lookup = {"flag": "known", "table": "customers", "on": {"customer": "id"}}
    rule_configs = [
        {"table": "orders", "name": "small", "condition": "amount < 10", "expected": 2},
        {
            "table": "orders",
            "name": "stranger",
            "condition": "NOT known",
            "lookup": customer_lookup,
        },
        {
            "table": "orders",
            "name": "large stranger",
            "condition": "NOT known AND amount > 99",
            "lookup": customer_lookup,
        },
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rule_configs))
    tables = {
        "orders": create_df(
            spark, "customer int, amount int", (1, 5), (2, 5), (1, None)
        ),
        "customers": create_df(spark, "id int", (1,), (1,)),
    }
    results = rules.evaluate_rules(
        tables.get, rules.read_rules(str(tmp_path / "rules.json")), AS_OF
    )
    assert rows_of(results, "rule_name", "rows_checked", "violations", "passed") == [
        ("large stranger", 3, 0, True),
        ("small", 3, 2, True),
        ("stranger", 3, 1, False),
    ]
    with pytest.raises(ValueError, match="amount"):
        conflicting_lookup = rules.Lookup("amount", "customers", {"customer": "id"})
        rules.evaluate_rules(
            tables.get,
            [rules.Rule("orders", "clash", "amount", lookup=conflicting_lookup)],
            AS_OF,
        )


def test_schema_drift_records_changes_in_history_once(spark, awkward_dir, warehouse):
    first_run = schema_drift(spark, awkward_dir, warehouse_dir=warehouse.root)
    assert schema_drift(spark, awkward_dir, warehouse_dir=warehouse.root).isEmpty()
    assert (
        rows_of(warehouse.table("control", "schema_history").read())
        == rows_of(first_run)
        != []
    )
