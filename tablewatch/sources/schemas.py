"""Schemas of the platform tables. All timestamps are UTC, stored without a time zone."""

_VERSIONING_FIELDS = (
    "modified_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)

_POSTING_LINE_FIELDS = """
    rec_id bigint, entry_id bigint, main_account bigint, dimension_id bigint, ledger_account string,
    posting_type int, fin_tag bigint, currency string, amount decimal(18,2), currency_amount decimal(18,2),
    is_credit int, is_correction int, line_text string, deep_link string, source_entry string"""

# SCD Type 2 tables that keep every version of a source record. The current version has a null valid_to.
HISTORY_TABLES = {
    "ledger_lines": f"{_POSTING_LINE_FIELDS}, {_VERSIONING_FIELDS}",
    "journal_entries": f"""
        rec_id bigint, company string, voucher string, journal_number string, journal_category int,
        period_type int, accounting_date date, document_date date, created_at timestamp_ntz,
        created_by string, {_VERSIONING_FIELDS}""",
    "vendor_vouchers": f"""
        rec_id bigint, record_type string, voucher string, company string, voucher_group bigint,
        rec_version int, {_VERSIONING_FIELDS}""",
    "tax_records": f"""
        rec_id bigint, record_type string, company string, tax_id bigint, line_id bigint, relationship int,
        voucher string, trans_date date, tax_code string, tax_direction int, tax_group string,
        item_group string, tax_currency string, base_amount decimal(18,2), tax_value decimal(18,2),
        tax_amount decimal(18,2), tax_in_cost decimal(18,2), {_VERSIONING_FIELDS}""",
    "hour_trans": f"""
        rec_id bigint, trans_id string, company string, project_id string, category string, activity string,
        dimension_id bigint, resource_id bigint, trans_date date, qty decimal(18,2), line_property string,
        origin_code int, tax_group string, item_group string, voucher string, from_distribution int,
        is_distributed int, distribution_id string, hour_text string, {_VERSIONING_FIELDS}""",
    "hour_details": f"""
        rec_id bigint, record_type string, trans_id string, company string, price decimal(18,2),
        ledger_date date, trans_status int, funding_type int, voucher string, trans_type int,
        posting_type int, ledger_origin int, dimension_id bigint, {_VERSIONING_FIELDS}""",
    "master_data": f"""
        rec_id bigint, record_type string, company string, main_account bigint, department string,
        cost_center string, project_id string, in_portfolio boolean, customer_account string,
        service_type string, payment_type string, management_service string, member_key string,
        from_date date, to_date date, ref_table int, worker_id bigint, personnel_number string,
        dimension_id bigint, from_utc timestamp_ntz, to_utc timestamp_ntz, line_property string,
        to_be_invoiced int, origin_code int, origin_label string, {_VERSIONING_FIELDS}""",
}

# Tables expected from the source system. A missing table fails its checks.
ERP_TABLES = (*HISTORY_TABLES, "budget_lines")

# Amount and quantity columns whose totals are used to reconcile a copy with its source.
AMOUNT_COLUMNS = {
    "ledger_lines": ("amount", "currency_amount"),
    "tax_records": ("base_amount", "tax_value", "tax_amount", "tax_in_cost"),
    "hour_trans": ("qty",),
    "hour_details": ("price",),
}

TABLE_SCHEMAS = HISTORY_TABLES | {
    "ledger_export": f"row_version bigint, {_POSTING_LINE_FIELDS}, modified_at timestamp_ntz, is_deleted boolean",
    "table_config": """
        table_id bigint, source_schema string, source_table string, target_schema string,
        target_table string, watermark_column string, key_columns string, watermark_value timestamp_ntz,
        last_load_at timestamp_ntz, load_status string, rows_loaded bigint, error_message string,
        is_active boolean, load_priority int, created_at timestamp_ntz, modified_at timestamp_ntz""",
    "copy_log": """
        log_id string, run_id string, job_name string, table_schema string, table_name string,
        rows_read bigint, rows_copied bigint, data_read_mb double, data_written_mb double,
        duration_seconds int, throughput_mbps double, status string, error_message string,
        source_database string, target_path string, started_at timestamp_ntz, ended_at timestamp_ntz,
        created_at timestamp_ntz, load_type string""",
    "validation_log": """
        check_id string, check_type string, run_id string, table_name string, checked_at timestamp_ntz,
        source_rows bigint, bronze_rows bigint, is_match boolean, mismatch_count bigint, status string,
        column_name string, source_sum double, bronze_sum double, difference double, silver_rows bigint,
        gold_rows bigint, bronze_silver_match boolean, silver_gold_match boolean""",
    "activity_events": """
        event_id string, activity_type string, run_id string, job_name string, event_at timestamp_ntz,
        enqueued_at timestamp_ntz, status string, parent_run_id string, table_schema string,
        table_name string, rows_read string, rows_copied string, data_read string, data_written string,
        copy_duration string, error_message string, upstream_table string,
        source_columns array<struct<name: string, data_type: string, is_nullable: boolean>>""",
}
