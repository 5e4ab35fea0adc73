"""Generate small synthetic tables that cover the edge cases their schemas allow.

Each column is sampled from a small set of values, producing duplicate ids, orphaned foreign keys, timestamps
that tie or fall exactly on the jobs' cutoffs, and frequent nulls in nullable columns.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewatch.settings import AS_OF
from tablewatch.sources.schemas import HISTORY_TABLES, TABLE_SCHEMAS

MICROSECOND = timedelta(microseconds=1)
CUTOFF_TIMES = [
    AS_OF - timedelta(hours=hours)
    for hours in (0, 0.5, 1, 2, 6, 12, 24, 72, 168, 336, 720, 2160)
]
LOG_TIMES = [
    cutoff + delta
    for cutoff in CUTOFF_TIMES
    for delta in (-MICROSECOND, timedelta(0), timedelta(minutes=31))
]
MIDNIGHTS = [
    datetime(2025, *day)
    for day in [(2, 15), (7, 15), (11, 15), (11, 28), (12, 1), (12, 7), (12, 18)]
]
TIMES = [
    datetime(1900, 1, 1),
    datetime(2025, 3, 30, 2, 30),
    *MIDNIGHTS,
    *[time + MICROSECOND for time in MIDNIGHTS],
]
DAYS = [
    date(1900, 1, 1),
    date(2024, 2, 29),
    date(2025, 1, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
]
DAYS += [date(2025, 12, 18), date(2025, 12, 19)]
DAY_BOUNDARIES = [
    datetime(2024, 12, 31, 23),
    datetime(2025, 6, 30, 21, 59, 59),
    datetime(2025, 6, 30, 22),
]
TABLES = ["ledger_lines", "hour_trans", "LEDGER_LINES", "finance", "æble", "𝒳", "￿", ""]
RUN_IDS = [f"run-{number}" for number in range(25)]

VALUES_BY_TYPE = {
    "string": ["a", "A", "a ", "", "  ", "é", "é"],
    "bigint": [0, 1, 2, 3, 7, -1, 800, 1_234_567],
    "int": [0, 1, 1, 2],
    "double": [0.0, 0.125, 1.5, -2.25, 40.0, 1e9],
    "boolean": [True, True, False],
    "decimal(18,2)": [
        Decimal(text)
        for text in ("0.00", "0.01", "-7.50", "24.00", "24.01", "99999999999.99")
    ],
    "date": DAYS,
    "timestamp_ntz": TIMES,
}
METRIC_STRINGS = [
    "",
    "n/a",
    "1e3",
    " 42 ",
    "-3.7",
    "131072",
    "393216",
    "1048576",
    "40",
    "0",
    "nan",
    "1e19",
    "3e9",
]
VALUES_BY_COLUMN = {
    **dict.fromkeys(["rec_id", "line_id", "entry_id", "tax_id"], range(120)),
    **dict.fromkeys(["dimension_id", "resource_id", "worker_id"], range(14)),
    **dict.fromkeys(
        ["customer_account", "service_type", "payment_type", "management_service"],
        "xxxxy",
    ),
    **dict.fromkeys(
        ["from_utc", "to_utc"], [*DAY_BOUNDARIES, datetime(2154, 12, 31, 22, 59, 59)]
    ),
    **dict.fromkeys(
        ["checked_at", "event_at", "enqueued_at", "last_load_at"], LOG_TIMES
    ),
    **dict.fromkeys(["run_id", "parent_run_id"], RUN_IDS),
    **dict.fromkeys(["table_name", "upstream_table"], TABLES),
    "table_schema": ["erp", ""],
    "company": ["1000", "1000", "2000"],
    "currency": ["DKK", "EUR", "eur", "DKK "],
    "voucher": [*[f"K-{number}" for number in range(25)], "k-1", "V-1"],
    "voucher_group": range(25),
    "relationship": [1, 2, 2, 3],
    "tax_code": ["Ingen moms", "ingen moms", "U25", "I25"],
    "trans_id": [f"T{number}" for number in range(25)],
    "project_id": ["P000001", "P999998", "P1", "P2", "P3", "p1", "P4"],
    "line_property": ["FAK", "FAK", "fak", "INT", "A", "B"],
    "trans_status": [1, 2, 3, 4, 5, 6, 9],
    "funding_type": [0, 1, 2, 3, 3],
    "trans_type": [2, 2, 2, 1],
    "posting_type": [121, 123, 134, 14],
    "ledger_origin": [1, 1, 2, 2, 57, 58],
    "origin_code": range(20),
    "ref_table": [11989, 11989, 11989, 5],
    "check_type": ["rowcount", "rowcount", "checksum", "medallion", "Rowcount"],
    "activity_type": ["Run", "Copy", "Transform", "Refresh", "Metadata"],
    "load_type": ["Full", "Incremental", "Incremental", "full"],
    "load_status": ["Not Started", "Success", "Failed", "failed"],
    "is_deleted": [False, False, False, True],
}
VALUES_BY_TABLE = {
    "vendor_vouchers": {"record_type": ["trans", "link", "link", "link"]},
    "tax_records": {"record_type": ["trans", "link"]},
    "hour_trans": {"voucher": ["H1", "H2"]},
    "hour_details": {
        "record_type": ["cost", "sale", "sale", "posting"],
        "voucher": ["H1"],
        "rec_id": range(25),
    },
    "master_data": {
        "record_type": "dimension project share rate resource worker employment line_property origin".split(),
        "rec_id": range(12),
    },
    "table_config": {
        "source_schema": ["erp", "crm", "crm", "crm"],
        "source_table": [
            *HISTORY_TABLES,
            "ledger_export",
            "budget_lines",
            "Hour_Trans",
        ],
        "target_schema": ["dw"],
        "target_table": ["first", "second", "third æ"],
        "watermark_column": [
            "modified_at",
            "modified_at",
            "valid_from",
            "created_at",
            "MODIFIED_AT",
        ],
        "key_columns": [
            "rec_id",
            " rec_id , modified_at,valid_from",
            "rec_id,valid_to",
            "RECID",
        ],
    },
    "copy_log": {
        "created_at": LOG_TIMES,
        "status": ["Success"] * 5 + ["Failed", "Failed", "success", "Failed "],
    },
    "validation_log": {"status": ["Pass", "Pass", "Fail", "Error", "pass"]},
    "activity_events": {
        **dict.fromkeys(
            ["rows_read", "rows_copied", "data_read", "data_written", "copy_duration"],
            METRIC_STRINGS,
        ),
        "status": ["Success", "Success", "Completed", "Failed", "Unknown", "Disabled"],
    },
}
NON_NULL_COLUMNS = dict.fromkeys(HISTORY_TABLES, "rec_id record_type valid_from") | {
    "ledger_export": "row_version",
    "table_config": "table_id source_schema source_table target_schema target_table watermark_column "
    "key_columns is_active load_priority created_at modified_at",
    "copy_log": "log_id run_id table_name created_at",
    "validation_log": "check_id check_type run_id table_name checked_at",
    "activity_events": "event_id activity_type event_at enqueued_at",
}
TABLES_WITHOUT_DUPLICATES = ("table_config", "copy_log", "validation_log")


def write_tables(output_dir: Path, seed: int, size: int) -> str:
    """Write each table to Parquet with about ``size`` rows, or a fifth of that for ``table_config``."""
    rng = random.Random(seed)
    for table, ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        row_count = size // 5 if table == "table_config" else size
        rows = [
            {field.name: _random_value(rng, table, field) for field in schema}
            for _ in range(row_count)
        ]
        if table not in HISTORY_TABLES:
            id_field = schema.fields[0]
            for row_id, row in zip(rng.sample(range(row_count), row_count), rows):
                row[id_field.name] = (
                    f"id-{row_id}"
                    if id_field.dataType.simpleString() == "string"
                    else row_id
                )
        if table not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, row_count // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _random_value(rng, table, field):
    null_rate = 0.7 if field.name == "valid_to" else 0.08
    if field.name not in NON_NULL_COLUMNS[table].split() and rng.random() < null_rate:
        return None
    if field.name == "source_columns":
        return [_random_schema_column(rng) for _ in range(rng.randrange(5))]
    choices = VALUES_BY_TABLE.get(table, {}).get(field.name) or VALUES_BY_COLUMN.get(
        field.name
    )
    return rng.choice(choices or VALUES_BY_TYPE[field.dataType.simpleString()])


def _random_schema_column(rng):
    column = {
        "name": rng.choice(["id", "ID", "name", None]),
        "data_type": rng.choice(["int", "int", "text", None]),
        "is_nullable": rng.choice([True, True, False, None]),
    }
    return column if rng.random() < 0.9 else None
