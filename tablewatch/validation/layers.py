"""Compare row counts and totals across the bronze, silver and gold layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tablewatch.facts import codes
from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.functions.numbers import decimal_sum
from tablewatch.logs.control import ControlLog
from tablewatch.logs.statuses import MEDALLION
from tablewatch.operators.joins import flag_matches
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources import Source
from tablewatch.sources.stored import Transform
from tablewatch.sources.warehouse import Warehouse

IN_GOLD_COLUMN = "in_gold"

LAYERS = BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

_COUNT_COLUMNS = tuple(f"{layer}_rows" for layer in LAYERS)
_TOTAL_COLUMNS = tuple(f"{layer}_total" for layer in LAYERS)


def build_finance_gold_rules(bronze: Source) -> dict[str, Transform]:
    """Return a transform per finance table that sets ``in_gold`` on the rows eligible for reporting."""
    is_taxed = ~col("tax_code").eqNullSafe(codes.UNTAXED_CODE)
    entry_ids = bronze("journal_entries").select(col("rec_id").alias("entry_id"))
    return {
        "ledger_lines": lambda df: flag_matches(
            df, entry_ids, ["entry_id"], IN_GOLD_COLUMN
        ),
        "journal_entries": lambda df: df.withColumn(IN_GOLD_COLUMN, lit(True)),
        "hour_trans": lambda df: df.withColumn(IN_GOLD_COLUMN, codes.is_project_work()),
        "tax_records": lambda df: df.withColumn(IN_GOLD_COLUMN, is_taxed),
        "master_data": lambda df: df.withColumn(IN_GOLD_COLUMN, lit(True)),
    }


def compute_derived_layer_counts(
    bronze: Source, gold_rules: Mapping[str, Transform]
) -> DataFrame:
    """Count rows per layer, deriving silver by deduplicating bronze and gold by filtering silver with a rule.

    All three counts for a table are computed in a single scan.
    """

    def count_layers(table: str, flag_gold: Transform) -> DataFrame:
        bronze_df = bronze(table)
        silver_df = bronze_df.groupBy(*bronze_df.columns).agg(
            F.count("*").alias("_copies")
        )
        counts = (zeroifnull(F.sum("_copies")), F.count("*"), count_if(IN_GOLD_COLUMN))
        count_aggs = [count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]
        return flag_gold(silver_df).agg(lit(table).alias("table_name"), *count_aggs)

    return union_by_name(
        count_layers(table, rule) for table, rule in gold_rules.items()
    )


def compute_stored_layer_counts(
    bronze: Source,
    silver: Source,
    gold: Source,
    tables: Sequence[str],
    sum_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows in each materialized layer and sum the table's column from ``sum_columns``, if any.

    Each layer is scanned once, reading only that column.
    """
    sum_columns = sum_columns or {}

    def aggregate_layer(
        table: str, layer: Source, count_column: str, total_column: str
    ) -> DataFrame:
        sum_aggs = (
            [decimal_sum(sum_columns[table]).alias(total_column)]
            if table in sum_columns
            else []
        )
        return layer(table).agg(
            lit(table).alias("table_name"), F.count("*").alias(count_column), *sum_aggs
        )

    layer_specs = list(zip((bronze, silver, gold), _COUNT_COLUMNS, _TOTAL_COLUMNS))
    metrics = union_by_name(
        aggregate_layer(table, *spec) for table in tables for spec in layer_specs
    )
    metric_columns = [
        name for name in (*_COUNT_COLUMNS, *_TOTAL_COLUMNS) if name in metrics.columns
    ]
    return metrics.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )


def log_layer_counts(
    warehouse: Warehouse, counts: DataFrame, run_id: str, as_of: datetime
) -> DataFrame:
    """Log and return each table's metrics, with flags for whether row counts match between adjacent layers."""
    match_flags = {
        "bronze_silver_match": col("bronze_rows") == col("silver_rows"),
        "silver_gold_match": col("silver_rows") == col("gold_rows"),
    }
    results = counts.withColumns(
        match_flags | {"run_id": lit(run_id), "checked_at": timestamp_ntz_lit(as_of)}
    )
    logged = ControlLog(warehouse, MEDALLION).append_checks(results, add_columns=True)
    return logged.select(*counts.columns, *match_flags, "checked_at")
