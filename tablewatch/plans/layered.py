"""Medallion pipeline that persists each subject area as bronze (raw), silver (cleaned) and gold (fact) tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewatch.concurrency import run_in_parallel
from tablewatch.facts.hours import hours_fact
from tablewatch.facts.postings import posting_fact
from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.functions.numbers import is_true
from tablewatch.operators.history import filter_current
from tablewatch.operators.merge import latest_per_key
from tablewatch.sources import Source, override_tables
from tablewatch.sources.stored import StoredTable, Transform
from tablewatch.sources.warehouse import Warehouse
from tablewatch.validation.layers import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    compute_stored_layer_counts,
)


@dataclass(frozen=True)
class SubjectArea:
    """A subject area's raw input, its layer transformations, and the column summed to reconcile the layers."""

    delivered: DataFrame
    to_silver: Transform
    to_gold: Transform
    summed: str


def build_finance_subject_areas(source: Source) -> dict[str, SubjectArea]:
    """Build the postings subject area from the ledger export and the hours subject area from hour transactions."""

    def get_active_lines(export_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            export_df.filter(col("rec_id").isNotNull()), ["rec_id"], "row_version"
        )
        return latest_df.filter(~is_true("is_deleted"))

    def build_posting_fact(ledger_lines: DataFrame) -> DataFrame:
        return posting_fact(
            override_tables(
                source,
                ledger_lines=ledger_lines.withColumn(
                    "valid_to", timestamp_ntz_lit(None)
                ),
            )
        )

    def build_hours_fact(hour_trans: DataFrame) -> DataFrame:
        return hours_fact(override_tables(source, hour_trans=hour_trans))

    return {
        "postings": SubjectArea(
            source("ledger_export"), get_active_lines, build_posting_fact, "amount"
        ),
        "hours": SubjectArea(
            source("hour_trans"),
            lambda history: filter_current(history).distinct(),
            build_hours_fact,
            "qty",
        ),
    }


def get_layer_table(warehouse: Warehouse, layer: str, subject: str) -> StoredTable:
    return warehouse.table("layers", layer, subject)


def build_layers(warehouse: Warehouse, subjects: Mapping[str, SubjectArea]) -> None:
    """Overwrite the layer tables of every subject area, building each from the previous persisted layer."""

    def build_subject_layers(name: str) -> None:
        subject = subjects[name]
        bronze_df = get_layer_table(warehouse, BRONZE, name).replace(subject.delivered)
        silver_df = get_layer_table(warehouse, SILVER, name).replace(
            subject.to_silver(bronze_df)
        )
        get_layer_table(warehouse, GOLD, name).replace(subject.to_gold(silver_df))

    run_in_parallel(warehouse.spark, build_subject_layers, subjects)


def compute_layer_metrics(
    warehouse: Warehouse, subjects: Mapping[str, SubjectArea]
) -> DataFrame:
    """Compute the row count and control total for each persisted layer of every subject area."""

    def make_layer_source(layer: str) -> Source:
        return lambda name: get_layer_table(warehouse, layer, name).read()

    sum_cols = {name: subject.summed for name, subject in subjects.items()}
    return compute_stored_layer_counts(
        *map(make_layer_source, LAYERS), list(subjects), sum_cols
    )
