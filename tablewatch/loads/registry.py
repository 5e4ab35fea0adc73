"""The load registry: one row per table, holding its load configuration and watermark."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, row_number, when

from tablewatch.functions.clock import (
    SENTINEL_DATETIME,
    boundaries_between,
    timestamp_ntz_lit,
)
from tablewatch.functions.keys import split_key_list
from tablewatch.logs.statuses import NOT_STARTED, RESET
from tablewatch.operators.joins import lookup
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.schemas import TABLE_SCHEMAS
from tablewatch.sources.stored import Transform
from tablewatch.sources.warehouse import Warehouse

REGISTRY_SCHEMA = TABLE_SCHEMAS["table_config"]
LOAD_ORDER = ("load_priority", "source_table", "table_id")

# Minimum interval between loads of a table, whether the last one succeeded or failed.
MIN_LOAD_INTERVAL_MINUTES = 30

Changes = Mapping[int, Mapping[str, object]]


@dataclass(frozen=True)
class RegistryEntry:
    """Load configuration and state for one registered table."""

    table_id: int
    source_schema: str
    source_table: str
    target_schema: str
    target_table: str
    watermark_column: str
    key_columns: str
    watermark_value: datetime | None
    is_active: bool
    load_priority: int
    last_reset: int | None = None

    @property
    def keys(self) -> list[str]:
        return split_key_list(self.key_columns)

    @property
    def watermark(self) -> datetime:
        return self.watermark_value or SENTINEL_DATETIME

    @property
    def target_name(self) -> str:
        """The target's directory name. It includes the table id so that entries never share a directory."""
        return re.sub(
            r"[^\w-]", "_", f"{self.table_id}_{self.target_schema}_{self.target_table}"
        )


class Registry:
    """The warehouse's load registry. Before the first write it contains ``initial``, or is empty if none is given."""

    def __init__(self, warehouse: Warehouse, initial: DataFrame | None = None):
        self._spark = warehouse.spark
        if initial is None:
            initial = create_local_df(self._spark, [], REGISTRY_SCHEMA)
        self._table = warehouse.table("control", "table_config", initial=initial)

    def rows(self) -> DataFrame:
        return self._table.read()

    def entries(self, condition: Column) -> list[RegistryEntry]:
        """Return the matching entries in load order. Collecting is safe, as there is one small row per table."""
        columns = [
            field.name for field in fields(RegistryEntry) if field.name != "last_reset"
        ]
        rows = sorted(
            self.rows().filter(condition).select(*columns).collect(),
            key=itemgetter(*LOAD_ORDER),
        )
        metadata = self._table.version().notes
        return [
            RegistryEntry(*row, metadata.get(_reset_metadata_key(row.table_id)))
            for row in rows
        ]

    def register(
        self,
        source: tuple[str, str],
        target: tuple[str, str],
        as_of: datetime,
        *,
        key_columns: str = "rec_id",
        watermark_column: str = "modified_at",
        watermark: datetime = SENTINEL_DATETIME,
        priority: int = 100,
    ) -> RegistryEntry:
        """Return the entry for a source ``(schema, table)``, creating it if it does not exist."""
        is_source = (col("source_schema") == source[0]) & (
            col("source_table") == source[1]
        )
        if existing := self.entries(is_source):
            return existing[0]
        table_id = (self.rows().agg(F.max("table_id")).first()[0] or 0) + 1
        entry = RegistryEntry(
            table_id,
            *source,
            *target,
            watermark_column,
            key_columns,
            watermark,
            True,
            priority,
        )
        row = vars(entry) | {
            "load_status": NOT_STARTED,
            "created_at": as_of,
            "modified_at": as_of,
        }
        self._store(
            lambda df: df.unionByName(
                create_local_df(self._spark, [row], REGISTRY_SCHEMA)
            ),
            {},
        )
        return entry

    def update(self, changes: Changes, as_of: datetime) -> None:
        """Apply changes keyed by ``table_id`` and column in a single write. Other values are preserved."""
        self._store(lambda df: _apply_changes(df, changes, as_of), {})

    def reset(
        self,
        entries: Iterable[RegistryEntry],
        as_of: datetime,
        watermark: datetime = SENTINEL_DATETIME,
    ) -> list[RegistryEntry]:
        """Reset the entries to ``watermark`` so that the next load reprocesses everything after it.

        The registry version is recorded in the table metadata, so that a load can distinguish a reset watermark
        from one that never advanced, and one reset from the next.
        """
        changes = {
            entry.table_id: {"watermark_value": watermark, "load_status": RESET}
            for entry in entries
        }
        metadata = dict.fromkeys(
            map(_reset_metadata_key, changes), self._table.version().number + 1
        )
        self._store(lambda df: _apply_changes(df, changes, as_of), metadata)
        return self.entries(col("table_id").isin(*changes))

    def _store(self, transform: Transform, metadata: Mapping) -> None:
        self._table.rewrite(transform, notes=metadata)


def _reset_metadata_key(table_id: int) -> str:
    return f"last_reset_{table_id}"


def _apply_changes(df: DataFrame, changes: Changes, as_of: datetime) -> DataFrame:
    if unknown_columns := {
        name for values in changes.values() for name in values
    } - set(df.columns):
        raise ValueError(f"the registry has no columns {sorted(unknown_columns)}")
    updates = [
        {
            "table_id": table_id,
            "changed": [*values, "modified_at"],
            "new": {**values, "modified_at": as_of},
        }
        for table_id, values in changes.items()
    ]
    update_schema = (
        f"table_id bigint, changed array<string>, new struct<{REGISTRY_SCHEMA}>"
    )
    output_columns = [
        when(array_contains("changed", name), col("new")[name])
        .otherwise(col(name))
        .alias(name)
        for name in df.columns
    ]
    return lookup(
        df, create_local_df(df.sparkSession, updates, update_schema), ["table_id"]
    ).select(*output_columns)


def is_due(as_of: datetime, min_interval_minutes: int) -> Column:
    """True for a table that was never loaded, or last loaded more than ``min_interval_minutes`` ago."""
    interval_elapsed = (
        boundaries_between("minute", "last_load_at", timestamp_ntz_lit(as_of))
        > min_interval_minutes
    )
    return col("last_load_at").isNull() | interval_elapsed


def build_load_queue(
    registry_df: DataFrame,
    as_of: datetime,
    min_interval_minutes: int = MIN_LOAD_INTERVAL_MINUTES,
) -> DataFrame:
    """Return the active tables in load order, each with its starting watermark and whether it is due."""
    return registry_df.filter(col("is_active")).select(
        "table_id",
        row_number()
        .over(Window.orderBy(*LOAD_ORDER))
        .cast("bigint")
        .alias("load_order"),
        "source_schema",
        "source_table",
        "target_schema",
        "target_table",
        "watermark_column",
        "key_columns",
        coalesce("watermark_value", timestamp_ntz_lit(SENTINEL_DATETIME)).alias(
            "watermark_value"
        ),
        is_due(as_of, min_interval_minutes).alias("is_due"),
    )
