"""Detect schema drift in source tables: added, removed or modified columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    map_from_arrays,
    map_zip_with,
    struct,
    when,
)

from tablewatch.operators.joins import anti_join
from tablewatch.operators.ordering import add_previous_value
from tablewatch.sources.stored import StoredTable

_TABLE_KEYS = ("table_schema", "table_name")


def detect_schema_changes(activity_events_df: DataFrame) -> DataFrame:
    """Return one row per column added, removed or modified between consecutive schema snapshots of a table.

    Column order is ignored, but names are case-sensitive. Whole schemas are compared first, so only
    the few that differ are exploded.
    """
    snapshots_df = (
        activity_events_df.filter(col("activity_type") == "Metadata")
        .filter(col("table_name").isNotNull() & col("source_columns").isNotNull())
        .select("event_id", *_TABLE_KEYS, "event_at", "source_columns")
        .distinct()
    )
    schema_pairs_df = add_previous_value(
        snapshots_df,
        _TABLE_KEYS,
        ["event_at", "event_id"],
        "source_columns",
        "earlier_columns",
    )
    field_pairs_by_name = map_zip_with(
        _schema_to_map(col("earlier_columns")),
        _schema_to_map(col("source_columns")),
        lambda _, before, after: struct(before.alias("old"), after.alias("new")),
    )
    old_field = col("sides.old")
    new_field = col("sides.new")
    return (
        schema_pairs_df.filter(col("source_columns") != col("earlier_columns"))
        .select(
            "event_id",
            *_TABLE_KEYS,
            "event_at",
            explode(field_pairs_by_name).alias("column_name", "sides"),
        )
        .filter(~old_field.eqNullSafe(new_field))
        .select(
            "event_id",
            *_TABLE_KEYS,
            "column_name",
            when(old_field.isNull(), "Added")
            .when(new_field.isNull(), "Removed")
            .otherwise("Modified")
            .alias("change_type"),
            old_field["data_type"].alias("old_type"),
            new_field["data_type"].alias("new_type"),
            old_field["is_nullable"].alias("old_nullable"),
            new_field["is_nullable"].alias("new_nullable"),
            col("event_at").alias("detected_at"),
        )
    )


def record_changes(schema_history: StoredTable, changes_df: DataFrame) -> DataFrame:
    """Append and return the changes that are not already in the schema history."""
    if schema_history.exists():
        changes_df = anti_join(
            changes_df, schema_history.read(), ["event_id", "column_name"]
        )
    return schema_history.append(changes_df)


def _schema_to_map(fields: Column) -> Column:
    """Convert an array of fields to a map keyed by name, keeping the first of any duplicates and ignoring null names."""
    unique_fields = F.filter(
        fields,
        lambda field, index: array_position(fields["name"], field["name"]) == index + 1,
    )
    return map_from_arrays(unique_fields["name"], unique_fields)
