"""Upserts and helpers for deduplicating change batches by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from tablewatch.functions import ColumnOrName
from tablewatch.functions.keys import has_non_null_key
from tablewatch.functions.numbers import is_true
from tablewatch.operators.joins import lookup, anti_join, split_by_bloom_filter

MERGE_ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, *extras: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, appending any ``extras`` aggregated per key.

    Uses an aggregation instead of a ranking window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    grouped_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), order).alias("_latest"), *extras
    )
    output_cols = [
        name if name in keys else col("_latest")[name].alias(name)
        for name in rows.columns
    ]
    return grouped_df.select(*output_cols, *grouped_df.columns[len(keys) + 1 :])


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest change per key. Null-key rows are deduplicated by key and version, keeping every version."""
    tagged_df = changes.withColumn(
        "_keyless_version", when(~has_non_null_key(keys), col(version_col))
    )
    return latest_per_key(tagged_df, [*keys, "_keyless_version"], version_col).drop(
        "_keyless_version"
    )


def get_latest_active_records(
    export_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    deleted_col: str,
    *,
    wide: bool = False
) -> DataFrame:
    """Return the latest version of each non-null key in a full export, unless that version is a delete.

    Set ``wide`` for wide rows: keys are counted first to avoid shuffling records that have only one version.
    """
    keyed_df = export_df.filter(has_non_null_key(keys))
    if wide:
        unversioned_keys = keyed_df.filter(col(version_col).isNull()).select(*keys)
        possible_duplicates, unique_df = split_by_bloom_filter(
            keyed_df,
            find_duplicate_keys(keyed_df, keys).unionByName(unversioned_keys),
            keys,
        )
        latest_df = latest_per_key(possible_duplicates, keys, version_col).unionByName(
            unique_df
        )
    else:
        latest_df = latest_per_key(keyed_df, keys, version_col)
    return latest_df.filter(~is_true(deleted_col)).drop(version_col, deleted_col)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null keys that occur more than once and would make a merge ambiguous."""
    key_counts = (
        rows.filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    return key_counts.filter(col("_rows") > 1).select(*keys)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes``, which must be unique by key, into ``target``, recording each row's ``merge_action``.

    A change updates all matching target rows, or is inserted if none match. Keys containing nulls never match.
    Target rows go through a single join and are not shuffled if the changes can be broadcast, whereas a full outer
    join would always shuffle them. For large batches, a Bloom filter lets definite inserts bypass the joins.
    """
    changes, definite_inserts = split_by_bloom_filter(
        changes.select(*target.columns), target, keys
    )
    joined_df = lookup(
        target, changes.select(*keys, struct("*").alias("_change")), keys
    )
    change = col("_change")
    merged_cols = [
        when(change.isNull(), col(name)).otherwise(change[name]).alias(name)
        for name in target.columns
    ]
    merged_df = joined_df.select(
        *merged_cols,
        when(change.isNull(), KEPT).otherwise(UPDATED).alias(MERGE_ACTION_COLUMN)
    )
    inserts_df = anti_join(changes, target, keys).unionByName(definite_inserts)
    return merged_df.unionByName(
        inserts_df.withColumn(MERGE_ACTION_COLUMN, lit(INSERTED))
    )
