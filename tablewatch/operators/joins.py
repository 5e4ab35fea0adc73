"""Skew-tolerant joins that stay parallel when a hot key or null keys dominate either side.

The right side is broadcast if its estimated size is within the threshold. Otherwise a regular lazy join is used,
with null-key rows distributed across all tasks and adaptive query execution (AQE) free to split skewed partitions.

AQE cannot split the right side of a left join, or a key confined to one input partition. Where these cases can
occur, the caller supplies the base tables as ``JoinOrigins``. Their keys are counted once, and the join inputs are
materialized and salted only if a hot key is found. Skew detection never executes a join just to inspect its keys.
"""

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tablewatch.functions.keys import has_non_null_key
from tablewatch.operators.stacking import union_by_name
from tablewatch.settings import (
    get_max_bloom_filter_bytes,
    get_broadcast_threshold,
    get_rows_per_task,
)
from tablewatch.sources.frames import estimate_size_bytes
from tablewatch.sources.scratch import materialize

_LEFT_LANE = "_left_lane"
_RIGHT_LANE = "_right_lane"
_LEFT_LANES = "_left_lanes"
_RIGHT_LANES = "_right_lanes"
_MATCHED_COLUMN = "_matched"

# Derive the salt from the first few non-key columns. Hashing all columns would prevent column pruning.
_MAX_SALT_COLUMNS = 4

# The Bloom filter is represented as a table of indexed 64-bit words.
_WORD, _BITS, _WORD_BYTES = "_word", "_bits", 16


class JoinOrigins:
    """Base tables of a join, or a chain of joins on the same key, used for skew detection."""

    def __init__(self, on: Sequence[str], *tables: DataFrame):
        self._on, self._tables = on, tables

    @cached_property
    def have_hot_key(self) -> bool:
        """Whether any key's estimated join output exceeds the per-task row limit. Triggers one Spark job."""
        return _find_hot_keys(self._tables, self._on).count() > 0


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a likely small DataFrame, unless already broadcastable, so that joins know its actual size.

    The planner overestimates the size of joins and aggregations, and would otherwise shuffle the large side.
    """
    return df if can_broadcast(df) else materialize(df, "lookup")


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared column names, keeping one copy of each join key. ``where`` is part of the join condition.

    For non-inner joins, the right side should have few rows per key.
    """
    if can_broadcast(right):
        return _join(left, broadcast(right), on, how, where, nulls_match)
    # Matchable keys get salt 0; other rows are spread by row hash. As an extra join key, the salt also forces a
    # separate shuffle for a side that was just grouped by ``on``, without which AQE could not split the join.
    salt = when(
        has_non_null_key(on) | nulls_match, pmod(F.hash(*on), lit(1))
    ).otherwise(_row_hash(left, on))
    right = right.filter(has_non_null_key(on) | nulls_match).withColumn(
        _RIGHT_LANE, pmod(F.hash(*on), lit(1))
    )
    salt_matches = salt == col(_RIGHT_LANE)
    return _join(
        left,
        right,
        on,
        how,
        salt_matches if where is None else salt_matches & where,
        nulls_match,
    ).drop(_RIGHT_LANE)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    origins: JoinOrigins | None = None,
) -> DataFrame:
    """Perform a many-to-many left or inner join, salting hot keys when needed.

    Pass ``origins`` if either side is itself a join result; by default, skew is detected on the inputs directly.
    """
    if (
        can_broadcast(right)
        or not (origins or JoinOrigins(on, left, right)).have_hot_key
    ):
        return lookup(left, right, on, how)
    return _salted_join(
        materialize(left, "crowded"), materialize(right, "crowded"), on, how
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return left rows with a matching key in ``right``."""
    return _filter_by_keys(left, right.select(*on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return left rows with no matching key in ``right``, including rows with a null in any key column."""
    return _filter_by_keys(left, right.select(*on), "left_anti")


def flag_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each left row has a match in ``right``, without duplicating rows."""
    right_keys = right.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup(left, right_keys, on).withColumn(flag_col, col(flag_col).isNotNull())


def date_range_join(
    left: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join by key to periods containing ``date_col`` (bounds inclusive). Overlaps yield one row per match."""
    return lookup(
        left, periods, on, where=col(date_col).between(col(start_col), col(end_col))
    )


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df``, without shuffling it, into possible matches and definite non-matches against ``build_df``.

    The build-side keys, including nulls, are broadcast as a size-limited Bloom filter. False positives increase as
    the filter fills, so an exact join or aggregation must follow. All rows are returned as possible matches if
    ``probe_df`` is small enough to broadcast, or if equal keys might hash differently on the two sides.
    """
    num_words = get_max_bloom_filter_bytes(probe_df.sparkSession) // _WORD_BYTES
    key_types = probe_df.select(*on).dtypes
    hash_compatible = key_types == build_df.select(*on).dtypes and not any(
        "collate" in dtype for _, dtype in key_types
    )
    if num_words < 1 or not hash_compatible or can_broadcast(probe_df):
        return probe_df, probe_df.limit(0)
    # The low 18 bits of the key hash select three bit positions; the remaining bits select the word.
    key_hash = xxhash64(*on)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = build_df.groupBy(word_index.alias(_WORD)).agg(
        bit_or(bitmask).alias(_BITS)
    )
    joined_df = probe_df.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
    might_match = col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).drop(_WORD, _BITS), joined_df.filter(
        ~might_match
    ).drop(_WORD, _BITS)


def can_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if can_broadcast(keys_df):
        return _join(df, broadcast(keys_df), keys_df.columns, how)
    return lookup(df, keys_df.distinct(), keys_df.columns, how)


def _find_hot_keys(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Return keys whose join output exceeds the per-task limit, with per-table ``_rows`` and the ``_tasks`` needed."""
    keys_df = union_by_name(
        table.select(*on, lit(index).alias("_table"))
        for index, table in enumerate(tables)
    )
    row_counts = [count_if(col("_table") == index) for index in range(len(tables))]
    num_tasks = math.prod(
        greatest(count, lit(1.0)) for count in row_counts
    ) / get_rows_per_task(keys_df.sparkSession)
    key_counts = (
        keys_df.filter(has_non_null_key(on))
        .groupBy(*on)
        .agg(array(*row_counts).alias("_rows"), num_tasks.alias("_tasks"))
    )
    return key_counts.filter(col("_tasks") > 1)


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with salted hot keys: hash each side into its own salt buckets and replicate it across the other side's."""
    left_count, right_count = (greatest(col("_rows")[side], lit(1)) for side in (0, 1))
    num_tasks = least(
        "_tasks", lit(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    left_buckets = ceil(
        least(num_tasks, left_count, sqrt(num_tasks * left_count / right_count))
    )
    right_buckets = least(right_count, ceil(num_tasks / left_buckets))
    hot_keys = _find_hot_keys([left, right], on).select(
        *on, left_buckets.alias(_LEFT_LANES), right_buckets.alias(_RIGHT_LANES)
    )
    hot_keys = materialize(hot_keys, "hot-keys")

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        bucket_counts = {
            _LEFT_LANE: coalesce(_LEFT_LANES, lit(1)),
            _RIGHT_LANE: coalesce(_RIGHT_LANES, lit(1)),
        }
        salted_df = lookup(df, hot_keys, on).withColumn(
            salt_col, pmod(_row_hash(df, on), bucket_counts[salt_col])
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), bucket_counts[replica_col] - 1))
        )

    right = (
        add_salt(right, _RIGHT_LANE, _LEFT_LANE)
        .drop(_LEFT_LANES, _RIGHT_LANES)
        .withColumn(_MATCHED_COLUMN, lit(True))
    )
    right = right.withColumn("_cell", struct(_LEFT_LANE, _RIGHT_LANE)).drop(
        _LEFT_LANE, _RIGHT_LANE
    )
    left = add_salt(left, _LEFT_LANE, _RIGHT_LANE)
    left = left.withColumn("_cell", struct(_LEFT_LANE, _RIGHT_LANE)).drop(
        _LEFT_LANE, _RIGHT_LANE, _LEFT_LANES
    )
    # A key with multiple right buckets always has matches, so an empty bucket must not emit an unmatched row.
    is_valid = col(_MATCHED_COLUMN) | (coalesce(_RIGHT_LANES, lit(1)) == 1)
    return (
        lookup(left, right, [*on, "_cell"], how)
        .filter(is_valid)
        .drop("_cell", _RIGHT_LANES, _MATCHED_COLUMN)
    )


def _row_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the first few atomic non-key columns. Unlike a random salt, this is deterministic across task retries."""
    non_key_cols = [
        field.name
        for field in df.schema
        if field.name not in on and isinstance(field.dataType, AtomicType)
    ]
    return F.hash(lit(0), *non_key_cols[:_MAX_SALT_COLUMNS])


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    ).drop(*right_aliases.values())
