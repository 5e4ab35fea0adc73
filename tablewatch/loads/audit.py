"""Build an audit trail from a history table: every insert, update and delete, with before and after values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablewatch.operators.history import VALIDITY_COLUMNS

INSERT = "Insert"
UPDATE = "Update"
DELETE = "Delete"


def build_audit_trail(
    history: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``changed_at``, with the versions that end (``old``) and start (``new``) then.

    Both are structs of ``tracked_cols``. For updates, ``changed_columns`` lists the columns that differ.
    Versions with an empty validity interval are excluded. If several end or start at the same time, the maximum
    struct is used, so row order and duplicates do not affect the result. Uses one scan and one aggregation, with
    no self-join. Grouping by timestamp as well as key avoids skew from records with many versions.
    """
    start, end = map(col, VALIDITY_COLUMNS)
    boundaries = array(
        struct(start.alias("changed_at"), lit(True).alias("_starts")),
        struct(end.alias("changed_at"), lit(False).alias("_starts")),
    )
    versions = history.filter(end.isNull() | (end > start))
    events = versions.select(
        *keys, struct(*tracked_cols).alias("_version"), inline(boundaries)
    ).dropna(subset="changed_at")
    is_start = col("_starts")
    version = col("_version")
    changes = events.groupBy(*keys, "changed_at").agg(
        F.max(when(~is_start, version)).alias("old"),
        F.max(when(is_start, version)).alias("new"),
    )
    old, new = col("old"), col("new")
    action = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    changed_cols = concat_ws(
        ",",
        *[
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(tracked_cols)
        ],
    )
    return changes.withColumns(
        {"action": action, "changed_columns": when(action == UPDATE, changed_cols)}
    )


def build_ledger_audit_trail(lines: DataFrame) -> DataFrame:
    """Return the audit trail of posting lines, with old and new account, amount and text, and the balance change."""
    tracked_cols = [
        name
        for name in lines.columns
        if name not in ("rec_id", "modified_at", *VALIDITY_COLUMNS)
    ]

    def get_old_and_new(name: str) -> list[Column]:
        return [
            col(version)[name].alias(f"{version}_{name}") for version in ("old", "new")
        ]

    return build_audit_trail(lines, ["rec_id"], tracked_cols).select(
        "rec_id",
        "changed_at",
        "action",
        "changed_columns",
        *get_old_and_new("main_account"),
        *get_old_and_new("amount"),
        (zeroifnull("new.amount") - zeroifnull("old.amount"))
        .cast("decimal(19,2)")
        .alias("amount_change"),
        *get_old_and_new("line_text"),
    )
