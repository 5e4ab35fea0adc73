from datetime import datetime

from tablewatch.loads.audit import build_audit_trail
from tests.support import create_df, get_query_plan, rows_of

SCHEMA = (
    "id int, note string, amount int, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
FIRST, SECOND, THIRD = (datetime(2025, 1, day) for day in (1, 2, 3))


def trail_of(spark, *versions):
    return build_audit_trail(
        create_df(spark, SCHEMA, *versions), ["id"], ["note", "amount"]
    )


def test_captures_insert_update_and_delete_without_join(spark):
    audit_df = trail_of(spark, (1, "a", 5, FIRST, SECOND), (1, None, 6, SECOND, THIRD))
    assert rows_of(
        audit_df, "changed_at", "action", "changed_columns", "old.amount", "new.amount"
    ) == [
        (FIRST, "Insert", None, None, 5),
        (SECOND, "Update", "amount,note", 5, 6),
        (THIRD, "Delete", None, 6, None),
    ]
    assert "Join" not in get_query_plan(audit_df)


def test_keeps_all_null_versions_and_ignores_zero_duration_versions(spark):
    null_version = (1, None, None, FIRST, SECOND)
    audit_df = trail_of(
        spark,
        null_version,
        null_version,
        (1, "never", 9, SECOND, SECOND),
        (1, None, None, SECOND, None),
    )
    assert rows_of(audit_df, "action", "changed_columns") == [
        ("Insert", None),
        ("Update", ""),
    ]
