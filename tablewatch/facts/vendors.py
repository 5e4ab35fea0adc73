"""Resolve vendor vouchers for journal entries.

A vendor voucher that is not approved by month end is renumbered. Its old and new numbers share
a voucher group, and reports use the original number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from tablewatch.facts import codes
from tablewatch.functions.keys import coalesce_unknown
from tablewatch.operators.history import (
    filter_current,
    join_versions,
    get_current_with_tombstones,
    filter_record_type,
)
from tablewatch.operators.joins import JoinOrigins, flag_matches
from tablewatch.operators.merge import latest_per_key

_VOUCHER_KEYS = ("voucher", "company")
_VOUCHER_GROUP_KEYS = ("voucher_group", "company")


def get_latest_transactions(vendor_vouchers: DataFrame) -> DataFrame:
    """Return the latest current transaction per voucher and company, with the number of candidate rows."""
    transactions = filter_current(vendor_vouchers, "trans").select(
        *_VOUCHER_KEYS, "rec_id", "modified_at"
    )
    sort_key = struct("modified_at", "rec_id")
    return latest_per_key(
        transactions, _VOUCHER_KEYS, sort_key, count("*").alias("candidates")
    )


def with_vendor_voucher(entries: DataFrame, vendor_vouchers: DataFrame) -> DataFrame:
    """Add ``vendor_voucher``, ``vendor_company`` and ``found_by`` to rows with a voucher and company.

    A voucher with its own vendor transaction resolves to itself; otherwise it falls back to its group's original.
    Multiple links or originals cause fan-out, and a deleted one flags the row for ``drop_retired``.
    """
    links = filter_record_type(vendor_vouchers, "link").filter(
        col("voucher").startswith(codes.VENDOR_VOUCHER_PREFIX)
    )
    originals = links.filter(col("rec_version") == codes.ORIGINAL_VOUCHER_VERSION)
    groups = get_current_with_tombstones(links, _VOUCHER_KEYS, "voucher_group")
    originals = get_current_with_tombstones(
        originals, _VOUCHER_GROUP_KEYS, col("voucher").alias("original")
    )
    voucher_origins = JoinOrigins(_VOUCHER_KEYS, entries, groups)
    group_origins = JoinOrigins(_VOUCHER_GROUP_KEYS, groups, originals)
    entries = flag_matches(
        entries, filter_current(vendor_vouchers, "trans"), _VOUCHER_KEYS, "has_trans"
    )
    entries = join_versions(
        join_versions(entries, groups, _VOUCHER_KEYS, voucher_origins),
        originals,
        _VOUCHER_GROUP_KEYS,
        group_origins,
    )
    has_trans = col("has_trans")
    has_original = col("original").isNotNull()
    return entries.withColumns(
        {
            "vendor_voucher": when(has_trans, col("voucher")).otherwise(
                coalesce_unknown("original")
            ),
            "vendor_company": when(has_trans | has_original, col("company")),
            "found_by": when(has_trans, "trans")
            .when(has_original, "group")
            .otherwise("none"),
        }
    ).drop("has_trans", "voucher_group", "original")
