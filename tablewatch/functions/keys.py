"""Business keys and the hashed surrogate keys derived from them."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

from tablewatch.functions import ColumnOrName, as_column

NULL_PLACEHOLDER = "_null_"

# Business key of the unknown member row in every dimension.
UNKNOWN_MEMBER = "-1"


def surrogate_key(*values: ColumnOrName) -> Column:
    """Return the MD5 of the values joined by ``-``. Facts and dimensions each compute it, avoiding a key lookup."""
    string_cols = [as_column(value).cast("string") for value in values]
    if len(string_cols) == 1:
        # Same result, but the hash of null is constant-folded. Hashing is the main cost of building a fact table.
        return coalesce(md5(string_cols[0]), md5(lit(NULL_PLACEHOLDER)))
    return md5(
        concat_ws(
            "-", *[coalesce(column, lit(NULL_PLACEHOLDER)) for column in string_cols]
        )
    )


def surrogate_key_columns(*columns: str) -> list[Column]:
    """Return the ``surrogate_key`` of each column, aliased as ``<column>_key``."""
    return [surrogate_key(name).alias(f"{name}_key") for name in columns]


def unknown_member_key() -> Column:
    return surrogate_key(lit(UNKNOWN_MEMBER))


def coalesce_unknown(code: ColumnOrName) -> Column:
    """Replace a null code with the unknown member's code."""
    return coalesce(code, lit(UNKNOWN_MEMBER))


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Check that every key column is non-null. Only such rows can match another row."""
    return reduce(and_, (col(key).isNotNull() for key in keys))


def split_key_list(key_list: str) -> list[str]:
    """Parse a comma-separated key such as ``' company , trans_id'`` into distinct column names."""
    return list(dict.fromkeys(name.strip() for name in key_list.split(",")))
