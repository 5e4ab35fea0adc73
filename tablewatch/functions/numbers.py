"""Numeric helpers for exact sums, percentages that never raise, and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    try_divide,
    when,
    zeroifnull,
)

from tablewatch.functions import ColumnOrName, as_column

# Capture groups: sign, integer digits, fraction digits, exponent.
_DECIMAL_PATTERN = r"\A *([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"
_BIGINT_DIGITS = 19


def decimal_sum(amount: ColumnOrName, scale: int = 2) -> Column:
    """Sum a decimal column. The result is independent of row order, and 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount)).cast(f"decimal(38,{scale})")


def count_equal(column: ColumnOrName, value: object) -> Column:
    """Count the rows where ``column`` equals ``value``."""
    return count_if(as_column(column) == value)


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double") * 100, as_column(denominator).cast("double")
    )


def count_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio of counts as a ``decimal(5,2)`` percentage, rounded half up; null if undefined or above 999.99."""
    ratio = try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return (F.round(ratio, 4) * 100).try_cast("decimal(5,2)")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse text such as ``' 42 '``, ``'12.9'`` or ``'1e3'``, truncating toward zero; 0 if invalid or out of range.

    The decimal point is shifted within the digit string, since a double would lose precision on large counts.
    """
    text = as_column(text)
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    width = length(digits) - length(fraction) + shift
    truncated = when(text.rlike(_DIGITS_PATTERN), text).when(
        width.between(1, _BIGINT_DIGITS),
        concat(sign, rpad(digits, width.try_cast("int"), "0")),
    )
    return coalesce(truncated.try_cast(data_type), lit(0))
