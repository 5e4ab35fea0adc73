"""Date and time utilities for UTC ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    lit,
    lpad,
    month,
    nullif,
    quarter,
    substring_index,
    to_date,
    trunc,
    when,
    year,
)

from tablewatch.functions import ColumnOrName, as_column

# Sentinel for a missing date in the source systems, and the initial watermark of a table that was never loaded.
SENTINEL_DATETIME = datetime(1900, 1, 1)

UNDATED = "undated"

# Maximum age in hours -> timeliness score. Anything older scores 0.
TIMELINESS_SCORE_BY_HOURS = {2: 100.0, 6: 75.0, 12: 50.0, 24: 25.0}


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def within_days(timestamp: ColumnOrName, as_of: datetime, days: float) -> Column:
    """Check that the timestamp is at most ``days`` before ``as_of``. Later times pass, to allow for clock skew."""
    return as_column(timestamp) >= timestamp_ntz_lit(as_of - timedelta(days=days))


def _interval_since_min_datetime(timestamp: ColumnOrName, unit: str) -> Column:
    return (as_column(timestamp) - timestamp_ntz_lit(datetime.min)).cast(
        f"interval {unit}"
    )


def boundaries_between(
    unit: Literal["minute", "hour"], start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Count the ``unit`` boundaries crossed: 17:59 to 18:01 is one hour. Negative if ``end`` is earlier."""
    return (
        _interval_since_min_datetime(end, unit)
        - _interval_since_min_datetime(start, unit)
    ).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return timestamp_ntz_lit(datetime.min) + _interval_since_min_datetime(
        timestamp, "hour"
    )


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since ``datetime.min``."""
    return _interval_since_min_datetime(timestamp, "hour").cast("bigint")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def to_local_date(utc_timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``."""
    return to_date(convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def nullify_sentinel_date(date: ColumnOrName) -> Column:
    """Replace the missing-date sentinel with null."""
    return nullif(as_column(date), to_date(timestamp_ntz_lit(SENTINEL_DATETIME)))


def quarter_label(date: ColumnOrName) -> Column:
    """Return the date's quarter partition label, such as ``2025Q2``."""
    return coalesce(concat(year(date), lit("Q"), quarter(date)), lit(UNDATED))


def month_label(date: ColumnOrName) -> Column:
    """Return the date's month partition label: year, quarter and month, such as ``2025Q206``."""
    return coalesce(
        concat(quarter_label(date), lpad(month(date), 2, "0")), lit(UNDATED)
    )


def timeliness_score(latest_timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Score the freshness of ``latest_timestamp`` from 100 down to 0. Null scores 0."""
    tier_scores = [
        when(
            as_column(latest_timestamp)
            >= timestamp_ntz_lit(as_of - timedelta(hours=hours)),
            score,
        )
        for hours, score in TIMELINESS_SCORE_BY_HOURS.items()
    ]
    return coalesce(*tier_scores, lit(0.0))
