import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat_ws, lit

from tablewatch.functions import clock, keys, numbers
from tests.support import create_df


def evaluate(spark, schema, expression, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return dict(
        zip(
            inputs,
            (
                value
                for (value,) in create_df(spark, schema, *rows)
                .select(expression)
                .collect()
            ),
        )
    )


def test_parse_integer_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        "42": 42,
        " 42 ": 42,
        "+7": 7,
        "007": 7,
        "12.9": 12,
        "-3.7": -3,
        "5.": 5,
        ".5": 0,
        "1e3": 1000,
        "2.5E2": 250,
        "1234e-2": 12,
        "0.00012e+5": 12,
        "0.99999999999999999999999": 0,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    assert (
        evaluate(spark, "text string", numbers.parse_integer("text"), expected)
        == expected
    )


def test_parse_integer_returns_zero_for_invalid_or_out_of_range_input(spark):
    inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "nan",
        "inf",
        "n/a",
        "1,024",
        "1 2",
        "4\n",
        "0x10",
        "1d",
        "٤٢",
    ]
    inputs += [
        "9223372036854775808",
        "1e19",
        "1e2147483647",
        "1e99999999999",
        "1e-99999999999",
    ]
    assert set(
        evaluate(spark, "text string", numbers.parse_integer("text"), inputs).values()
    ) == {0}
    as_int = evaluate(
        spark,
        "text string",
        numbers.parse_integer("text", "int"),
        ["2147483647", "2147483648"],
    )
    assert list(as_int.values()) == [2147483647, 0]


def test_count_percent_rounds_half_up_and_is_null_when_undefined_or_out_of_range(spark):
    expected = {
        (1, 800): Decimal("0.13"),
        (1, -800): Decimal("-0.13"),
        (2, 3): Decimal("66.67"),
        (999_994, 100_000): Decimal("999.99"),
        (999_995, 100_000): None,
        (2**63 - 1, 1): None,
        (1, 0): None,
        (None, 5): None,
    }
    assert (
        evaluate(spark, "a bigint, b bigint", numbers.count_percent("a", "b"), expected)
        == expected
    )


def test_boundaries_between_counts_hour_boundaries_crossed(spark):
    day = datetime(2025, 3, 30)
    expected = {
        (day.replace(hour=17, minute=59), day.replace(hour=18, minute=1)): 1,
        (day.replace(hour=17), day.replace(hour=17, minute=59)): 0,
        (day.replace(hour=19, minute=1), day.replace(hour=18, minute=59)): -1,
        (day.replace(hour=2, minute=30), day.replace(hour=3, minute=30)): 1,
        (datetime(1969, 12, 31, 23, 30), datetime(1970, 1, 1, 0, 30)): 1,
        (None, day): None,
    }
    hours = clock.boundaries_between("hour", "a", "b")
    assert (
        evaluate(spark, "a timestamp_ntz, b timestamp_ntz", hours, expected) == expected
    )


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = clock.timestamp_ntz_lit(datetime(2025, 3, 30, 2, 30, 5, 250))
    row = (
        spark.range(1)
        .select(clock.truncate_to_hour(dst_gap_ts), clock.format_timestamp(dst_gap_ts))
        .first()
    )
    assert tuple(row) == (datetime(2025, 3, 30, 2), "2025-03-30 02:30:05")


def test_to_local_date_respects_dst(spark):
    expected = {
        datetime(2025, 6, 30, 22): date(2025, 7, 1),
        datetime(2025, 12, 30, 22): date(2025, 12, 30),
        datetime(2025, 12, 30, 23): date(2025, 12, 31),
    }
    assert (
        evaluate(
            spark,
            "t timestamp_ntz",
            clock.to_local_date("t", "Europe/Warsaw"),
            expected,
        )
        == expected
    )


def test_partition_labels(spark):
    labels = concat_ws(" ", clock.month_label("day"), clock.quarter_label("day"))
    expected = {
        date(2025, 6, 30): "2025Q206 2025Q2",
        date(2025, 10, 1): "2025Q410 2025Q4",
        None: "undated undated",
    }
    assert evaluate(spark, "day date", labels, expected) == expected


def test_timeliness_score_thresholds_are_inclusive(spark):
    now = datetime(2025, 12, 18, 18, 30)
    expected = {
        now - timedelta(hours=age): score
        for age, score in {-1: 100, 2: 100, 2.01: 75, 24: 25, 25: 0}.items()
    }
    expected[None] = 0
    assert (
        evaluate(spark, "t timestamp_ntz", clock.timeliness_score("t", now), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("values", "text"),
    [
        (["æ"], "æ"),
        ([None], "_null_"),
        ([""], ""),
        ([-1, None], "-1-_null_"),
        (["", "b"], "-b"),
    ],
)
def test_surrogate_key_is_md5_of_concatenated_values(spark, values, text):
    key = spark.range(1).select(keys.surrogate_key(*map(lit, values))).first()[0]
    assert key == hashlib.md5(text.encode()).hexdigest()


def test_split_key_list_trims_and_deduplicates():
    assert keys.split_key_list(" company , trans_id,company") == ["company", "trans_id"]
