import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    md5,
    spark_partition_id,
    when,
)

from tablewatch.operators.history import (
    drop_retired,
    join_versions,
    get_current_with_tombstones,
)
from tablewatch.operators.joins import (
    JoinOrigins,
    many_to_many_join,
    flag_matches,
    lookup,
    semi_join,
    materialize_for_broadcast,
    anti_join,
    date_range_join,
)
from tests.support import create_df, get_query_plan, rows_of

ROWS = 90_000


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def small_tasks(as_if_large, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
            "spark.tablewatch.taskRows": "2000",
        }
    )


def create_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(ROWS, numPartitions=16).select(
        key.alias("key"), md5(col("id").cast("string")).alias("text")
    )


def max_partition_fraction(df):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), *map(F.max, df.columns))
        .collect()
    )
    row_counts = [stats.rows for stats in partition_stats]
    return max(row_counts) / sum(row_counts)


def test_existence_joins_do_not_duplicate_rows_or_match_null_keys(spark, either_way):
    left = create_df(spark, "key int", (1,), (1,), (2,), (None,))
    right = create_df(spark, "key int", (1,), (1,), (None,))
    assert rows_of(semi_join(left, right, ["key"])) == [(1,), (1,)]
    assert rows_of(anti_join(left, right, ["key"])) == [(None,), (2,)]
    assert rows_of(flag_matches(left, right, ["key"], "found")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_lookup_supports_null_safe_matching(spark, either_way):
    left = create_df(spark, "key int", *[(None,)] * 5, (0,))
    right = create_df(spark, "key int, name string", (None, "none"))
    assert rows_of(lookup(left, right, ["key"], nulls_match=True)) == [
        (None, "none")
    ] * 5 + [(0, None)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_many_to_many_join_matches_plain_join_with_skew_on_either_side(
    spark, either_way, how
):
    left_keys = [2, 5] + [1, 3, 4, None] * 5
    left = create_df(
        spark, "key int, a int", *[(key, i) for i, key in enumerate(left_keys)]
    )
    right = create_df(
        spark,
        "key int, b int",
        *[(1, n) for n in range(9)],
        *[(2, 0)] * 7,
        (3, None),
        *[(None, 1)] * 5,
    )
    assert rows_of(many_to_many_join(left, right, ["key"], how)) == rows_of(
        left.join(right, "key", how)
    )


def test_date_range_join_has_inclusive_bounds_and_fans_out_on_overlaps(
    spark, either_way
):
    days = create_df(spark, "key int, day int", (1, 1), (1, 5), (1, 10), (1, None))
    periods = create_df(
        spark, "key int, since int, until int", (1, 1, 5), (1, 5, 9), (1, 1, None)
    )
    joined = date_range_join(days, periods, ["key"], "day", "since", "until")
    assert rows_of(joined, "day", "since") == [
        (None, None),
        (1, 1),
        (5, 1),
        (5, 5),
        (10, None),
    ]


def test_drop_retired_removes_rows_with_only_expired_versions_and_keeps_unmatched(
    spark, either_way
):
    df = create_df(
        spark,
        "key string",
        ("live",),
        ("changed",),
        ("deleted",),
        ("unknown",),
        (None,),
    )
    history = create_df(
        spark,
        "key string, version int, valid_to int",
        ("live", 1, None),
        ("changed", 1, 5),
        ("changed", 2, None),
        ("deleted", 1, 5),
        ("deleted", 2, 9),
    )
    joined = drop_retired(
        join_versions(
            df, get_current_with_tombstones(history, ["key"], "version"), ["key"]
        )
    )
    assert rows_of(joined) == [
        (None, None),
        ("changed", 2),
        ("live", 1),
        ("unknown", None),
    ]


@pytest.mark.parametrize("hot_key", [1, None])
def test_hot_left_key_is_split_when_right_side_is_grouped_by_join_key(
    spark, small_tasks, configure, hot_key
):
    left = create_skewed_df(spark, hot_key)
    right = (
        spark.range(ROWS)
        .groupBy((col("id") + 1).alias("key"))
        .agg(count("*").alias("partners"))
    )
    assert max_partition_fraction(left.join(right, "key", "left")) > 1 / 3
    assert max_partition_fraction(many_to_many_join(left, right, ["key"])) < 1 / 10
    configure(
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    assert max_partition_fraction(lookup(left, right, ["key"])) < 1 / 10


def test_hot_key_in_single_input_partition_is_split(spark, small_tasks):
    left = spark.range(ROWS, numPartitions=3).select(
        greatest("id", lit(ROWS // 3)).alias("key"), "id"
    )
    assert (
        max_partition_fraction(
            many_to_many_join(left, spark.range(ROWS).toDF("key"), ["key"])
        )
        < 1 / 10
    )


def test_hot_key_from_upstream_join_is_split(spark, small_tasks):
    first = spark.range(ROWS).select(greatest("id", lit(200)).alias("key"), "id")
    second = first.toDF("key", "other_id")
    third = spark.range(ROWS).toDF("key")
    origins = JoinOrigins(["key"], first, second, third)
    joined = many_to_many_join(
        many_to_many_join(first, second, ["key"], origins=origins),
        third,
        ["key"],
        origins=origins,
    )
    assert max_partition_fraction(joined) < 1 / 10


def test_hot_right_key_is_salted(spark, small_tasks):
    left = spark.range(1, 10_000).withColumnRenamed("id", "key")
    right = create_skewed_df(spark, 1)
    assert max_partition_fraction(left.join(right, "key", "left")) > 1 / 2
    assert max_partition_fraction(many_to_many_join(left, right, ["key"])) < 1 / 5
    assert (
        many_to_many_join(left, right, ["key"]).count()
        == left.join(right, "key", "left").count()
    )


def test_lookup_broadcasts_only_when_materialized_size_is_within_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    large_df = spark.range(ROWS)
    small_df = large_df.join(large_df, "id").filter(col("id") < 5)
    assert "Broadcast" not in get_query_plan(lookup(large_df, small_df, ["id"]))
    assert "Broadcast" in get_query_plan(
        lookup(large_df, materialize_for_broadcast(small_df), ["id"])
    )
    assert "Broadcast" not in get_query_plan(
        lookup(large_df, materialize_for_broadcast(large_df), ["id"])
    )
