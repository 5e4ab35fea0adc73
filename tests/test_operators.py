import random
from collections import deque

import pytest
from pyspark.sql.functions import col, desc

from tablewatch.operators import graph
from tablewatch.operators.graph import reachable, roll_up
from tablewatch.operators.merge import (
    get_latest_changes,
    find_duplicate_keys,
    get_latest_active_records,
    upsert,
)
from tablewatch.operators.ordering import add_row_number, add_previous_value
from tablewatch.operators.profiling import profile_columns
from tablewatch.operators.stacking import union_by_name
from tests.support import assert_same_rows, create_df, rows_of


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_upsert_updates_all_matching_rows_and_inserts_null_keys(spark):
    schema = "a int, b int, value string"
    target = create_df(
        spark,
        schema,
        (1, 1, "old"),
        (1, 1, "older"),
        (1, 2, "stays"),
        (1, None, "keyless"),
    )
    changes = create_df(
        spark, schema, (1, 1, None), (2, 1, "new"), (1, None, "keyless too")
    )
    assert rows_of(upsert(target, changes, ["a", "b"])) == [
        (1, None, "keyless", "kept"),
        (1, None, "keyless too", "inserted"),
        (1, 1, None, "updated"),
        (1, 1, None, "updated"),
        (1, 2, "stays", "kept"),
        (2, 1, "new", "inserted"),
    ]


def test_upsert_handles_key_only_table_and_is_idempotent(spark):
    target = create_df(spark, "id int", (1,), (2,))
    changes = create_df(spark, "id int", (2,), (3,))
    merged = upsert(target, changes, ["id"]).drop("merge_action")
    assert (
        rows_of(merged)
        == rows_of(upsert(merged, changes, ["id"]), "id")
        == [(1,), (2,), (3,)]
    )


def test_change_deduplication_helpers(spark):
    changes = create_df(
        spark,
        "id int, version int, deleted boolean",
        (1, 5, None),
        (1, 2, True),
        (2, 3, True),
        (None, 7, False),
        (None, 7, False),
        (None, 8, False),
    )
    assert rows_of(find_duplicate_keys(changes, ["id"])) == [(1,)]
    latest = get_latest_changes(changes, ["id"], "version")
    assert rows_of(latest, "id", "version") == [(None, 7), (None, 8), (1, 5), (2, 3)]
    assert rows_of(
        get_latest_active_records(changes, ["id"], "version", "deleted")
    ) == [(1,)]


def test_row_numbers_are_consecutive_across_range_partitions_with_skew(
    spark, many_ranges
):
    rng = random.Random(1)
    rows = [(7 if rng.random() < 0.4 else rng.randrange(50), i) for i in range(2000)]
    result = add_row_number(
        create_df(spark, "score int, id int", *rows), [desc("score"), "id"], "position"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        rows_of(result),
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_add_previous_value_lags_per_key_across_range_partitions(spark, many_ranges):
    step_counts = {"hot": 300, None: 3, "one": 1}
    rows = [
        (key, step, f"{key}-{step}")
        for key in step_counts
        for step in range(step_counts[key])
    ]
    df = create_df(spark, "key string, step int, text string", *rows)
    result = add_previous_value(df, ["key"], ["step"], "text", "earlier")
    assert_same_rows(
        rows_of(result),
        [(key, step, text, f"{key}-{step - 1}") for key, step, text in rows if step],
    )


def bfs_distances(edges):
    edges = [edge for edge in edges if None not in edge]
    for start in {src for src, _ in edges}:
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbor in {
                dst for src, dst in edges if src == node
            } - distances.keys():
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        yield from ((start, end, hops) for end, hops in distances.items() if hops)


@pytest.mark.parametrize("shape", ["chain", "ring with shortcuts", "tangle"])
def test_reachable_matches_bfs(spark, shape):
    rng = random.Random(3)
    edges = {
        "chain": [(node, node + 1) for node in range(128)],
        "ring with shortcuts": [(node, (node + 1) % 21) for node in range(21)]
        + [(0, 9), (15, 4)],
        "tangle": [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
        + [(1, 1), (None, 2), (2, None)],
    }[shape]
    result = reachable(create_df(spark, "a int, b int", *edges, *edges[:5]), "a", "b")
    assert_same_rows(rows_of(result), bfs_distances(edges))


def test_roll_up_matches_bfs_with_cycles_and_multiple_parents(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(node), node) for node in range(1, 60)] + [
        (3, 50),
        (40, 20),
        (45, 2),
        (7, 7),
        (None, 0),
    ]
    edges += [(60 + node, 60 + (node + 1) % 4) for node in range(4)] + [
        (node, node + 1) for node in range(63, 80)
    ]
    descendants_by_node = {node: [(node, 0)] for node in range(82)}
    for start, end, hops in bfs_distances(edges):
        descendants_by_node[start].append((end, hops))
    metrics = spark.range(82).select(
        col("id").alias("node"), (col("id") * col("id")).alias("weight")
    )
    assert rows_of(
        roll_up(
            create_df(spark, "parent bigint, node bigint", *edges, *edges[:5]), metrics
        )
    ) == [
        (
            node,
            max(hops for _, hops in descendants),
            sum(end**2 for end, _ in descendants),
        )
        for node, descendants in descendants_by_node.items()
    ]


def test_roll_up_of_long_chain_materializes_at_most_one_row_per_node(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    nodes = spark.range(20_000).selectExpr(
        "id - 1 AS parent", "id AS node", "1L AS runs"
    )
    totals = roll_up(nodes.filter("parent >= 0"), nodes.drop("parent"))
    assert rows_of(totals) == [
        (node, 19_999 - node, 20_000 - node) for node in range(20_000)
    ]
    assert max(df.count() for df in materialized_dfs) == 20_000


def test_profile_columns_counts_nulls_and_blanks_separately(spark):
    df = create_df(
        spark,
        "text string, number int",
        ("", 0),
        ("  ", None),
        ("\t", 1),
        (None, 1),
        ("NULL", 1),
    )
    assert rows_of(profile_columns({"t": df})) == [
        ("t", "number", 5, 1, 0),
        ("t", "text", 5, 1, 2),
    ]


def test_union_by_name_fills_missing_columns_and_rejects_empty_list(spark):
    assert rows_of(
        union_by_name(
            [create_df(spark, "a int", (1,)), create_df(spark, "b int", (2,))]
        )
    ) == [(None, 2), (1, None)]
    with pytest.raises(ValueError):
        union_by_name([])
