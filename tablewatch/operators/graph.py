"""Reachability and roll-ups for directed graphs of any depth, including cyclic graphs."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_sum,
    when,
)

from tablewatch.operators.joins import lookup, anti_join
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources.scratch import materialize


def reachable(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Return each reachable (``start``, ``end``) pair with its minimum number of ``hops``, excluding self-pairs.

    Each iteration doubles the search distance, so depth d takes log2(d) iterations. Only pairs at exactly the
    current distance are extended: every longer shortest path passes through one, and in a tree through exactly
    one, so no pair is derived twice. Each iteration is materialized, so executor loss recomputes only that iteration.
    """
    distinct_endpoints = col(start) != col(end)
    direct_pairs = (
        edges.select(start, end)
        .filter(distinct_endpoints)
        .distinct()
        .withColumn("hops", lit(1))
    )
    new_pairs, max_hops = _materialize_pairs(direct_pairs)
    all_pairs, distance = new_pairs, 1
    while max_hops == distance:
        frontier = new_pairs.filter(col("hops") == distance).select(
            start, col(end).alias("_via")
        )
        extended = lookup(
            frontier, all_pairs.withColumnRenamed(start, "_via"), ["_via"], "inner"
        )
        candidates = extended.filter(distinct_endpoints).select(
            start, end, (col("hops") + distance).alias("hops")
        )
        shortest_paths = (
            all_pairs.unionByName(candidates)
            .groupBy(start, end)
            .agg(F.min("hops").alias("hops"))
        )
        new_pairs, max_hops = _materialize_pairs(
            shortest_paths.filter(col("hops") > distance)
        )
        all_pairs = all_pairs.unionByName(new_pairs)
        distance = distance * 2
    return all_pairs


def roll_up(edges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Sum metrics over each node and its distinct descendants, and add the maximum descendant ``depth``.

    ``edges`` has ``parent`` and ``node`` columns; ``metrics`` has one row per ``node``, with bigint metric columns.
    Single-parent nodes are aggregated by pointer doubling, using one row per node. Reachable pairs are computed only
    for non-tree nodes (``knot``): nodes with multiple parents, nodes on a cycle, and ancestors of either. Each
    non-tree node is first aggregated with its attached subtrees.
    """
    metric_cols = [name for name in metrics.columns if name != "node"]
    edges = materialize(
        edges.filter(col("parent") != col("node")).select("parent", "node").distinct(),
        "links",
    )
    parents = edges.groupBy("node").agg(
        when(count("*") == 1, F.min("parent")).alias("up")
    )
    multi_parent_edges = lookup(
        edges, parents.filter(col("up").isNull()), ["node"], "inner"
    )
    non_tree_flags = multi_parent_edges.select(
        explode(array("parent", "node")).alias("node"), lit(True).alias("knot")
    ).distinct()
    initial_state = lookup(lookup(metrics, parents, ["node"]), non_tree_flags, ["node"])
    subtree_totals = _sum_subtrees(
        initial_state.withColumns({"parent": col("up"), "depth": lit(0)}), metric_cols
    )

    cycle_nodes = subtree_totals.select(col("up").alias("node")).dropna()
    non_tree_nodes = materialize(
        subtree_totals.filter("knot").select("node").union(cycle_nodes).distinct(),
        "knots",
    )
    tree_totals = anti_join(subtree_totals, non_tree_nodes, ["node"])
    child_totals = tree_totals.select(
        col("parent").alias("node"), (col("depth") + 1).alias("depth"), *metric_cols
    )
    partial_totals = _aggregate_by_node(
        lookup(
            union_by_name([metrics.withColumn("depth", lit(0)), child_totals]),
            non_tree_nodes,
            ["node"],
            "inner",
        ),
        metric_cols,
    )
    self_pairs = non_tree_nodes.select(
        col("node").alias("parent"), "node", lit(0).alias("hops")
    )
    pairs = self_pairs.unionByName(
        reachable(lookup(edges, non_tree_nodes, ["node"], "inner"), "parent", "node")
    )
    descendant_totals = lookup(pairs, partial_totals, ["node"], "inner")
    contributions = descendant_totals.select(
        col("parent").alias("node"),
        (col("hops") + col("depth")).alias("depth"),
        *metric_cols
    )
    return tree_totals.select("node", "depth", *metric_cols).unionByName(
        _aggregate_by_node(contributions, metric_cols)
    )


def _aggregate_by_node(
    rows: DataFrame, metric_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    sum_aggs = [try_sum(name).alias(name) for name in metric_cols]
    return rows.groupBy("node").agg(
        F.max("depth").alias("depth"), *sum_aggs, *extra_aggs
    )


def _sum_subtrees(state: DataFrame, metric_cols: list[str]) -> DataFrame:
    """Compute subtree sums by pointer doubling, adding each node's sums to its ``up`` ancestor on every iteration.

    Stops when all pointers are null or point into cycles. The remaining pointers identify exactly the cycle nodes.
    """
    distance, previous_counts = 1, None
    while True:
        state = materialize(state, "roll-up")
        pointer_counts = tuple(state.agg(count("up"), count_distinct("up")).first())
        if pointer_counts in (previous_counts, (0, 0)):
            return state
        next_pointers = state.select(
            col("node").alias("up"), col("up").alias("_onward")
        )
        advanced_state = lookup(state, next_pointers, ["up"]).withColumn(
            "up", col("_onward")
        )
        contributions = state.select(
            col("up").alias("node"),
            (col("depth") + distance).alias("depth"),
            "knot",
            *metric_cols
        )
        extra_aggs = [F.max(name).alias(name) for name in ("up", "parent", "knot")]
        state = _aggregate_by_node(
            union_by_name(
                [advanced_state, contributions.filter(col("node").isNotNull())]
            ),
            metric_cols,
            *extra_aggs
        )
        distance = 2 * distance
        previous_counts = pointer_counts


def _materialize_pairs(pairs: DataFrame) -> tuple[DataFrame, int | None]:
    observation = Observation()
    materialized_df = materialize(
        pairs.observe(observation, F.max("hops").alias("longest")), "reachable"
    )
    return materialized_df, observation.get["longest"]
