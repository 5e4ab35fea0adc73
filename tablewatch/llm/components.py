"""Connected components by union-find within tasks and pointer jumping between them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from tablewatch.sources.scratch import materialize

_POINTER_SCHEMA = "node long, root long"
# A task flushes its forest once it reaches this many nodes; the next iteration merges the partial forests.
_MAX_FOREST_NODES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, the ``root``. Edges are pairs of longs; roots have no row.

    Each iteration repartitions the parent pointers by node, runs union-find and applies pointer jumping, so long
    chains shrink geometrically. Each task emits just one pointer per node, so no task receives a whole component.
    """
    pointers = edges.toDF("node", "root").mapInArrow(_union_find, _POINTER_SCHEMA)
    while True:
        forest = materialize(
            pointers.repartition("node").mapInArrow(_union_find, _POINTER_SCHEMA),
            "forest",
        )
        if _is_flat(forest):
            return forest
        next_hops = (
            forest.groupBy("node")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("node", "root")
        )
        # Materialize so that adaptive query execution can split a skewed root key across several tasks.
        joined = forest.join(materialize(next_hops, "onward"), "root", "left")
        pointers = joined.select("node", coalesce("onward", "root").alias("root"))


def _is_flat(forest: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent, and that every parent is a root."""
    endpoints = forest.select(posexplode(array("node", "root")).alias("is_root", "end"))
    usage_counts = endpoints.groupBy("end").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("uses")
    )
    return usage_counts.filter(col("uses") > 1).count() == 0


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush_forest() -> pa.RecordBatch:
        nodes = list(parents)
        forest = pa.record_batch({"node": nodes, "root": list(map(find, nodes))})
        parents.clear()
        return forest

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            smaller, larger = sorted(map(find, edge))
            if smaller != larger:
                parents[larger] = smaller
        if len(parents) >= _MAX_FOREST_NODES:
            yield flush_forest()
    if parents:
        yield flush_forest()
