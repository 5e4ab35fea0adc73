"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

Texts are duplicates if they match after ASCII lowercasing; null equals empty. Each group keeps the row with the
largest ``doc_id``. Null ids rank lowest, and exactly one row is kept in a tie.

A Misra-Gries summary finds every digest that occurs in more than one in ``counters + 1`` rows. These are counted
exactly and their surviving ids are broadcast, so their duplicates are resolved map-side. Only the other digests are
shuffled, and with more counters than shuffle partitions, none of them has more rows than an average partition.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    sha2,
    struct,
)

from tablewatch.llm.columns import (
    lower_ascii,
    pack_row,
    text_hash,
    unpack_row,
    text_or_empty,
)
from tablewatch.sources.scratch import materialize

MAX_COUNTERS = 10_000
DIGEST = "text_sha256"


def mark_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` per row."""
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy(DIGEST)
    infrequent_digests = digests.join(heavy_hitters, DIGEST, "left_anti").withColumns(
        {
            "winner": F.max("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, DIGEST)
        .unionByName(infrequent_digests)
        .select(
            "claim.doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("claim.serial") == col("winner.serial")).alias("kept"),
            DIGEST,
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, preserving all columns."""
    heavy_hitters = broadcast(find_heavy_hitters(_materialize_digests(docs), counters))
    joined = docs.select(
        pack_row(), "doc_id", text_hash().alias("text_hash"), _digest()
    ).join(heavy_hitters, DIGEST, "left")
    candidates = joined.filter(
        col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(DIGEST).orderBy(desc("doc_id"), "text_hash")
    )
    return unpack_row(
        candidates.withColumn("place", row_number).filter(col("place") == 1)
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the maximum ``claim`` and the group size for up to ``counters`` heavy-hitter digests."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if summary := misra_gries(
            (batch[DIGEST].to_pylist() for batch in batches), counters
        ):
            yield pa.record_batch(
                {DIGEST: list(summary), "seen": list(summary.values())}
            )

    summaries = digests.select(DIGEST).mapInArrow(
        summarise_partition, f"{DIGEST} string, seen long"
    )
    # Merge the summaries by summing their counters and keeping the largest (Agarwal et al. 2012).
    merged = (
        summaries.groupBy(DIGEST)
        .agg(F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), DIGEST)
        .limit(counters)
    )
    candidates = digests.join(broadcast(merged), DIGEST, "left_semi")
    exact_counts = candidates.groupBy(DIGEST).agg(
        F.max("claim").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        ),
        "heavy",
    )


def misra_gries(batches: Iterable[list[str]], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` items, undercounting by at most 1 / (counters + 1) of the input size."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - decrement
                    for item, count in summary.items()
                    if count > decrement
                }
            )
    return summary


def _digest() -> Column:
    return sha2(lower_ascii(text_or_empty()), 256).alias(DIGEST)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    rank_key = struct("doc_id", monotonically_increasing_id().alias("serial"))
    return materialize(docs.select(_digest(), rank_key.alias("claim")), "digests")
