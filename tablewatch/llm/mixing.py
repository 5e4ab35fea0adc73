"""Mix sources to target weights: take full epochs first, then fill each remaining budget with a weighted sample.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponential random key divided by its quality,
so sorting by key is equivalent to quality-weighted sampling without replacement. Documents are selected in that
order until their cumulative size reaches the budget. Only keys and sizes are sorted. This yields one cutoff key per
source, which is applied to the documents in their existing partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablewatch.llm.columns import (
    pack_row,
    text_hash,
    unpack_row,
    text_or_empty,
    word_count,
)
from tablewatch.llm.stages import materialize_lookup
from tablewatch.operators.ordering import add_row_number
from tablewatch.sources.scratch import materialize

# Either a mapping from source name to weight, where unlisted sources get 0, or a sequence of weights cycled over
# the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def plain_prose_quality() -> Column:
    """Return a quality score: 1 for plain prose, halved for each symbol run (e.g. "!!" or "###") per 100 bytes."""
    symbol_runs = regexp_count(text_or_empty(), lit(r"[!#$%&*?@^|~]{2,}"))
    return F.pow(0.5, 100.0 * symbol_runs / (octet_length(text_or_empty()) + 1))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    The total of ``budget`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and any excess is redistributed. Targets are met to within half a document.

    ``size`` defaults to the word count and ``quality`` to ``plain_prose_quality``. A null size counts as 0, and
    documents with null or non-positive quality are sampled last. A null source is treated like any other, and a
    source without words gets no copies. Sampling keys are derived from the seed, ``doc_id`` and text, so results are
    deterministic. Rows with equal keys, such as duplicates, count as one document and are kept or dropped together.
    """
    size = word_count() if size is None else size
    quality = plain_prose_quality() if quality is None else quality
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_hash()), 12) + 0.5
    ) / 2.0**52
    keyed_docs = docs.select(
        pack_row(),
        struct(
            col("source").isNull().alias("unnamed"), col("source").alias("name")
        ).alias("origin"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))).alias(
            "key"
        ),
    )
    key_sizes = materialize(
        keyed_docs.groupBy("origin", "key").agg(F.sum("size").alias("size")), "draws"
    )
    source_sizes = materialize(
        key_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = _with_targets(_with_weights(source_sizes, weights), budget, max_epochs)
    plan = materialize_lookup(
        sources.join(_find_cutoff_keys(key_sizes, sources), "origin", "left"), "mix"
    )
    copies = col("epochs") + when(col("key") <= col("last_key"), 1).otherwise(0)
    return unpack_row(
        keyed_docs.join(plan, "origin").withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def sample_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the number of copies that ``mix_sources`` assigns it."""
    temp_col = "_" + max(docs.columns, key=len)
    mixed_df = mix_sources(docs.withColumn(temp_col, struct("*")), weights, **options)
    return mixed_df.select(
        inline(array_repeat(mixed_df[f"`{temp_col}`"], col("copies").cast("int")))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = [
            when(col("origin.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    ranked_df = add_row_number(sources, ["origin"], "rank")
    return materialize(
        ranked_df.select(
            "*", weight_array[(col("rank") - 1) % len(weights)].alias("weight")
        ),
        "weights",
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size and its split into full ``epochs`` and a ``remainder``.

    Uses water-filling: the allocation per unit of weight grows until the uncapped sources use the remaining budget.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    allocation = 0.0
    while True:
        is_capped = weight * allocation > cap
        remaining_budget = float(budget) * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (next_allocation,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_allocation is None or next_allocation <= allocation:
            break
        allocation = next_allocation
    target = least(weight * allocation, cap)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - epochs * col("source_size")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )


def _find_cutoff_keys(key_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, per source, the largest key for which more than half of the document fits in the ``remainder``.

    Keys are range-partitioned to spread a large source across tasks. Each partition compares its own running total
    with the budget that remains after the preceding partitions.
    """
    partitioned_df = materialize(
        key_sizes.repartitionByRange("origin", "key").withColumn(
            "range", spark_partition_id()
        ),
        "order",
    )
    totals = partitioned_df.groupBy("origin", "range").agg(F.sum("size").alias("total"))
    offset = F.sum("total").over(Window.partitionBy("origin").orderBy("range")) - col(
        "total"
    )
    budgets = totals.join(sources, "origin").select(
        "origin", "range", (col("remainder") - offset).alias("room")
    )
    candidates = partitioned_df.join(
        budgets.filter(col("room") > 0), ["origin", "range"]
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("origin", "range").orderBy("key"))
        - col("size") / 2
    )
    sampled_df = candidates.withColumn("middle", midpoint).filter(
        col("middle") < col("room")
    )
    return sampled_df.groupBy("origin").agg(F.max("key").alias("last_key"))
