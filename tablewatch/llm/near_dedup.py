"""Detect near duplicates as connected components of documents with similar word shingle sets.

Documents with identical sets collapse into one *node*. Nodes whose SuperMinHash signatures match in a band share an
LSH bucket. Candidate pairs are verified on the full sets, and union-find clusters the resulting edges.

Only edges between different components matter, which avoids enumerating all pairs in a bucket:

1. Compare each member with one pivot. This resolves a group of near-identical documents of any size in linear time.
2. Buckets that still span several components are mostly caused by a shared passage. Regroup their members by their
   rarest shingles, one of which any two similar sets must share (prefix filtering, Xiao et al. 2008). This loses
   no edges and prunes documents with enough unique text. Repeat the pivot comparison on these groups.
3. Compare each member still outside its group's largest component with every member it could match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablewatch.llm.batches import to_list_array, map_texts
from tablewatch.llm.columns import pack_row, text_hash, unpack_row, text_or_empty
from tablewatch.llm.components import connected_components
from tablewatch.llm.minhash import band_keys, shingle_hashes, shingle_set, super_minhash
from tablewatch.llm.stages import materialize_lookup
from tablewatch.sources.scratch import materialize

# Approximate members per salt value when a large group is joined with the nodes outside its largest component.
_MEMBERS_PER_SALT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of ``width`` words have a Jaccard similarity of at least ``percent`` / 100.

    LSH misses a pair with similarity J with probability (1 - J ** band_size) ** bands. With the defaults that is one
    in a million at the threshold, and below one in 10 ** 8 for J >= 0.8. Lower thresholds need more bands.
    """

    width: int = 5
    percent: int = 75
    bands: int = 36
    band_size: int = 4


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the component's smallest ``doc_id``, or null if all its ids are null. Rows with that id are
    kept. Null texts and texts without words never match. Rows that share an id are compared like any others.
    """
    component_id = col("leader.doc_id")
    return _assign_representatives(docs, similarity).select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("document.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all its columns. On a tie, keep only one."""
    counts = (
        _assign_representatives(docs, similarity).groupBy("document", "leader").count()
    )
    is_representative = col("document") == col("leader")
    duplicates = materialize(
        counts.filter(~is_representative | (col("count") > 1)), "duplicates"
    )
    keyed_docs = docs.select(pack_row(), _document_key())
    unique_df = keyed_docs.join(
        materialize_lookup(duplicates.select("document"), "affected"),
        "document",
        "left_anti",
    )
    repeated_df = keyed_docs.join(
        materialize_lookup(
            duplicates.filter(is_representative).select("document"), "repeated"
        ),
        "document",
        "left_semi",
    )
    return unpack_row(unique_df.unionByName(repeated_df.dropDuplicates(["document"])))


def _document_key() -> Column:
    """Build the key that identifies a document. The smallest key is retained during deduplication."""
    fields = (
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        text_hash().alias("hash"),
    )
    return struct(*fields).alias("document")


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and ``leader``, the smallest key in its component."""
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    has_words = col("n_shingles") > 0
    unique_sketches = (
        sketches.filter(has_words)
        .groupBy("digest")
        .agg(F.min(struct("document", "bands")).alias("first"))
    )
    nodes = materialize(
        unique_sketches.select(
            "digest", "first.*", monotonically_increasing_id().alias("node")
        ),
        "nodes",
    )

    clustered_df = materialize(
        _with_component(nodes.drop("bands"), _cluster_nodes(docs, nodes, similarity)),
        "placed",
    )
    representatives = materialize(
        clustered_df.groupBy("component").agg(F.min("document").alias("leader")),
        "leaders",
    )
    digest_lookup = clustered_df.join(representatives, "component").select(
        "digest", "leader"
    )
    joined_df = sketches.select("document", "n_shingles", "digest").join(
        digest_lookup, "digest", "left"
    )
    return joined_df.select(
        "document", "n_shingles", coalesce("leader", "document").alias("leader")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: list[str]) -> pa.StructArray:
        sets = [shingle_hashes(text, similarity.width) for text in texts]
        keys = band_keys(
            super_minhash(sets, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        fields = (
            list(map(len, sets)),
            list(map(xxh3_128_digest, sets)),
            to_list_array(keys.ravel(), list(map(len, keys))),
        )
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "bands"])

    sketch_col = map_texts(
        sketch_batch,
        "text",
        "struct<n_shingles: long, digest: binary, bands: array<long>>",
    )
    return docs.select(_document_key(), sketch_col.alias("sketch")).select(
        "document", "sketch.*"
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the three steps in the module docstring and return the ``root`` of every non-root ``node``."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    members = materialize(
        node_buckets.join(
            materialize(buckets.filter("members > 1"), "buckets"), "bucket"
        ),
        "members",
    )
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "document", "node"
    )
    candidate_docs = docs.select(_document_key(), text_or_empty().alias("text")).join(
        materialize_lookup(candidates, "candidates"), "document"
    )
    texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"]), "texts"
    )
    roots = connected_components(
        _verify_pairs(members.select("node", "pivot"), texts, similarity)
    )

    large_buckets = _with_component(
        members.filter("members > 2").select("bucket", "node"), roots
    )
    unresolved_nodes = (
        _filter_unresolved_buckets(materialize(large_buckets, "crowded"))
        .select("node")
        .distinct()
    )
    texts = materialize(
        texts.join(materialize_lookup(unresolved_nodes, "undecided"), "node"), "texts"
    )
    groups = materialize(
        _with_component(_prefix_filter_buckets(texts, similarity), roots), "groups"
    )
    for generate_pairs in (_pairs_with_pivots, _pairs_outside_largest_component):
        groups = materialize(_filter_unresolved_buckets(groups), "groups")
        if groups.isEmpty():
            break
        edges = _verify_pairs(generate_pairs(groups), texts, similarity)
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
            groups = materialize(
                _with_component(groups.drop("component"), roots), "groups"
            )
    return roots


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    unresolved_df = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return members.join(materialize(unresolved_df.select("bucket"), "mixed"), "bucket")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs that meet the Jaccard threshold, comparing actual shingles rather than hashes.

    The result is materialized. Running union-find in the same task would start a second Python worker, and the
    executor would keep both alive, along with all the memory they allocate in later stages.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(2)(lambda text: shingle_set(text, similarity.width))
        for batch in batches:
            is_match = []
            for text_pair in zip(batch["text"], batch["other_text"]):
                left, right = (get_shingles(text.as_py()) for text in text_pair)
                overlap = len(left & right)
                is_match.append(
                    100 * overlap
                    >= similarity.percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))

    distinct_pairs = pairs.toDF("node", "other").filter("node != other").distinct()
    pairs_with_texts = distinct_pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return materialize(
        pairs_with_texts.mapInArrow(verify_batches, "node long, other long"), "links"
    )


def _prefix_filter_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node to a ``bucket`` for every shingle that could be the rarest one it shares with a match.

    With shingles sorted by ascending frequency, the whole intersection lies at or after that shingle. Its position
    and the set's ``size`` therefore bound the size of a matching set (``reach``). The prefix ends where no set size
    can meet the threshold.
    """

    def hash_shingles(texts: list[str]) -> pa.ListArray:
        sets = [shingle_hashes(text, similarity.width) for text in texts]
        return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))

    sets = texts.select(
        "node", map_texts(hash_shingles, "text", "array<long>").alias("shingles")
    )
    size = F.size("shingles").cast("long").alias("size")
    node_shingles = sets.select("node", size, explode_outer("shingles").alias("bucket"))
    shared_shingles = materialize(
        node_shingles.groupBy("bucket").count().filter("count > 1"), "shared"
    )
    by_frequency = sort_array(collect_list(struct("count", "bucket")))["bucket"]
    sorted_df = (
        node_shingles.join(shared_shingles, "bucket")
        .groupBy("node", "size")
        .agg(by_frequency.alias("shared"))
    )
    ranked_df = sorted_df.select(
        "*", F.size("shared").alias("n"), posexplode("shared").alias("place", "bucket")
    )
    max_overlap = (col("n") - col("place")).cast("long")
    percent = similarity.percent
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    return ranked_df.filter(100 * max_overlap >= percent * col("size")).select(
        "bucket", "node", "size", max_match_size.alias("reach")
    )


def _member_struct() -> Column:
    return struct("node", "component", "size", "reach")


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the (member, ``other``) pairs that are in different components and pass the size filter."""
    candidates = pairs.filter(
        "component != other.component AND size <= other.reach AND other.size <= reach"
    )
    return candidates.select("node", "other.node")


def _pairs_with_pivots(groups: DataFrame) -> DataFrame:
    """Pair each member with its group's pivot: the member with the least unique text, and so the likeliest match."""
    score = struct((col("reach") / col("size")).alias("slack"), "node")
    pivots = materialize(
        groups.groupBy("bucket").agg(max_by(_member_struct(), score).alias("other")),
        "pivots",
    )
    return _filter_candidate_pairs(groups.join(pivots, "bucket"))


def _pairs_outside_largest_component(groups: DataFrame) -> DataFrame:
    """Pair each member outside its group's largest component with every member, salting the join to limit skew."""
    component_sizes = groups.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.sum("count") / _MEMBERS_PER_SALT).alias("lanes"),
    )
    members = groups.join(materialize(bucket_stats, "largest"), "bucket")
    replicated_df = members.filter("component != largest").select(
        "bucket",
        _member_struct().alias("other"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
    )
    pairs = members.withColumn("lane", pmod(xxhash64("node"), "lanes")).join(
        replicated_df, ["bucket", "lane"]
    )
    return _filter_candidate_pairs(
        pairs.filter("component = largest OR node < other.node")
    )
