"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz et al. 2004), in pure Spark SQL.

A text is reduced to the terms that are neither very common nor very rare in the corpus, and the sorted term list
is hashed. This signature is robust to changes in word order, case, punctuation, stop words and typos. Additional
signatures each use a random subset of the lexicon, and are unaffected by edits outside it. The subsets come in
several sizes, so that both short and long texts have subsets containing only a few of their terms.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tablewatch.functions import ColumnOrName
from tablewatch.llm.columns import text_hash, text_or_empty
from tablewatch.llm.stages import materialize_lookup
from tablewatch.sources.scratch import materialize

# Keep terms with a document frequency between 1/2,000 and 1/5.
IDF_BAND = (math.log(5), math.log(2000))
# (num_buckets, num_subsets): the lexicon is hashed into num_buckets buckets, and the first num_subsets are used.
SUBSETS = ((8, 4), (32, 12), (128, 24), (512, 24))

_SEPARATOR = "-"
# Shingles per text and words per shingle in the sketch used to detect duplicates.
_NUM_PASSAGES = 8
_PASSAGE_WORDS = 4
# The lexicon is used for a text only if it covers at least this number and fraction of the text's distinct words.
_MIN_TERMS = 5
_MIN_TERM_FRACTION = 0.1


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed ``term`` of every word whose IDF, ln(documents / document frequency), is within ``idf_band``.

    A row with n exact or near duplicates, including itself, is weighted 1/n. Each duplicate group therefore counts
    about once, and cannot inflate the document frequency of its words.

    With an upper bound of ln(k), the lexicon size is at most k times the average number of distinct words per
    document, regardless of corpus size.
    """
    tokenized = docs.select(text_hash().alias("text_hash"), _words().alias("words"))
    copy_counts = _count_copies(tokenized)
    # Round so that floating-point summation order cannot affect terms on the boundary of the band.
    (num_docs,) = copy_counts.agg(
        F.round(F.sum(col("rows") / col("copies")), 6)
    ).first()
    duplicates = materialize_lookup(
        copy_counts.filter(col("copies") > 1).drop("rows"), "copied"
    )
    words = tokenized.join(duplicates, "text_hash", "left").select(
        "copies", explode(array_distinct("words")).alias("word")
    )
    doc_freqs = words.groupBy(xxhash64("word").alias("term")).agg(
        F.round(F.sum(1 / coalesce("copies", lit(1))), 6).alias("holders")
    )
    idf = log(try_divide(lit(num_docs or 0.0), "holders"))
    return materialize_lookup(
        doc_freqs.filter(idf.between(*idf_band)).select("term"), "lexicon"
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    carry: Sequence[str] = ("doc_id",),
    partitioned_by: str | None = None,
    subsets: Sequence[tuple[int, int]] = SUBSETS,
) -> DataFrame:
    """Return the ``carry`` columns and a ``fingerprint`` for every row, including duplicate rows.

    A fingerprint is the full-lexicon signature followed by one signature per subset, joined by dashes. A subset's
    signature is empty if the text has no terms in it. If the lexicon covers too few of a text's words, all of its
    words are used as terms. A text with no words, such as a null or empty one, falls back to a hash of the raw
    text, and so matches only its exact duplicates.

    If ``docs`` is hash-partitioned by a column, pass it as ``partitioned_by`` to retain it and avoid the only shuffle.
    """
    passthrough = struct(*carry)
    identity_cols = (to_json(passthrough), text_or_empty())
    group_keys = ["partition", "key", "check"]
    tokenized = docs.select(
        (col(partitioned_by) if partitioned_by else lit(0)).alias("partition"),
        xxhash64(*identity_cols).alias("key"),
        F.hash(*identity_cols).alias("check"),
        struct(passthrough.alias("kept"), text_hash().alias("text_hash")).alias("head"),
        array_distinct(transform(_words(), lambda word: xxhash64(word))).alias("words"),
    )
    # Attach document-level columns to the first exploded row only, to keep the other rows narrow.
    is_first = coalesce("position", lit(0)) == 0
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).select(
        *group_keys,
        *(when(is_first, col(name)).alias(name) for name in ("head", "words")),
        "word",
    )
    has_enough_terms = size("terms") >= greatest(
        lit(_MIN_TERMS), size("words") * _MIN_TERM_FRACTION
    )
    joined = exploded.join(lexicon, col("word") == col("term"), "left")
    doc_terms = (
        joined.filter(col("term").isNotNull() | col("head").isNotNull())
        .groupBy("key", "check", "partition")
        .agg(
            first("head", ignorenulls=True).alias("head"),
            count("head").alias("rows"),
            collect_set("term").alias("terms"),
            collect_set("words")[0].alias("words"),
        )
        .withColumn(
            "terms",
            sort_array(when(has_enough_terms, col("terms")).otherwise(col("words"))),
        )
    )
    full_signature = when(size("terms") > 0, xxhash64("terms")).otherwise(
        col("head.text_hash")
    )
    signatures = concat(
        array(F.hex(full_signature)), *(_subset_signatures(*sizes) for sizes in subsets)
    )
    hashed = doc_terms.select(
        "partition",
        "head",
        "rows",
        array_join(signatures, _SEPARATOR).alias("signatures"),
    )
    replicated = hashed.withColumn("copy", explode(sequence(lit(1), "rows")))
    return replicated.select(
        *([col("partition").alias(partitioned_by)] if partitioned_by else []),
        *(
            col("head.kept")[name].alias(name)
            for name in carry
            if name.lower() != "fingerprint"
        ),
        lower("signatures").alias("fingerprint"),
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, ignoring those that are empty in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _count_copies(tokenized: DataFrame) -> DataFrame:
    """Count the ``rows`` per ``text_hash``, and estimate ``copies`` as the median number of rows sharing its shingles.

    Texts are compared by bottom-k MinHash sketches, which mostly overlap for near duplicates (Broder 1997). The
    median is robust both to a few edited shingles and to boilerplate shared with unrelated texts.
    """
    starts = sequence(lit(1), greatest(size("words") - _PASSAGE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, _PASSAGE_WORDS))
    )
    min_hashes = F.slice(sort_array(array_distinct(hashes)), 1, _NUM_PASSAGES)
    sketches = tokenized.select("text_hash", min_hashes.alias("passages"))
    text_counts = materialize(
        sketches.groupBy("text_hash", "passages").agg(count("*").alias("rows")),
        "passages",
    )
    shingles = text_counts.select(
        "text_hash", "rows", explode("passages").alias("passage")
    )
    shingle_counts = shingles.groupBy("passage").agg(F.sum("rows").alias("holders"))
    shared = materialize(shingle_counts.filter(col("holders") > 1), "shared")
    sorted_counts = sort_array(collect_list(coalesce("holders", lit(1))))
    median = get(sorted_counts, shiftright(size(sorted_counts), 1)).alias("copies")
    return materialize(
        shingles.join(shared, "passage", "left")
        .groupBy("text_hash", "rows")
        .agg(median),
        "copies",
    )


def _subset_signatures(num_buckets: int, num_subsets: int) -> Column:
    def get_bucket(term: Column) -> Column:
        return pmod(xxhash64(term, lit(num_buckets)), lit(num_buckets))

    def hash_subsets(terms: Column) -> Column:
        buckets = sequence(lit(0), lit(num_subsets - 1))
        subsets = transform(
            buckets, lambda bucket: F.filter(terms, lambda term: term["part"] == bucket)
        )
        return transform(
            subsets,
            lambda group: when(size(group) > 0, _short_hash(group["term"])).otherwise(
                ""
            ),
        )

    selected_terms = F.filter("terms", lambda term: get_bucket(term) < num_subsets)
    bucketed = transform(
        selected_terms,
        lambda term: struct(get_bucket(term).alias("part"), term.alias("term")),
    )
    # Pass the terms as a lambda argument so they are bucketed once rather than once per subset.
    return transform(array(bucketed), hash_subsets)[0]


def _short_hash(terms: Column) -> Column:
    return F.hex(shiftrightunsigned(xxhash64(terms), 32))
