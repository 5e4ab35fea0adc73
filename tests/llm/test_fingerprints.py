import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from tablewatch.llm.fingerprints import (
    SUBSETS,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    bag,
    create_df,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)

TEXTS = [f"the {generate_text(seed, 120)}" for seed in range(120)]


def compute_similarities(spark, pairs):
    return [
        value
        for (value,) in create_df(spark, pairs, "a string, b string", 1)
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]


def make_near_duplicate(text, seed, edits):
    """Return ``text`` with ``edits`` randomly chosen words replaced by synthetic ones."""
    words = text.split()
    for index, new_word in zip(
        random.Random(seed).sample(range(len(words)), edits),
        generate_text(5000 + seed, edits).split(),
    ):
        words[index] = new_word
    return " ".join(words)


def test_lexicon_contains_words_within_idf_range(spark):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    expected = [
        (word,)
        for word, count in doc_frequencies.items()
        if 2.5 <= math.log(len(TEXTS) / count) <= 4.0
    ]
    lexicon = build_lexicon(create_docs_df(spark, TEXTS), (2.5, 4.0))
    assert 0 < len(expected) < len(doc_frequencies)
    assert bag(lexicon) == bag(
        create_df(spark, expected, "word string").select(xxhash64("word"))
    )


def test_signatures_match_iff_term_subsets_match(spark):
    texts = [*TEXTS[:20], *(text[:-60] for text in TEXTS[:20])]
    lexicon = build_lexicon(create_docs_df(spark, TEXTS))
    words = create_df(
        spark, [(word,) for word in set(" ".join(texts).split())], "word string"
    )
    bucketed_words = words.join(lexicon, xxhash64("word") == col("term")).select(
        "word",
        array(
            *(
                pmod(xxhash64("term", lit(n_buckets)), lit(n_buckets))
                for n_buckets, _ in SUBSETS
            )
        ),
    )
    buckets_by_term = dict(bucketed_words.collect())
    seen = set()
    for doc_id, fingerprint in fingerprint_documents(
        create_docs_df(spark, texts), lexicon
    ).collect():
        terms = frozenset(texts[doc_id].split()) & frozenset(buckets_by_term)
        subsets = [
            frozenset(term for term in terms if buckets_by_term[term][level] == bucket)
            for level, (_, used_buckets) in enumerate(SUBSETS)
            for bucket in range(used_buckets)
        ]
        seen.update(zip([terms, *subsets], fingerprint.split("-"), strict=True))
    assert (
        len(seen)
        == len({terms for terms, _ in seen})
        == len({signature for _, signature in seen})
    )
    assert (frozenset(), "") in seen


def test_fingerprint_ignores_noise_and_partially_matches_after_edits(spark):
    noisy = ", ".join(reversed(TEXTS[0].upper().split())) + " the qqzzq!"
    edited = [text[: len(text) * 4 // 5] + generate_text(-1, 20) for text in TEXTS]
    lexicon = build_lexicon(create_docs_df(spark, TEXTS))
    fingerprints = dict(
        fingerprint_documents(
            create_docs_df(spark, [*TEXTS, *edited, noisy]), lexicon
        ).collect()
    )
    count = len(TEXTS)
    assert fingerprints[2 * count] == fingerprints[0]
    assert (
        mean(
            compute_similarities(
                spark,
                [(fingerprints[i], fingerprints[i + count]) for i in range(count)],
            )
        )
        > 0.35
    )
    assert (
        mean(
            compute_similarities(
                spark,
                [(fingerprints[i], fingerprints[i + 1]) for i in range(count - 1)],
            )
        )
        < 0.03
    )


def test_exact_duplicates_do_not_affect_lexicon(spark):
    lexicon_with_duplicates = build_lexicon(
        create_docs_df(spark, TEXTS + TEXTS[:1] * 60)
    )
    assert bag(lexicon_with_duplicates) == bag(
        build_lexicon(create_docs_df(spark, TEXTS))
    )


@pytest.mark.parametrize("edits", [0, 3, 15])
def test_duplicates_remain_similar_when_cluster_is_one_third_of_corpus(spark, edits):
    cluster = [
        make_near_duplicate(generate_text(1000, 300), seed, edits) for seed in range(60)
    ]
    rewritten = [
        f"{text[: len(text) * 2 // 3]} {generate_text(2000 + i, 100)}"
        for i, text in enumerate(cluster)
    ]
    lexicon = build_lexicon(create_docs_df(spark, [*cluster, *TEXTS]))
    fingerprints = dict(
        fingerprint_documents(
            create_docs_df(spark, [*cluster, *rewritten, *TEXTS]), lexicon
        ).collect()
    )
    duplicate_scores, rewritten_scores, unrelated_scores = (
        compute_similarities(
            spark, [(fingerprints[i], fingerprints[i + offset]) for i in range(59)]
        )
        for offset in (1, 60, 120)
    )
    assert min(duplicate_scores) > 0.3
    assert min(rewritten_scores) > 0.05
    assert mean(unrelated_scores) < 0.03


def test_falls_back_to_all_words_with_too_few_lexicon_terms(spark):
    lexicon = create_df(spark, [("listed",)], "word string").select(
        xxhash64("word").alias("term")
    )
    texts = [
        TEXTS[0],
        make_near_duplicate(TEXTS[0], 0, 2),
        f"{TEXTS[0]} listed",
        f"{TEXTS[1]} listed",
    ]
    fingerprints = dict(
        fingerprint_documents(create_docs_df(spark, texts), lexicon).collect()
    )
    no_term, one_term, unrelated = compute_similarities(
        spark, [(fingerprints[a], fingerprints[b]) for a, b in [(0, 1), (0, 2), (2, 3)]]
    )
    assert no_term > 0.7 and one_term > 0.7 and unrelated < 0.1


def test_handles_edge_case_rows(spark, odd_docs):
    rows = fingerprint_documents(
        odd_docs, build_lexicon(odd_docs), carry=["doc_id", "key", "head"]
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert {(row.key, row.head) for row in rows} == {("own key", "own head")}
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert compute_similarities(
        spark,
        [
            (fingerprints[1], fingerprints[2]),
            (fingerprints[2], fingerprints[3]),
            (fingerprints[6], fingerprints[6]),
        ],
    ) == [1, 0, 1]


def test_handles_empty_input(no_docs):
    assert fingerprint_documents(no_docs, build_lexicon(no_docs)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(odd_docs, capsys):
    fingerprint_documents(odd_docs, build_lexicon(odd_docs)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
