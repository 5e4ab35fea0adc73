from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tablewatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.support import bag, create_docs_df


@given(
    st.lists(st.lists(st.sampled_from("aaaabbcdefgh"), max_size=30), max_size=8),
    st.integers(1, 6),
)
def test_misra_gries_respects_size_and_error_bounds(batches, num_counters):
    summary = misra_gries(batches, num_counters)
    exact = Counter(item for batch in batches for item in batch)
    assert len(summary) <= num_counters
    assert all(
        0 <= count - summary[item] <= exact.total() / (num_counters + 1)
        for item, count in exact.items()
    )


def test_dedup_ignores_only_ascii_case_and_keeps_highest_id(spark):
    marked = mark_exact_duplicates(
        create_docs_df(spark, ["Été", "ÉTé", "été", "Été ", None, ""])
    )
    assert sorted(bag(marked, "doc_id", "keep_id", "group_size", "kept")) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_heavy_hitter_split_does_not_affect_results(spark):
    texts = ["hot" if n % 3 == 0 else f"text {n % 200}" for n in range(900)]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    docs = create_docs_df(spark, texts)
    for num_counters in (1, 5, 1000):
        assert bag(
            mark_exact_duplicates(docs, num_counters), "doc_id", "keep_id", "group_size"
        ) == Counter(
            (doc_id, max_id_by_text[text], group_sizes[text])
            for doc_id, text in enumerate(texts)
        )
    assert bag(drop_exact_duplicates(docs, 5), "text", "doc_id") == Counter(
        max_id_by_text.items()
    )


def test_heavy_hitters_are_verified_by_exact_count(spark):
    digest = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    digests = spark.range(0, 9000, 1, 7).select(
        digest.alias("text_sha256"), col("id").alias("claim")
    )
    assert bag(find_heavy_hitters(digests, 10)) == {("hot", 8997, 3000): 1}


def test_handles_edge_case_rows(odd_docs):
    expected_ids = Counter(
        [(2,), (3,), (4,), (5,), (5,), (6,), (7,), (-8,), (2**63 - 1,)]
    )
    marked = mark_exact_duplicates(odd_docs)
    deduplicated = drop_exact_duplicates(odd_docs)
    assert bag(marked, "doc_id") == bag(odd_docs, "doc_id")
    assert (
        bag(marked.filter("kept"), "doc_id")
        == bag(deduplicated, "doc_id")
        == expected_ids
    )
    assert deduplicated.columns == odd_docs.columns and bag(deduplicated) <= bag(
        odd_docs
    )


def test_handles_empty_input(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
