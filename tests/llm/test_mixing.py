from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tablewatch.llm.mixing import mix_sources, plain_prose_quality, sample_mix
from tests.llm.support import bag, create_df, create_docs_df, make_edge_case_rows

COUNTS = {"B": 10, "a": 400, "b": 30, "z": 25, "é": 100, None: 60}
ROWS = [
    (n, "w " * (1 + n * 7 % 23), "en", source)
    for n, source in enumerate(
        source for source, count in COUNTS.items() for _ in range(count)
    )
]


def compute_reference_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.mark.parametrize("budget, max_epochs", [(1.5, 2), (0.3, 1), (5, 2.5)])
def test_targets_are_redistributed_and_met_within_half_a_document(
    spark, spread_out, budget, max_epochs
):
    rows_by_source = defaultdict(list)
    for row in mix_sources(
        create_df(spark, ROWS), (5, 2, 1), budget=budget, max_epochs=max_epochs
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(len(row.text.split()) for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, dict(zip(COUNTS, (5, 2, 1) * 2)), budget, max_epochs
    )
    for source, rows in rows_by_source.items():
        epochs = targets[source] // sizes[source]
        assert (len(rows), rows[0].source_size) == (COUNTS[source], sizes[source])
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 23 / 2
        )
        assert {row.copies for row in rows} <= {epochs, epochs + 1}


def test_sampling_is_weighted_by_quality(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'web' AS source"
    )
    sampled_df = sample_mix(
        docs_df,
        {"web": 1},
        budget=0.05,
        quality=when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0),
    )
    parity_counts = Counter(
        doc_id % 2 for (doc_id,) in bag(sampled_df, "doc_id").elements()
    )
    assert parity_counts.total() == 1000 and 700 < parity_counts[0] < 790


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_rows(rows, partitions, seed):
        return bag(
            sample_mix(
                create_df(spark, rows, partitions=partitions),
                {"a": 3, None: 1},
                budget=0.2,
                seed=seed,
            )
        )

    baseline = sample_rows(ROWS, 1, 0)
    assert baseline == sample_rows(ROWS[::-1], 5, 0) != sample_rows(ROWS, 1, 1)
    assert {row[3] for row in baseline} == {"a", None}


def test_symbol_runs_lower_default_quality_score(spark):
    docs_df = create_docs_df(
        spark, ["Plain words, calmly put.", "BUY!! NOW!! ###", None]
    ).orderBy("doc_id")
    prose_score, spam_score, null_score = (
        score for (score,) in docs_df.select(plain_prose_quality()).collect()
    )
    assert prose_score == null_score == 1 and spam_score < 0.01


def test_handles_edge_case_rows(odd_docs):
    options = {"budget": 1.5, "max_epochs": 2, "quality": when(col("doc_id") > 4, 0.0)}
    mixed_rows = (
        mix_sources(odd_docs, (5, 2, 1), **options)
        .select("doc_id", "size", "copies")
        .collect()
    )
    assert Counter(row[:2] for row in mixed_rows) == Counter(
        (r[0], len((r[1] or "").encode().split())) for r in make_edge_case_rows()
    )
    assert len({row.copies for row in mixed_rows if row.doc_id == 4}) == 1
    sampled_df = sample_mix(odd_docs, (5, 2, 1), **options)
    assert sampled_df.columns == odd_docs.columns and set(bag(sampled_df)) <= set(
        bag(odd_docs)
    )
    assert bag(sampled_df, "doc_id") == Counter(
        (row.doc_id,) for row in mixed_rows for _ in range(row.copies)
    )


def test_handles_empty_input_and_rejects_negative_weights(no_docs):
    assert mix_sources(no_docs, (5, 2, 1)).collect() == []
    with pytest.raises(ValueError, match="weight"):
        mix_sources(no_docs, (1, -1))
