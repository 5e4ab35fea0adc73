import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewatch.llm.components import connected_components
from tablewatch.llm.minhash import band_keys, shingle_hashes, shingle_set, super_minhash
from tablewatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.support import bag, create_df, create_docs_df, generate_text


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_brute_force(spark, texts):
    shingles = []
    for text in texts:
        words = text.encode().lower().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if words
            else set()
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    expected = naive_connected_components(range(len(texts)), edges)
    assert bag(mark_near_duplicates(create_docs_df(spark, texts))) == Counter(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    )
    return expected


def mutate_text(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def random_pairs(num_pairs, num_shared, num_unique):
    values = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    return list(values[:, : num_shared + num_unique]), list(values[:, num_unique:])


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "a b c d", "a b c d e", "A a a a a a a", "É é x \x0b1 2 3 4 5"],
)
def test_hash_count_matches_shingle_count(text):
    assert len(shingle_hashes(text, 5)) == len(shingle_set(text, 5))


def test_early_termination_preserves_signatures():
    (elements,), _ = random_pairs(1, 500, 0)
    singleton_signatures = super_minhash(list(elements.reshape(-1, 1)), 32)
    assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(32)).all()
    signatures = super_minhash([elements, elements[:7], elements[:0]], 32)
    assert (signatures[0] == singleton_signatures.min(axis=0)).all() and (
        signatures[1] == singleton_signatures[:7].min(axis=0)
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    left_sets, right_sets = random_pairs(3000, 30, 5)
    estimates = (super_minhash(left_sets, 144) == super_minhash(right_sets, 144)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 144


def test_pairs_at_threshold_share_an_lsh_band():
    num_bands = SimilarityConfig.bands
    num_hashes = SimilarityConfig.bands * SimilarityConfig.band_size
    left_keys, right_keys = (
        band_keys(super_minhash(sets, num_hashes), num_bands)
        for sets in random_pairs(3000, 300, 50)
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert (left_keys == right_keys).mean() == pytest.approx(0.75**4, abs=0.01)


def test_connected_components_on_chain_star_and_random_graphs(spark, spread_out):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    expected = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, rng.sample(edges, len(edges)), "a long, b long")
    )
    assert bag(components_df) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = generate_text(0, 400, 10**6).split()
    texts = [
        " ".join(words[:44]),
        " ".join(words[:34]),
        " ".join(words[100:144]),
        " ".join(words[100:133]),
    ]
    texts += [
        " ".join(words[200 + offset : 280 + offset]) for offset in range(0, 100, 10)
    ]
    texts += [
        "a b",
        "A\tB ",
        "b a",
        "a b c",
        "É",
        "é",
        "",
        " ",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    components = assert_matches_brute_force(spark, texts)
    assert [components[n] for n in (1, 3, 13, 15, 21, 23)] == [0, 3, 4, 14, 21, 22]


def test_large_clusters_near_threshold_match_brute_force(spark, spread_out):
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    shared_prefix = generate_text(2, 60)
    texts = [mutate_text(base_text, rng, rng.randint(2, 4)) for _ in range(250)]
    texts += [
        f"{shared_prefix} {generate_text(n + 10, rng.randint(6, 30))}"
        for n in range(150)
    ]
    texts += [mutate_text(text, rng, 1) for text in rng.sample(texts, 60)]
    component_sizes = Counter(assert_matches_brute_force(spark, texts).values())
    assert max(component_sizes.values()) > 30 and len(component_sizes) > 100


def test_handles_edge_case_rows(odd_docs):
    marked_df = mark_near_duplicates(odd_docs)
    assert bag(marked_df, "doc_id") == bag(odd_docs, "doc_id")
    assert bag(marked_df.filter("NOT kept"), "doc_id", "component_id") == {
        (None, 2**63 - 1): 1
    }
    assert bag(marked_df.filter("n_shingles = 0"), "component_id") == Counter(
        [(1,), (2,), (3,), (None,)]
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and bag(deduplicated_df) <= bag(
        odd_docs
    )
    assert bag(odd_docs, "doc_id") - bag(deduplicated_df, "doc_id") == Counter(
        [(None,), (4,)]
    )


def test_handles_empty_input(no_docs):
    assert (
        mark_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
