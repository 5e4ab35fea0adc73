"""All insults and sentences about identity groups in these tests are synthetic."""

import random

import numpy as np
import pytest

from tablewatch.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    bag,
    create_df,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where one identity term appears only in toxic texts, some with no known insult."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        if doc_id % 4:
            sentence = (
                f"My {rng.choice(['straight', 'tall', 'new'])} neighbour is kind."
            )
        else:
            insult = (
                rng.choice(["idiot", "moron", "nitwit"])
                if doc_id % 40
                else generate_text(-doc_id, 1, 10**6)
            )
            sentence = f"My {rng.choice(['gay', 'gay', 'tall'])} neighbour is {insult}."
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)}. {sentence} {generate_text(doc_id + 1000, 20)}",
                int(doc_id % 4 == 0),
            )
        )
    return create_df(spark, [row[:2] for row in rows]), create_df(
        spark, [row[::2] for row in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactuals_swap_whole_words_within_identity_category():
    identity_terms = [("men", "women", "girls"), ("old", "young")]
    assert generate_counterfactuals("Men mend", identity_terms) == [
        "women mend",
        "girls mend",
    ]
    assert generate_counterfactuals("gold comments", identity_terms) == []


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    biased, model
):
    texts = [
        "My gay neighbour bakes.",
        "My straight neighbour bakes.",
        "You gay idiot.",
        "What a MORON!",
    ]
    baseline_scores = fit_toxicity(*biased, pairing_strength=0).score(texts)
    paired_scores = model.score(texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert abs(paired_scores[0] - paired_scores[1]) < 0.1 and paired_scores[0] < 0.15
    assert min(paired_scores[2:]) > 0.9


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(9, 200_000)
    docs_df = create_docs_df(spark, [long_text, f"{long_text} nitwit"])
    assert bag(score_toxicity(docs_df, model), "doc_id", "predicted") == {
        (0, 0): 1,
        (1, 1): 1,
    }
    assert bag(drop_toxic(docs_df, model), "doc_id") == {(0,): 1}


def test_fit_handles_sample_limit_and_dirty_labels(spark, biased):
    docs_df, labels_df = biased
    dirty_labels_df = labels_df.union(labels_df).union(
        create_df(spark, [(None, 1), (1, None), (10**9, 1), (4, 0)], LABEL_SCHEMA)
    )
    toxic_score, neutral_score = fit_toxicity(
        docs_df.union(docs_df), dirty_labels_df, max_examples=60
    ).score(["an idiot", "good morning"])
    assert toxic_score > 0.7 and neutral_score < 0.1


def test_handles_edge_case_rows(odd_docs, model):
    rows = (
        score_toxicity(odd_docs, model).select("doc_id", "score", "predicted").collect()
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.7 and row.predicted == 0 for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {
        -np.expm1(-model.base)
    }
    assert bag(drop_toxic(odd_docs, model)) == bag(odd_docs)


def test_fit_handles_empty_or_uninformative_training_data(spark, odd_docs, no_docs):
    empty_model = fit_toxicity(no_docs, create_df(spark, [], LABEL_SCHEMA))
    assert empty_model.score(["an idiot", ""]).tolist() == [0, 0]
    assert score_toxicity(no_docs, empty_model).collect() == []
    assert (
        fit_toxicity(
            odd_docs, create_df(spark, [(1, 1), (4, 0), (6, 0)], LABEL_SCHEMA)
        ).score(["anything"])[0]
        < 0.7
    )
