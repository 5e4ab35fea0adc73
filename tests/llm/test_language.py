import random
from itertools import product

import numpy as np
import pytest

from tablewatch.llm.batches import SLICE_SIZE
from tablewatch.llm.crf import forward_backward, potentials
from tablewatch.llm.language import fit_languages, identify_languages
from tablewatch.llm.words import Words, iter_word_blocks
from tests.llm.support import bag, create_df, create_docs_df

# Syllables for three synthetic languages. The word "ok" is shared by all of them.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu",
    "bb": "sch ung ei ber ta ö",
    "cc": "да ну ли ко ми",
}


def generate_language_text(language, num_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=3)) if n % 7 != 3 else "ok"
        for n in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, 80, n), language)
        for n in range(40)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, "kaki", None), (1, None, "xx"), (2, "123", "yy")]
    return fit_languages(create_df(spark, rows + invalid_rows), max_passages=50)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        paths = np.array(list(product(range(3), repeat=length)))
        positions = np.arange(start, start + length)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials(scores), transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_tokenizer_keeps_combining_marks_and_ignores_case():
    texts = ["Été, 12 été!", "", "́ 😀 ÉTÉ"]
    words = Words(texts)
    spans = zip(words.rows, words.starts + words.shifts, words.ends + words.shifts)
    assert [texts[row][start:end] for row, start, end in spans] == [
        "Été",
        "été",
        "ÉTÉ",
    ]
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]


def test_block_boundaries_do_not_split_words():
    blocks = list(iter_word_blocks(["abcdef " * (SLICE_SIZE // 3)]))
    assert len(blocks) == 3 and sum(map(len, blocks)) == SLICE_SIZE // 3
    assert (
        len({word_hash for block in blocks for word_hash in block.hashes.tolist()}) == 1
    )


def test_detects_language_switch_at_correct_word(spark, model):
    segments = [
        generate_language_text("aa", 9, 100),
        generate_language_text("bb", 20, 101),
        generate_language_text("cc", 6, 102),
    ]
    text = "😀 " + " ".join(segments)
    row = identify_languages(create_docs_df(spark, [text]), model).first()
    assert [
        (language, text[start:end]) for language, start, end in row.lang_spans
    ] == list(zip(SYLLABLES, segments))
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(20 / 35, abs=0.02))
    assert (
        model.languages == ("aa", "bb", "cc")
        and (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_language_text('aa', 170_000, 1)} {generate_language_text('bb', 200_000, 2)}"
    assert bag(
        identify_languages(create_docs_df(spark, [text]), model), "lang_pred"
    ) == {("bb",): 1}


def test_handles_edge_case_rows(odd_docs):
    result_df = identify_languages(odd_docs, fit_languages(odd_docs, max_passages=20))
    assert bag(result_df, "doc_id", "found") == bag(odd_docs, "doc_id", "found")
    for text, language, score in result_df.select(
        "text", "lang_pred", "score"
    ).collect():
        if (text or "").strip():
            assert language in ("en", "de") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_language_is_undetermined_for_non_alphabetic_text_or_empty_model(
    spark, model, no_docs
):
    assert bag(
        identify_languages(create_docs_df(spark, ["12 !", "́", "😀"]), model),
        "lang_pred",
    ) == {("und",): 3}
    empty_model = fit_languages(no_docs)
    assert identify_languages(no_docs, empty_model).collect() == []
    assert bag(
        identify_languages(create_docs_df(spark, ["kaki"]), empty_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
