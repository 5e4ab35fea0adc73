import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewatch.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tablewatch.llm.merge_trees import GAP, MergeTable
from tests.llm.support import make_edge_case_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|END",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "ΟΔΟΣ",
]
TEXT_FRAGMENTS += ["İ", "e", "́", " ", "᠎", "​", "aaaa", "123", "!!", "😀", "the"]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name):
    return Vocabulary(get_tokenizer_path(name)), Tokenizer.from_file(
        str(get_tokenizer_path(name))
    )


def naive_bpe_merge(symbols, merges):
    while candidates := [
        (merges[pair][0], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols = [
            *symbols[:i],
            merges[symbols[i], symbols[i + 1]][1],
            *symbols[i + 2 :],
        ]
    return symbols


SYMBOL_STRATEGY = st.integers(0, 3)


@settings(max_examples=500)
@given(
    st.lists(SYMBOL_STRATEGY, max_size=40),
    st.dictionaries(
        st.tuples(SYMBOL_STRATEGY, SYMBOL_STRATEGY),
        st.tuples(st.integers(0, 5), SYMBOL_STRATEGY),
    ),
)
def test_merge_table_matches_naive_bpe(symbols, merges):
    words = [symbols, symbols[::-1], symbols[:3]]
    expected = [naive_bpe_merge(word, merges) for word in words]
    table = MergeTable(merges)
    assert [table.merge_word(word) for word in words] == expected
    rows = table.merge_rows(
        np.array([word + [GAP] * (64 - len(word)) for word in words])
    )
    assert [row[row != GAP].tolist() for row in rows] == expected


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=5)), max_size=15
    ).map("".join)
)
def test_encode_and_decode_match_reference_tokenizer(name, text):
    vocabulary, tokenizer = loaded(name)
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    encoded = vocabulary.encode([text])
    assert encoded.to_pylist() == [expected_ids]
    assert vocabulary.decode(encoded).to_pylist() == [
        tokenizer.decode(expected_ids, skip_special_tokens=False)
    ]


def test_handles_edge_case_rows(odd_docs):
    vocabulary, tokenizer = loaded(WORD_LEVEL)
    result = encode_and_decode(odd_docs, vocabulary)
    assert result.columns == [*odd_docs.columns, "token_ids", "decoded"]
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(odd_docs):
    vocabulary, _ = loaded(BYTE_LEVEL)
    rows = (
        decode_documents(encode_documents(odd_docs, vocabulary), vocabulary)
        .select("text", "decoded")
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        decoded == (text or "") for text, decoded in rows
    )


def test_handles_empty_input_and_null_token_ids(spark, no_docs):
    vocabulary, _ = loaded(WORD_LEVEL)
    assert encode_and_decode(no_docs, vocabulary).collect() == []
    assert (
        decode_documents(
            spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), vocabulary
        )
        .first()
        .decoded
        == ""
    )


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    config = json.loads(get_tokenizer_path(BYTE_LEVEL).read_text(encoding="utf-8"))
    config["model"]["dropout"], config["pre_tokenizer"]["add_prefix_space"] = 0.1, True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space, dropout"):
        Vocabulary(tmp_path / "changed.json")
