"""Byte-pair encoding and decoding with a pretrained vocabulary, in one pass and without a shuffle.

The ``tokenizers`` library handles normalisation and pre-tokenization, as configured in the vocabulary file.
BPE merges use the segment trees in ``merge_trees``, and common words are cached so they are merged once per task.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, filterfalse, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewatch.llm.batches import to_list_array, map_slices, map_texts
from tablewatch.llm.columns import ROW, pack_row, unpack_row
from tablewatch.llm.merge_trees import GAP, MergeTable

# Unicode whitespace characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token spans a word and its trailing whitespace, so these chunks can be encoded independently and cached.
_CHUNK = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
# Each task caches its first chunks, up to this total length. Common chunks appear early, so they get cached.
MAX_CACHE_CHARS = 2_000_000
# Longer words are too rare to benefit from vectorised merging, and are merged individually.
_SHORT_WORD_LENGTH = 64


class Vocabulary:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format, loaded once on the driver.

    Tokens must not span words, and unsupported tokenizer settings are rejected.
    ``memo_characters`` limits the per-task cache, trading memory for speed without affecting results.
    """

    def __init__(self, path: str | Path, memo_characters: int = MAX_CACHE_CHARS):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        tok = Tokenizer.from_str(config_json)
        self._normalizer = tok.normalizer
        self._splitter = tok.pre_tokenizer
        self._decoder = tok.decoder
        ids = model["vocab"]
        alphabet = ByteLevel.alphabet()
        self._inner_ids, self._final_ids = np.full((2, ord(max(alphabet)) + 1), GAP)
        for symbol in alphabet:
            self._inner_ids[ord(symbol)] = ids[symbol]
            self._final_ids[ord(symbol)] = ids[
                symbol + (model.get("end_of_word_suffix") or "")
            ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable(
            {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (ids | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._chunks = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in self._added.items()
        }
        self._words = {}
        self._remembered = 0
        self._memo_characters = memo_characters

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        chunked_texts = list(map(self._chunks_of, texts))
        with self._knowing(chain.from_iterable(chunked_texts)):
            encoded = [
                b"".join(map(self._chunks.__getitem__, chunks))
                for chunks in chunked_texts
            ]
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            [len(ids) // 4 for ids in encoded],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = to_list_array(
            self._tokens.take(ids.flatten()),
            pc.list_value_length(ids).fill_null(0).to_numpy(),
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _chunks_of(self, text: str) -> list[str]:
        first, *rest = self._added_pattern.split(text)
        chunks = _CHUNK.findall(first)
        for added_token, segment in zip(rest[::2], rest[1::2]):
            chunks += [added_token, *_CHUNK.findall(segment)]
        return chunks

    @contextmanager
    def _knowing(self, chunks: Iterable[str]) -> Iterator[None]:
        """Cache the packed token ids of ``chunks``. On exit, evict the new chunks and words if over the cache limit."""
        uncached = list(set(filterfalse(self._chunks.__contains__, chunks)))
        normalised = (
            uncached
            if self._normalizer is None
            else map(self._normalizer.normalize_str, uncached)
        )
        chunk_words = [
            tuple([word for word, _ in words])
            for words in map(self._splitter.pre_tokenize_str, normalised)
        ]
        new_words = set(
            filterfalse(self._words.__contains__, chain.from_iterable(chunk_words))
        )
        self._words.update(self._merged(new_words))
        self._chunks.update(
            zip(
                uncached,
                [
                    b"".join(map(self._words.__getitem__, words))
                    for words in chunk_words
                ],
            )
        )
        yield
        if (
            cached_chars := self._remembered + sum(map(len, uncached))
        ) <= self._memo_characters:
            self._remembered = cached_chars
            return
        for cache, new_keys in ((self._chunks, uncached), (self._words, new_words)):
            for _ in new_keys:
                cache.popitem()

    def _merged(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        for width, group in groupby(
            sorted(words, key=len), lambda word: 1 << len(word).bit_length()
        ):
            bucket = list(group)
            codes = np.array(bucket, f"U{width}").view(np.uint32).reshape(-1, width)
            symbols, last_idx = self._inner_ids[codes], (
                np.arange(len(bucket)),
                np.count_nonzero(codes, axis=1) - 1,
            )
            symbols[last_idx] = self._final_ids[codes[last_idx]]
            if width > _SHORT_WORD_LENGTH:
                merged = (
                    self._table.merge_word(row[row != GAP].tolist()) for row in symbols
                )
                yield from zip(bucket, (array("i", ids).tobytes() for ids in merged))
            else:
                merged = self._table.merge_rows(symbols).astype(np.int32)
                ids, ends = (
                    merged[merged != GAP].tobytes(),
                    (4 * (merged != GAP).sum(axis=1).cumsum()).tolist(),
                )
                yield from zip(
                    bucket, map(ids.__getitem__, map(slice, [0, *ends], ends))
                )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column to ``docs``. Null or empty text produces an empty array.

    No special tokens, truncation or padding are applied. An added token that appears in the text, such as an EOS
    token, maps to its own id. Rows are encoded independently, so document ids and duplicate rows have no effect.
    """
    return docs.withColumn(
        "token_ids", map_texts(vocabulary.encode, "text", "array<int>")
    )


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column. A null array produces an empty string.

    If the vocabulary has no decoder, tokens are joined by spaces. An out-of-vocabulary id is an error.
    """
    return df.withColumn(
        "decoded", map_slices(vocabulary.decode, "token_ids", "string")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the result of ``encode_documents`` followed by ``decode_documents``, using a single Python UDF."""

    def round_trip(texts: list[str]) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        round_trip, "text", "struct<token_ids: array<int>, decoded: string>"
    )
    return unpack_row(
        docs.select(pack_row(), result.alias("coded")).select(ROW, col("coded.*")),
        "token_ids",
        "decoded",
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    settings = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    pre_tokenizer = config["pre_tokenizer"] or {"type": "no pre-tokenizer"}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported = {
        *({model["type"]} - {"BPE"}),
        *(setting for setting in settings if model.get(setting)),
        *(
            flag
            for token in config["added_tokens"]
            for flag in flags
            if token.get(flag)
        ),
        *(
            {step["type"] for step in steps[:-1]}
            - {"Split", "Whitespace", "WhitespaceSplit"}
        ),
        *({steps[-1]["type"]} - {"ByteLevel"}),
        *(
            "a split that keeps white space"
            for step in steps
            if step.get("behavior", "Removed") != "Removed"
        ),
        *("add_prefix_space" for step in steps if step.get("add_prefix_space")),
    }
    if unsupported:
        raise ValueError(
            f"the vocabulary needs what this encoder does not do: {', '.join(sorted(unsupported))}"
        )
