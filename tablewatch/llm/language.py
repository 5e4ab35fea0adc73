"""Word-level language identification that supports any number of language switches within a text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and lexicon
membership, and each pair of adjacent words by a learned transition score. Only document-level labels are available,
so the CRF is trained on synthetic sequences spliced together from documents in different languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from tablewatch.llm.batches import map_texts, splitmix64_mix
from tablewatch.llm.columns import ROW, pack_row, text_hash, unpack_row
from tablewatch.llm.crf import forward_backward, potentials
from tablewatch.llm.spans import SPANS_TYPE
from tablewatch.llm.stages import materialize_lookup
from tablewatch.llm.words import Words, iter_word_blocks

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
# Texts are split into chains of at most this many words, so a long text can be labelled in parallel.
_MAX_CHAIN_WORDS = 128
_PASSAGE = r"(?s)\S.{0,399}(?!\S)|\S{400}"
# Number of chains per training batch, and the mean length of the word runs they are spliced from.
_BATCH_CHAINS, _MEAN_RUN_WORDS = 32, 12
_LEAST_BATCHES, _LEARNING_RATE = 60, 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A linear-chain CRF for language identification.

    ``weights`` has a row per language and a column per hashed feature. ``transitions`` has a score per language pair.
    ``lexicon`` holds the hashes of frequent words, and ``lexicon_features`` a hash of each word's language set.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_features: np.ndarray

    def features(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features as sparse coordinates: positions in ``indices`` and feature columns."""
        starts = words.starts[indices]
        ends = words.ends[indices]
        positions = np.arange(len(indices))
        entries = (
            pc.index_in(words.hashes[indices], pa.array(self.lexicon))
            .fill_null(-1)
            .to_numpy()
        )
        parts = [
            (positions, words.hashes[indices]),
            (positions[entries >= 0], self.lexicon_features[entries[entries >= 0]]),
        ]
        for length in _AFFIX_LENGTHS:
            eligible = positions[ends - starts > length]
            parts.append(
                (
                    eligible,
                    words.hash(starts[eligible], starts[eligible] + length, seed=1),
                )
            )
            parts.append(
                (eligible, words.hash(ends[eligible] - length, ends[eligible], seed=2))
            )
        rows = np.repeat(positions, ends - starts)
        offsets = _concat_ranges(starts, ends - starts)
        for length in _GRAM_LENGTHS:
            in_bounds = offsets + length <= ends[rows]
            parts.append(
                (
                    rows[in_bounds],
                    words.hash(offsets[in_bounds], offsets[in_bounds] + length, seed=3),
                )
            )
        rows, hashes = map(np.concatenate, zip(*parts))
        return rows, (hashes >> 64 - _FEATURE_BITS).view(np.int64)

    def emissions(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return potentials(
            np.column_stack(
                [np.bincount(rows, weights[columns]) for weights in self.weights]
            )
        )

    def label(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability per language. Features are computed once per distinct word."""
        word_ids = pc.dictionary_encode(words.hashes).indices.to_numpy()
        unique_indices = np.empty(word_ids.max() + 1, np.int64)
        unique_indices[word_ids] = np.arange(len(words))
        emissions = self.emissions(*self.features(words, unique_indices)).take(
            word_ids, axis=0
        )
        return forward_backward(
            emissions, self.transitions, _chain_lengths(words.counts)
        )[0]

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float, list]]:
        expected_counts, spans = np.zeros((len(texts), len(self.languages))), [
            [] for _ in texts
        ]
        for words in filter(len, iter_word_blocks(texts) if self.languages else ()):
            marginals = self.label(words)
            expected_counts += np.column_stack(
                [np.bincount(words.rows, column, len(texts)) for column in marginals.T]
            )
            labels = marginals.argmax(axis=1)
            first_idx = np.flatnonzero(
                np.diff(words.rows * len(self.languages) + labels, prepend=-1)
            )
            last_idx = np.append(first_idx[1:], len(words)) - 1
            shifts = words.shifts[first_idx]
            runs = (
                words.rows[first_idx],
                labels[first_idx],
                words.starts[first_idx] + shifts,
                words.ends[last_idx] + shifts,
            )
            for row, label, start, end in zip(*(values.tolist() for values in runs)):
                if spans[row] and spans[row][-1][0] == self.languages[label]:
                    start = spans[row].pop()[1]
                spans[row].append((self.languages[label], start, end))
        return [
            (
                (
                    self.languages[counts.argmax()],
                    round(counts.max() / counts.sum(), 9),
                    row_spans,
                )
                if row_spans
                else (UNDETERMINED, 0, [])
            )
            for counts, row_spans in zip(expected_counts, spans)
        ]


def fit_languages(
    docs: DataFrame,
    *,
    max_passages: int = 1000,
    lexicon_size: int = 2000,
    epochs: int = 2,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Spark samples the whole table by hash. For each language it selects up to ``max_passages`` distinct texts, then
    up to ``max_passages`` passages of at most 400 characters from anywhere in them. Only this sample is collected to
    the driver. Each language's lexicon consists of its ``lexicon_size`` most frequent words in the sample.
    """
    sample = _sample_passages(docs, max_passages).orderBy("lang", "passage").toArrow()
    languages, passage_labels = np.unique(
        sample["lang"].to_numpy(), return_inverse=True
    )
    words = Words(sample["passage"].to_pylist())
    labels = passage_labels[words.rows]
    model = LanguageModel(
        tuple(languages),
        np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32),
        np.zeros((len(languages), len(languages))),
        *_build_lexicon(words.hashes, labels, lexicon_size),
    )
    if len(words):
        _train(
            model,
            words,
            labels,
            max(
                _LEAST_BATCHES,
                epochs * len(words) // (_BATCH_CHAINS * _MAX_CHAIN_WORDS),
            ),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the expected fraction of words in that language) and ``lang_spans`` to ``docs``.

    Each span covers consecutive words in one language. Null texts and texts without letters get ``und`` and a score
    of 0, as do all texts if the model has no languages. Ties are broken alphabetically by language. The result
    depends only on the text.
    """
    prediction = map_texts(
        model.identify,
        "text",
        f"struct<lang_pred: string, score: double, lang_spans: {SPANS_TYPE}>",
    )
    predictions_df = docs.select(pack_row(), prediction.alias("found")).select(
        ROW, "found.*"
    )
    return unpack_row(predictions_df, "lang_pred", "score", "lang_spans")


def _sample_passages(docs: DataFrame, limit: int) -> DataFrame:
    def limit_per_language(df: DataFrame, sort_key: Column) -> DataFrame:
        # Rank within salted partitions first, so no single task receives every row of the dominant language.
        for partition_keys in (["lang", pmod(sort_key, lit(256))], ["lang"]):
            rank = row_number().over(
                Window.partitionBy(*partition_keys).orderBy(sort_key)
            )
            df = (
                df.withColumn("place", rank).filter(col("place") <= limit).drop("place")
            )
        return df

    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = valid_docs.select(
        col("lang").cast("string"), "text", text_hash().alias("text_hash")
    )
    sampled_keys = limit_per_language(
        texts.select("lang", "text_hash").distinct(), col("text_hash")
    )
    passages = texts.join(
        materialize_lookup(sampled_keys, "sample"), ["lang", "text_hash"]
    ).select(
        "lang", explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("passage")
    )
    return limit_per_language(passages.distinct(), xxhash64("passage"))


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of frequent words and, for each, a hash of the set of languages it is frequent in."""
    unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
    language_sets = np.zeros(len(unique_hashes), np.uint64)
    for label in np.unique(labels).tolist():
        counts = np.bincount(word_ids[labels == label], minlength=len(unique_hashes))
        frequent_ids = np.argsort(-counts, kind="stable")[:size]
        frequent_ids = frequent_ids[counts[frequent_ids] > 2]
        language_sets[frequent_ids] = splitmix64_mix(
            language_sets[frequent_ids] + label + 1
        )
    return unique_hashes[language_sets > 0], language_sets[language_sets > 0]


def _train(
    model: LanguageModel, words: Words, labels: np.ndarray, n_batches: int
) -> None:
    """Train ``model`` in place with AdaGrad to maximize the conditional likelihood of spliced chains.

    The gradient is the observed feature counts minus the expected counts.
    """
    rng = np.random.default_rng(0)
    n_langs = len(model.languages)
    batch_size = _BATCH_CHAINS * _MAX_CHAIN_WORDS
    lengths = np.full(_BATCH_CHAINS, _MAX_CHAIN_WORDS)
    parameters = [*model.weights, model.transitions]
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(n_batches):
        run_lengths = rng.geometric(1 / _MEAN_RUN_WORDS, batch_size)
        indices = _concat_ranges(
            rng.integers(len(words), size=batch_size), run_lengths
        )[:batch_size] % len(words)
        rows, columns = model.features(words, indices)
        marginals, expected = forward_backward(
            model.emissions(rows, columns), model.transitions, lengths
        )
        errors = np.eye(n_langs)[labels[indices]] - marginals
        chains = labels[indices].reshape(_BATCH_CHAINS, _MAX_CHAIN_WORDS)
        observed = np.bincount(
            (chains[:, :-1] * n_langs + chains[:, 1:]).ravel(), minlength=n_langs**2
        ).reshape(n_langs, n_langs)
        gradients = [
            *(
                np.bincount(columns, error[rows], 1 << _FEATURE_BITS)
                for error in errors.T
            ),
            observed - expected,
        ]
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    """Return the lengths that split each text into the fewest chains, differing by at most one within a text."""
    n_chains = -(-word_counts // _MAX_CHAIN_WORDS)
    return (
        np.repeat(word_counts, n_chains)
        + _concat_ranges(np.zeros_like(n_chains), n_chains)
    ) // np.repeat(n_chains, n_chains)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
