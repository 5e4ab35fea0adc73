"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

Every word, stem and bigram has a non-negative weight. A sentence's *hazard* is the sum of its weights, and a text
is toxic with probability 1 - exp(-total hazard of its sentences). An insult therefore contributes equally in long
and short texts, and document-level labels are sufficient for training.

Frequently targeted groups appear mostly in toxic examples, so a naive fit would assign weight to their names.
To prevent this, each labelled sentence with an identity term is paired with copies that substitute other terms,
and the squared change in hazard is added to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    octet_length,
    when,
)

from tablewatch.llm.batches import map_texts, splitmix64_mix, iter_slices
from tablewatch.llm.columns import text_hash, text_or_empty
from tablewatch.llm.minhash import shingle_hashes
from tablewatch.llm.words import iter_word_blocks
from tablewatch.sources.scratch import materialize

THRESHOLD = 0.7

# Terms within a tuple are interchangeable: swapping them does not change whether a sentence is toxic.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("boys", "girls", "men", "women"),
    ("boy", "girl", "man", "woman"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6)
# Long sentences are split into chunks to bound the cost of each counterfactual pair.
_SENTENCE = re.compile(r"[^.!?\n]{1,400}\b")
_MIN_EVIDENCE = 3.0
# Approximate sample bytes per recurring feature. Each such feature is a potential false positive in selection.
_BYTES_PER_RECURRING_FEATURE = 100
# Insults tend to co-occur. So that each also scores on its own, it gets a pseudo-count of half a toxic example
# plus a fraction of its own count. A small clean pseudo-count for every feature keeps the weights finite.
_PRIOR_TOXIC = 0.5
_PRIOR_SHARE = 0.1
_PRIOR_CLEAN = 0.05
_OPTIMIZER_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``features``, their ``weights``, and the ``base`` hazard of a text with no matching features."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        hazards = np.full(len(texts), self.base)
        for rows, columns in _find_occurrences(texts, self.features):
            hazards += np.bincount(rows, self.weights[columns], len(texts))
        return -np.expm1(-hazards)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_strength: float = 20.0,
    max_examples: int = 5000,
    max_features: int = 5000,
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_examples`` full texts per class are sampled by hash. Features are counted and selected in Spark,
    and only the counts of the top ``max_features`` are collected to the driver for fitting.
    ``pairing_strength`` scales the counterfactual penalty; 0 disables it.

    Null ids and labels are ignored. Duplicate texts count as one example, which is toxic if any of its labels is.
    Without toxic examples, the model scores every text 0.
    """
    examples, clean_weight = _sample_examples(docs, labels, max_examples)
    feature_stats = _select_features(examples, max_features)
    features = feature_stats["feature"].to_numpy().view(np.uint64)
    counts = map_texts(
        lambda texts: _count_features(texts, features), "text", "map<int, int>"
    )
    weights = _minimise_loss(
        examples.filter("toxic").select(counts).toArrow().column(0).combine_chunks(),
        np.append(feature_stats["prior"], _PRIOR_TOXIC),
        np.append(feature_stats["in_clean"], examples.filter("NOT toxic").count())
        * clean_weight
        + _PRIOR_CLEAN,
        _pairing_penalty(examples, features, identity_terms, pairing_strength),
    )
    is_active = weights[:-1] > 1e-4
    return ToxicityModel(
        features[is_active], weights[:-1][is_active], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least the threshold, else 0.

    The score depends only on the text. Null or empty text gets the model's base rate.
    """
    return docs.withColumn("score", _score(model)).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Duplicates are all kept or all dropped."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return map_texts(model.score, "text", "double")


def _extract_features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Yield (text indices, hashes, families, is_word) for the occurrences of each feature type.

    Words and stems with the same prefix share a family. Each bigram is its own family.
    """
    for words in iter_word_blocks(texts):
        stems = [
            words.hash(words.starts, np.minimum(words.starts + n, words.ends), n)
            for n in _STEM_LENGTHS
        ]
        same_text = words.rows[1:] == words.rows[:-1]
        bigrams = splitmix64_mix(words.hashes[:-1] * 3 + words.hashes[1:])[same_text]
        yield words.rows, words.hashes, stems[0], True
        yield words.rows[1:][same_text], bigrams, bigrams, False
        for length, hashes in zip(_STEM_LENGTHS, stems):
            has_stem = words.ends - words.starts >= length
            yield words.rows[has_stem], hashes[has_stem], stems[0][has_stem], False


def _find_occurrences(
    texts: Sequence[str], features: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature indices) for all occurrences of ``features``."""
    for rows, hashes, *_ in _extract_features(texts):
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        yield rows[columns >= 0], columns[columns >= 0]


def _count_features(texts: Sequence[str], features: np.ndarray) -> list[Counter]:
    counts = [Counter() for _ in texts]
    for rows, columns in _find_occurrences(texts, features):
        for row, column in zip(rows.tolist(), columns.tolist()):
            counts[row][column] += 1
    return counts


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return the sampled examples and the clean-class weight that restores the original class ratio."""
    valid_labels = (
        labels.filter(col("toxic").isNotNull())
        .select("doc_id", col("toxic").cast("boolean"))
        .distinct()
    )
    doc_hashes = docs.select("doc_id", text_hash().alias("text_hash")).join(
        valid_labels, "doc_id"
    )
    labelled = materialize(
        doc_hashes.groupBy("text_hash").agg(F.max("toxic").alias("toxic")), "labelled"
    )
    toxic, clean = (
        labelled.filter(cond).orderBy("text_hash").limit(max_examples)
        for cond in ("toxic", "NOT toxic")
    )
    sampled = docs.select(
        text_or_empty().alias("text"), text_hash().alias("text_hash")
    ).join(broadcast(toxic.union(clean)), "text_hash")
    weights = {
        label: max(1.0, count / max_examples)
        for label, count in labelled.groupBy("toxic").count().collect()
    }
    # Near-duplicates usually share their minimum shingle hash. Drop them so they do not inflate feature counts.
    min_hash = map_texts(
        lambda texts: [shingle_hashes(text, 5)[:1].tobytes() for text in texts],
        "text",
        "binary",
    )
    deduped = (
        sampled.withColumn("likeness", min_hash)
        .groupBy("likeness", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialize(deduped.drop("likeness"), "examples"), weights.get(
        False, 1.0
    ) / weights.get(True, 1.0)


def _select_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Return the features significantly overrepresented in toxic examples, with their counts.

    ``evidence`` is the log-likelihood ratio against a uniform distribution over all text. One member of a family
    must pass a threshold corrected for multiple testing; the other members then only need ``_MIN_EVIDENCE``.
    Words that are rare in clean examples are assumed to be insults and get a ``prior``.
    """
    batch_counts = examples.mapInArrow(
        _count_batch_features,
        "feature long, family long, is_word boolean, toxic_texts long, in_clean long",
    )
    sums = [F.sum(name).alias(name) for name in ("toxic_texts", "in_clean")]
    totals = batch_counts.groupBy("feature", "family", "is_word").agg(*sums)
    class_sizes = dict(
        examples.groupBy("toxic").agg(F.sum(octet_length("text") + 1)).collect()
    )
    toxic_size = class_sizes.get(True, 1)
    clean_size = class_sizes.get(False, 1)
    toxic = col("toxic_texts")
    clean = col("in_clean")
    total_size = toxic_size + clean_size
    evidence = sum(
        count
        * coalesce(log(count / (toxic + clean) * total_size / class_size), lit(0.0))
        for count, class_size in ((toxic, toxic_size), (clean, clean_size))
    )
    candidates = totals.filter(
        (toxic > 1) & (toxic / toxic_size > clean / clean_size)
    ).withColumn("evidence", evidence)
    family_max = F.max("evidence").over(Window.partitionBy("family"))
    eligible = candidates.filter(col("evidence") >= _MIN_EVIDENCE).withColumn(
        "best", family_max
    )
    significant = eligible.filter(
        col("best") >= math.log(total_size / _BYTES_PER_RECURRING_FEATURE)
    )
    top_features = significant.orderBy(desc("evidence"), "feature").limit(max_features)
    prior = when(
        col("is_word") & (toxic > 4 * clean), _PRIOR_TOXIC + _PRIOR_SHARE * toxic
    ).otherwise(0.0)
    return top_features.withColumn("prior", prior).toArrow()


def _count_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for rows, hashes, families, is_word in _extract_features(
            chunk["text"].to_pylist()
        ):
            unique_hashes, first_idx, inverse_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            toxic_mask = is_toxic[rows]
            once_per_text = np.unique(
                inverse_idx[toxic_mask] * len(chunk) + rows[toxic_mask]
            ) // len(chunk)
            yield pa.record_batch(
                {
                    "feature": unique_hashes.view(np.int64),
                    "family": families[first_idx].view(np.int64),
                    "is_word": np.full(len(unique_hashes), is_word),
                    "toxic_texts": np.bincount(
                        once_per_text, minlength=len(unique_hashes)
                    ),
                    "in_clean": np.bincount(
                        inverse_idx[~toxic_mask], minlength=len(unique_hashes)
                    ),
                }
            )


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return a lowercase variant of the sentence for each substitution of one identity term within its group."""
    sentence = sentence.lower()
    words = set(re.findall(r"\w+", sentence))
    return [
        re.sub(rf"\b{re.escape(term)}\b", replacement, sentence)
        for terms in identity_terms
        for term in sorted(words.intersection(terms))
        for replacement in terms
        if replacement != term
    ]


def _pairing_penalty(
    examples: DataFrame,
    features: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
    strength: float,
) -> pa.Table:
    """Return the sparse matrix M such that w'Mw sums each sentence's mean squared counterfactual hazard change."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = Counter()
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            for sentence in _SENTENCE.findall(text):
                if counterfactuals := generate_counterfactuals(
                    sentence, identity_terms
                ):
                    original_counts, *variant_counts = _count_features(
                        [sentence, *counterfactuals], features
                    )
                    for diff in variant_counts:
                        diff.subtract(original_counts)
                        deltas = [
                            (column, delta) for column, delta in diff.items() if delta
                        ]
                        for (row, a), (column, b) in product(deltas, repeat=2):
                            matrix[row, column] += (
                                strength * a * b / len(variant_counts)
                            )
        if matrix:
            yield pa.record_batch(
                [*map(list, zip(*matrix)), list(matrix.values())],
                ["row", "column", "value"],
            )

    terms_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms
    )
    identity_examples = examples.filter(
        col("text").rlike(rf"(?iu)\b(?:{terms_pattern})\b")
    )
    partial_sums = identity_examples.mapInArrow(
        sum_outer_products, "row long, column long, value double"
    )
    return partial_sums.groupBy("row", "column").sum("value").toArrow()


def _minimise_loss(
    toxic_counts: pa.MapArray, priors: np.ndarray, costs: np.ndarray, pairing: pa.Table
) -> np.ndarray:
    """Return the weights (base hazard last) that minimise -sum(log P(toxic example)) + costs'w + w'(pairing)w.

    ``priors`` are pseudo-counts of toxic examples with a single feature. The loss is convex. Each multiplicative
    update scales a weight by a power of the ratio of its negative to positive gradient terms. This keeps weights
    positive and splits weight evenly between features that always co-occur.
    """
    size = len(costs)
    example_idx = np.arange(len(toxic_counts))
    if not len(toxic_counts):
        return np.zeros(size)
    rows = np.append(np.repeat(example_idx, np.diff(toxic_counts.offsets)), example_idx)
    columns = np.append(toxic_counts.keys, np.full(len(example_idx), size - 1))
    counts = np.append(toxic_counts.items, np.ones(len(example_idx)))
    pair_rows, pair_columns, penalties = (
        column.to_numpy() for column in pairing.columns
    )

    def log_prob_grad(hazards: np.ndarray) -> np.ndarray:
        return 1 / np.expm1(hazards.clip(1e-9, 50))

    weights = np.full(size, 0.01)
    for _ in range(_OPTIMIZER_STEPS):
        data_grads = (
            counts * log_prob_grad(np.bincount(rows, counts * weights[columns]))[rows]
        )
        pair_grads = 2 * penalties * weights[pair_columns]
        neg_grad = (
            np.bincount(columns, data_grads, size)
            + priors * log_prob_grad(weights)
            - np.bincount(pair_rows, pair_grads.clip(max=0), size)
        )
        pos_grad = costs + np.bincount(pair_rows, pair_grads.clip(min=0), size)
        weights *= (neg_grad / pos_grad).clip(0.1, 10) ** 0.2
    return weights.round(9)
