"""Detect personal data (PII) with regex rules and bootstrapped context patterns, using only Spark SQL.

Rules match well-formed addresses and numbers. These seed a bootstrapping process (after Brin 1998, and Agichtein
and Gravano 2000) over the bipartite graph of identifier-like *values* in the corpus and their context *patterns*.
A pattern such as "call me at _" is trusted when most of its values are known to be of one kind. That label then
propagates to its other values, which in turn support further patterns. Confidence decays with each step, which
prevents semantic drift towards unrelated values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tablewatch.llm.columns import ROW, unpack_row, text_or_empty
from tablewatch.llm.spans import SPANS_TYPE, sort_spans, span
from tablewatch.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of personal data: a regex and a validator for its matches."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_digits(value)).between(14, 19), passes_luhn).otherwise(False)


# Possessive quantifiers and lookbehinds do not affect the matches. They keep matching linear and avoid stack
# overflows on very long inputs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(10, 15),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)

# Candidate identifiers: grouped numbers or tokens containing a digit or "@", at least six characters long.
_GROUPED_NUMBER = (
    r"[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){5,40}+(?![.%+-]?[\p{L}\p{N}_@])"
)
_MIXED_TOKEN = r"(?=[\p{L}_.%+-]*+[0-9@])[\p{L}\p{N}_@](?:[.%+-]?[\p{L}\p{N}_@]){5,}+"
_IDENTIFIER = rf"(?<![\p{{L}}\p{{N}}_.%+@-])(?:{_GROUPED_NUMBER}|{_MIXED_TOKEN})"

_CONTEXT_CHARACTERS = 60
# Pseudocount of unlabelled values added to each pattern, so a few chance seed matches cannot make it trusted.
_CONFIDENCE_SMOOTHING = 3
# Minimum fraction of a value's patterns that must be trusted, so one incidental match does not flag a date or version.
_MIN_TRUSTED_FRACTION = 0.1
# Bootstrapping stops when an iteration increases the total confidence of all values by less than this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Findings:
    """Detected spans in ``documents``, plus the learned ``patterns`` and ``values`` with their kind and confidence."""

    documents: DataFrame
    patterns: DataFrame
    values: DataFrame


def find_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    carry: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.6,
    iterations: int | None = None,
) -> Findings:
    """Return each row's ``carry`` columns, ``rule_spans`` and ``spans`` (rule matches plus bootstrapped matches).

    Each rule yields leftmost, non-overlapping matches, and those that fail validation are dropped. ``seeds``
    (``kind``, ``value``) supplies additional known values, including kinds that no rule covers. Null and empty
    texts have no spans. A value counts once per pattern, so duplicate rows and texts add no evidence.

    Bootstrapping runs until convergence, or for at most ``iterations`` steps. It always terminates, because every
    step but the last increases the total confidence, and each value's confidence is at most 1.
    """
    if iterations is not None and iterations < 1:
        raise ValueError("the bootstrap needs at least one iteration")
    scanned_df = materialize(_scan(docs, carry), "mentions")
    mentions = scanned_df.select("serial", inline("mentions"))
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        "links",
    )
    seed_values = mentions.filter(col("rule").isNotNull()).select(
        "value", col("rule").alias("kind")
    )
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(lower("value"), "kind").dropna())
    seed_values = materialize(
        seed_values.groupBy("value").agg(
            F.min("kind").alias("kind"), lit(1.0).alias("confidence")
        ),
        "seeds",
    )

    values = seed_values
    total_confidence = seed_values.count()
    for _ in repeat(None) if iterations is None else range(iterations):
        patterns = materialize(
            _select_trusted_patterns(edges, values, min_confidence), "patterns"
        )
        values = materialize(
            _select_most_likely_kind(
                seed_values.union(_select_trusted_values(edges, patterns)), "value"
            ),
            "values",
        )
        previous_total = total_confidence
        total_confidence = values.agg(F.sum("confidence")).first()[0] or 0
        if total_confidence - previous_total < _CONVERGENCE_TOLERANCE:
            break

    inferred_df = mentions.filter(col("rule").isNull()).join(values, "value")
    inferred_spans = inferred_df.groupBy("serial").agg(
        collect_list(struct("kind", "start", "end")).alias("added")
    )
    spans = sort_spans(
        array_union("rule_spans", coalesce("added", array().cast(SPANS_TYPE))), KINDS
    )
    documents = (
        scanned_df.drop("mentions")
        .join(inferred_spans, "serial", "left")
        .withColumn("spans", spans)
    )
    return Findings(unpack_row(documents, "rule_spans", "spans"), patterns, values)


def _scan(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Extract rule spans and mentions in one pass. Texts without a digit or "@" cannot match and are not searched."""
    df = docs.select(
        struct(*carry).alias(ROW),
        text_or_empty(when(col("text").rlike("[0-9@]"), col("text"))),
    )
    return df.toDF(ROW, "text").select(
        ROW,
        monotonically_increasing_id().alias("serial"),
        sort_spans(concat(*map(_rule_spans, RULES)), KINDS).alias("rule_spans"),
        _map_matches(_IDENTIFIER, _mention).alias("mentions"),
    )


def _rule_spans(rule: Rule) -> Column:
    def build_span_if_valid(
        value: Column, start: Column, end: Column, *_: Column
    ) -> Column:
        return when(rule.valid(value), span(lit(rule.kind), start, end))

    return array_compact(_map_matches(rule.pattern, build_span_if_valid))


def _mention(
    value: Column, start: Column, end: Column, before: Column, after: Column
) -> Column:
    def extract_context(text: Column, pattern: str) -> Column:
        context = regexp_replace(regexp_extract(lower(text), pattern, 0), r"\s+", " ")
        return when(context != "", context)

    before = substr(before, lit(-_CONTEXT_CHARACTERS))
    after = substring(after, 1, _CONTEXT_CHARACTERS)
    placeholder = lit("_")
    patterns = array(
        concat(extract_context(before, r"\p{L}++\P{L}{1,4}\z"), placeholder),
        concat(extract_context(before, r"(?:\p{L}++\P{L}{1,4}){2}\z"), placeholder),
        concat(placeholder, extract_context(after, r"\A(?:\P{L}{1,4}\p{L}++){2}")),
    )
    kinds = [
        when(value.rlike(rf"\A(?:{rule.pattern})\z") & rule.valid(value), rule.kind)
        for rule in RULES
    ]
    return struct(
        lower(value).alias("value"),
        start.alias("start"),
        end.alias("end"),
        coalesce(*kinds).alias("rule"),
        array_compact(patterns).alias("patterns"),
    )


def _map_matches(pattern: str, map_fn: Callable[..., Column]) -> Column:
    """Return an array of ``map_fn(value, start, end, text before, text after)`` for the matches in ``text``.

    Spark returns the matches and the gaps between them but no offsets, so these are computed from cumulative lengths.
    """

    def map_parts(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = _prefix_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            size(values),
        )
        return transform(
            ends,
            lambda end, i: map_fn(
                values[i], end - length(values[i]), end, gaps[i], gaps[i + 1]
            ),
        )

    matches = regexp_extract_all("text", lit(pattern), 0)
    parts = struct(matches.alias("values"), split("text", pattern).alias("gaps"))
    # Bind the struct to a lambda argument so the regex search runs once instead of once per match.
    return transform(array(parts), map_parts)[0]


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling in O(n log n). Appending to an array would take O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), numbers, scan_step)


def _select_trusted_patterns(
    edges: DataFrame, values: DataFrame, min_confidence: float
) -> DataFrame:
    by_kind = edges.join(values, "value", "left").groupBy("pattern", "kind")
    support = by_kind.agg(
        F.sum(col("confidence").cast("decimal(18,9)")).alias("confidence"),
        F.count("*").alias("n"),
    )
    top_kinds = _select_most_likely_kind(support, "pattern", F.sum("n").alias("n"))
    confidence = col("confidence").cast("double") / (col("n") + _CONFIDENCE_SMOOTHING)
    return top_kinds.select("pattern", "kind", confidence.alias("confidence")).filter(
        col("confidence") >= min_confidence
    )


def _select_trusted_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    trusted_fraction = (F.count("kind") / F.count("*")).alias("share")
    top_kinds = _select_most_likely_kind(
        edges.join(patterns, "pattern", "left"), "value", trusted_fraction
    )
    return top_kinds.filter(col("share") >= _MIN_TRUSTED_FRACTION).drop("share")


def _select_most_likely_kind(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the ``kind`` with the highest ``confidence`` for each key, followed by any extra aggregates."""
    grouped_df = df.groupBy(key).agg(
        F.max(struct("confidence", "kind")).alias("best"), *extra_aggs
    )
    return grouped_df.select(
        key, "best.kind", "best.confidence", *grouped_df.columns[2:]
    )
