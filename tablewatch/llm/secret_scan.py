"""Detect credentials in text in a single pass, without a shuffle.

An Aho-Corasick automaton matches the keywords of all rules at once, so adding a rule has negligible cost. A
rule's regex runs only at candidate positions, anchored there, and matches are then validated, e.g. by checksum.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from tablewatch.llm.batches import map_texts
from tablewatch.llm.checksums import has_crc32_suffix, is_base58check, is_bech32
from tablewatch.llm.spans import SPANS_TYPE


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Non-ASCII characters become ``?`` before ``pattern`` is applied.

    A match must start with one of the ``keywords`` (case-insensitive). Formats without a keyword instead specify
    their leading character ``run`` as (alphabet, minimum length). Matches that fail ``valid`` are dropped.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    run: tuple[str, int] | None = None
    valid: Callable[[re.Match], bool] = bool


# Provider-agnostic heuristics for likely secrets.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        valid=lambda match: len(match[2]) >= 8,
    ),
    Rule(
        "access", r"AKIA[A-Z0-9]+", ("AKIA",), valid=lambda match: len(match[0]) >= 16
    ),
    Rule("hex", r"[0-9a-f]+", run=("0123456789abcdef", 32)),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule(
        "checked_token",
        r"(?<![A-Za-z0-9])(?:gh[opsur]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"),
        valid=lambda match: has_crc32_suffix(match[0]),
    ),
    Rule(
        "wallet_key",
        r"\b[txyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        ("tprv", "xprv", "yprv", "zprv"),
        valid=lambda match: is_base58check(match[0]),
    ),
    Rule(
        "age_key",
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        ("AGE-SECRET-KEY-1",),
        valid=lambda match: is_bech32(match[0]),
    ),
    Rule(
        "private_key",
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
        ("-----BEGIN ",),
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of spans sorted by start, then by rule. Null or empty text has no spans.

    Each rule's matches are leftmost and non-overlapping, as in a regex search over the full text.
    Rows are scanned independently, so ids and duplicate rows do not affect the result.
    """
    scanner = _Scanner(rules)
    return docs.withColumn(
        "secrets",
        map_texts(lambda texts: list(map(scanner.scan, texts)), "text", SPANS_TYPE),
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._runs = [
            (
                rule_idx,
                bytes(chr(byte) in rule.run[0] for byte in range(256)),
                b"\1" * rule.run[1],
            )
            for rule_idx, rule in enumerate(rules)
            if rule.run
        ]
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_idx)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        # One byte per code point preserves offsets and stops non-ASCII characters from case-folding into a keyword.
        ascii_bytes = text.encode("ascii", "replace")
        text = ascii_bytes.decode()
        spans = []
        next_start = [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(ascii_bytes)):
            if start >= next_start[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                next_start[rule_idx] = match.end()
                if self._rules[rule_idx].valid(match):
                    spans.append((self._rules[rule_idx].kind, start, match.end()))
        return spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each candidate match."""
        if len(self._keywords):
            for last_pos, (length, rule_indices) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        for rule_idx, in_alphabet, min_run in self._runs:
            mask = ascii_bytes.translate(in_alphabet) + b"\0"
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, rule_idx
                end = mask.find(b"\0", start)
