"""Tokenize a slice of texts into arrays for vectorized feature hashing in the classifiers."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from tablewatch.llm.batches import SLICE_SIZE, splitmix64_mix

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words:
    """Case-insensitive word tokens for a batch of texts. A word is a run of letters and their combining marks.

    ``rows`` holds each word's text index. ``starts`` and ``ends`` are offsets into the concatenated texts, as used
    by ``hash``; add ``shifts`` to convert them to offsets in the word's source text.
    """

    def __init__(self, texts: Sequence[str], offset: int = 0):
        code_points = np.frombuffer(
            ("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        is_letter, is_word_char, lower = _character_tables(code_points)
        boundaries = np.flatnonzero(np.diff(is_word_char[code_points], prepend=False))
        has_letter = np.logical_or.reduceat(is_letter[code_points], boundaries[::2])
        self.starts = boundaries[::2][has_letter]
        self.ends = boundaries[1::2][has_letter]

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, text_starts))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.shifts = offset - text_starts[self.rows]

        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            lower[code_points] * _powers(_BASE, len(code_points)), out=self._sums[1:]
        )
        self._inverse_powers = _powers(_BASE_INVERSE, len(code_points))
        self.hashes = self.hash(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def hash(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return rolling hashes of the given substrings. The same substring hashes differently for each ``seed``."""
        return splitmix64_mix(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
            + (seed << 32)
        )


def iter_word_blocks(texts: Sequence[str]) -> Iterator[Words]:
    """Yield the words of a slice in blocks. A single text longer than ``SLICE_SIZE`` is split into multiple blocks."""
    if len(texts) != 1:
        yield Words(texts)
        return
    text, start = texts[0], 0
    while start < len(text):
        end = start + SLICE_SIZE
        if end < len(text):
            end = (
                max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1
                or end
            )
        yield Words([text[start:end]], start)
        start = end


def _character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.bincount(code_points)
    is_letter, is_word_char, lower = (
        np.zeros(len(counts), dtype) for dtype in (bool, bool, np.uint64)
    )
    for cp in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(cp))[0]
        is_letter[cp], is_word_char[cp], lower[cp] = (
            category == "L",
            category in "LM",
            ord(chr(cp).lower()[0]),
        )
    return is_letter, is_word_char, lower


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
