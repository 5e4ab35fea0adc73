"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of a word's adjacent pairs.

The root holds the leftmost pair with the lowest rank, and each merge updates three leaves, so a word of n
symbols takes O(n log n) time.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np

# Maps each mergeable pair to its rank and merged symbol.
Merges = Mapping[tuple[int, int], tuple[int, int]]

GAP = -1

_NO_MERGE = (1 << 30, GAP)
_NEVER = np.iinfo(np.int64).max
# Maximum number of pair lookups cached while merging one long word.
_PAIR_CACHE_SIZE = 1 << 14


def _merge_symbols(
    symbols: list[int], lookup_merge: Callable[[int, int], tuple[int, int]]
) -> list[int]:
    """Apply merges to one word, lowest rank first and leftmost on ties, until no mergeable pair remains."""
    count = len(symbols)
    if count < 2:
        return symbols
    # Leaf i holds rank * count + i for the pair starting at symbol i. Internal nodes hold their children's minimum.
    sentinel = _NO_MERGE[0] * count
    symbols = [*symbols, GAP]
    tree = [sentinel] * count + [
        lookup_merge(symbols[i], symbols[i + 1])[0] * count + i for i in range(count)
    ]
    for node in range(count - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_idx = list(range(1, count + 2))
    prev_idx = list(range(-1, count))

    while tree[1] < sentinel:
        left = tree[1] % count
        right = next_idx[left]
        symbols[left], symbols[right] = (
            lookup_merge(symbols[left], symbols[right])[1],
            GAP,
        )
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        for changed in (right, left, prev_idx[left]) if left else (right, left):
            node = count + changed
            min_key = (
                lookup_merge(symbols[changed], symbols[next_idx[changed]])[0] * count
                + changed
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol != GAP]


class MergeTable:
    """BPE merges stored as arrays, which are cheap to serialize to tasks and allow vectorizing across words."""

    def __init__(self, merges: Merges):
        rows = sorted(
            ((a << 32) | b, rank, result) for (a, b), (rank, result) in merges.items()
        )
        self._pairs, self._ranks, self._results = np.array(
            [*rows, (_NEVER, 0, GAP)]
        ).T.copy()

    def merge_of(self, left: int, right: int) -> tuple[int, int]:
        """Return a pair's rank and merged symbol. Unmergeable pairs rank after all mergeable ones."""
        pair = (left << 32) | right
        entry = self._pairs.searchsorted(pair)
        return (
            (self._ranks.item(entry), self._results.item(entry))
            if self._pairs.item(entry) == pair
            else _NO_MERGE
        )

    def merge_word(self, symbols: list[int]) -> list[int]:
        """Apply all merges to one word of any length and return the resulting symbols."""
        return _merge_symbols(symbols, lru_cache(_PAIR_CACHE_SIZE)(self.merge_of))

    def merge_rows(self, words: np.ndarray) -> np.ndarray:
        """Merge each row like ``merge_word``, leaving a ``GAP`` where a symbol was merged into its predecessor.

        The width must be a power of two, and every row must end in at least one gap.
        """
        symbols = words.astype(np.int64).ravel()
        positions = np.arange(words.size)
        next_idx = np.roll(positions, -1)
        prev_idx = np.roll(positions, 1)
        results = np.empty_like(symbols)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            pairs = (symbols[indices] << 32) | symbols[next_idx[indices]]
            entries = np.searchsorted(self._pairs, pairs)
            results[indices] = self._results[entries]
            return np.where(
                self._pairs[entries] == pairs,
                (self._ranks[entries] << 32) | indices,
                _NEVER,
            )

        levels = [compute_leaves(positions)]
        while len(levels[-1]) > len(words):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(left := roots[roots < _NEVER] & 0xFFFFFFFF):
            right = next_idx[left]
            symbols[left], symbols[right] = results[left], GAP
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate([right, left, prev_idx[left]])
            levels[0][changed] = compute_leaves(changed)
            for children, parents in zip(levels, levels[1:]):
                changed >>= 1
                parents[changed] = np.minimum(
                    children[2 * changed], children[2 * changed + 1]
                )
        return symbols.reshape(words.shape)
