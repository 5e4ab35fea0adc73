"""Compute word shingles and their SuperMinHash signatures (Ertl 2017) for batches of texts."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tablewatch.llm.batches import splitmix64_mix

_FRACTION_BITS = 40
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def _words(text: str) -> list[bytes]:
    """Lowercase and split the UTF-8 bytes. Only A-Z are lowercased, and only ASCII whitespace separates words."""
    return text.encode().lower().split()


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words. A shorter text yields one, or none if it has no words."""
    words = _words(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the elements of ``shingle_set`` as sorted 64-bit hashes."""
    words = _words(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: max(1, len(words) - width + 1)]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def super_minhash(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return one signature of ``size`` slots per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element permutes the slots, one Fisher-Yates step at a time, and gives its j-th slot the candidate value j
    plus a random fraction. Each slot keeps the minimum. Since an element ranks only one slot first, the estimate
    has lower variance than with independent hashes. A set terminates early once all its values are below the next
    j, which takes one or two steps for a large set.
    """
    signatures = np.full((len(sets), size), size << _FRACTION_BITS, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    for rank in range(size):
        if not len(elements):
            break
        random_bits = splitmix64_mix(elements + (rank + 1) * _GOLDEN_GAMMA % 2**64)
        swap_offsets = ((random_bits >> _FRACTION_BITS) * (size - rank)) >> (
            64 - _FRACTION_BITS
        )
        swap_indices = offsets + rank + swap_offsets.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = (random_bits & (2**_FRACTION_BITS - 1)) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band, seeded with its index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64_mix(keys * _GOLDEN_GAMMA + values)
    return keys.view(np.int64)
