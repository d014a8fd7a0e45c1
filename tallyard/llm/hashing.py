"""64-bit hashing of words and shingles that is deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function. ``mix64(first) + second`` hashes an ordered pair of hashes."""
    mixed = values * _ODD_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD_MULTIPLIER


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each ``width``-word shingle, in order. Shorter input yields one shingle, and empty input yields none."""
    word_hashes = hash_words(words)
    n_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = mix64(hashes) + word_hashes[offset : offset + n_shingles]
    return hashes


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
