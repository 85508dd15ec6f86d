"""Platform-independent 64-bit hashes of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with its next value to hash the extended sequence."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    return mixed


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per n-gram of `length` consecutive values, in order."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:n_ngrams]
    for offset in range(1, length):
        ngrams = combine_hashes(ngrams, hashes[offset : offset + n_ngrams])
    return ngrams
