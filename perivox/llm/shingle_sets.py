"""Word shingle sets, their min-max hash signatures, and exact Jaccard similarity within a block.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both halves the permutations needed
for a given signature length, and gives an unbiased estimate with slightly lower variance (Ji et
al., "Min-Max Hash for Jaccard Similarity", 2013).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from perivox.llm.hashing import combine_hashes, ngram_hashes, word_hashes

# Each permutation contributes two values to its band: the minimum and the maximum.
PERMUTATIONS_PER_BAND = 4
# Size limits for temporary arrays: shingles permuted per batch, and incidence matrix entries.
SHINGLES_AT_ONCE, MATRIX_ENTRIES = 1024, 4_000_000


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles.

    A text shorter than `shingle_words` is a single shingle. Words are split on ASCII whitespace,
    and only A to Z are lowercased.
    """
    hashes = word_hashes(text.encode().lower().split())
    shingles = np.sort(ngram_hashes(hashes, min(shingle_words, max(len(hashes), 1))))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes min-max hashes using affine permutations of the 32-bit integers, one per row."""

    factors: np.ndarray
    shifts: np.ndarray

    @classmethod
    def with_bands(cls, n_bands: int) -> "MinMaxHasher":
        shape = (2, n_bands * PERMUTATIONS_PER_BAND, 1)
        factors, shifts = np.random.default_rng(0).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        return cls(factors | 1, shifts)

    @classmethod
    def finding(cls, similarity: float, miss_rate: float) -> "MinMaxHasher":
        """Create a hasher whose false negative rate at `similarity` is at most `miss_rate`."""
        band_miss_rate = max(1 - similarity ** (2 * PERMUTATIONS_PER_BAND), miss_rate)
        return cls.with_bands(math.ceil(math.log(miss_rate, band_miss_rate)))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum and maximum under each permutation, as two columns."""
        min_hashes = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for start in range(0, len(shingles), SHINGLES_AT_ONCE):
            permuted = self.factors * shingles[start : start + SHINGLES_AT_ONCE].astype(
                np.uint32
            )
            permuted += self.shifts
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.column_stack([min_hashes, max_hashes])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, hashing its number and its signature values."""
        bands = (
            self.signature(shingles).view(np.uint64).reshape(-1, PERMUTATIONS_PER_BAND)
        )
        keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
        for min_max_pairs in bands.T:
            keys = combine_hashes(keys, min_max_pairs)
        return keys.view(np.int64)


def find_group_representatives(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return, for each set, the lowest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least `threshold_pct` percent.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    adjacency = (100 + threshold_pct) * intersections >= threshold_pct * (
        sizes[:, None] + sizes
    )
    representatives = np.full(len(sets), -1)
    for i in range(len(sets)):
        frontier = [i] if representatives[i] < 0 else []
        while len(frontier):
            representatives[frontier] = i
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Shingles unique to one set are skipped, so only off-diagonal entries are exact.
    """
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entry_mask = is_shared[columns]
    rows = np.repeat(np.arange(len(sets)), sizes)[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[entry_mask]]
    n_shared = int(is_shared.sum())
    chunk_size = max(MATRIX_ENTRIES // len(sets), 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
