"""Circulant MinHash (Li and Li, "C-MinHash", 2022) signatures and LSH banding."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import sizes_to_offsets, chunk_by_size, splitmix64

# Number of shingles permuted per chunk, small enough to stay in the CPU cache across all hash functions.
_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Banding is tuned so that a pair exactly at the threshold has a false negative probability of
    at most ``miss_rate``; more similar pairs are missed far less often. Bands use as many rows as ``max_hashes``
    allows, since longer bands produce fewer false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    max_hashes: int = 256
    seed: int = 42

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= 100
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles have 1 to 100 words, and threshold and miss_rate lie between 0 and 1"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and the number of rows per band."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            bands = (
                1
                if collision_prob == 1
                else log(self.miss_rate) / log1p(-max(collision_prob, 1e-12))
            )
            if ceil(bands) * rows <= self.max_hashes:
                return ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a miss rate of {self.miss_rate}"
        )

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold, using exact arithmetic."""
        cutoff = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection.astype(np.int64) * cutoff.denominator
            >= union.astype(np.int64) * cutoff.numerator
        )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return one MinHash signature row per set. ``shingles`` holds the concatenated sets, which must be non-empty.

    All hashes derive from two permutations of the 32-bit shingle space. The first, sigma, is applied once. Hash k
    is then the minimum of ``pi(sigma(x) - k)``, i.e. the second permutation circularly shifted by k.
    Both are multiply-xorshift-multiply functions with odd multipliers, so neither needs a lookup table.
    """
    sigma_in, sigma_out, pi_in, pi_out = (
        splitmix64(np.arange(4) + 4 * seed).astype(np.uint32) | 1
    )
    positions = (shingles >> 32).astype(np.uint32) * sigma_in
    positions = (positions ^ (positions >> 16)) * sigma_out
    offsets = sizes_to_offsets(sizes)
    signatures = np.empty((num_hashes, len(sizes)), np.uint32)
    for chunk in chunk_by_size(sizes, _CACHED_SHINGLES):
        starts = offsets[chunk] - offsets[chunk.start]
        shifted = positions[offsets[chunk.start] : offsets[chunk.stop]] * pi_in
        permuted = np.empty_like(shifted)
        for hash_idx in range(num_hashes):
            # The values are already multiplied by pi_in, so shifting by one reduces to a subtraction.
            shifted -= pi_in
            np.right_shift(shifted, 16, out=permuted)
            permuted ^= shifted
            permuted *= pi_out
            np.minimum.reduceat(permuted, starts, out=signatures[hash_idx, chunk])
    return signatures.T


def compute_band_keys(
    shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity
) -> pa.Array:
    """Return the LSH bucket keys for each set, one per band. Empty sets get an empty list."""
    bands, rows = similarity.banding()
    signatures = compute_signatures(
        shingles, sizes[sizes > 0], bands * rows, similarity.seed
    ).reshape(-1, bands, rows)
    keys = splitmix64(np.arange(bands))
    for row in range(rows):
        keys = splitmix64(keys ^ signatures[:, :, row])
    return pa.ListArray.from_arrays(
        sizes_to_offsets((sizes > 0) * bands), keys.ravel().view(np.int64)
    )
