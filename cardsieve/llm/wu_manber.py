"""Multi-pattern search over word ids (Wu and Manber, 1994), vectorized across many cursors."""

import numpy as np

from cardsieve.llm.arrays import chunk_by_size, concat_ranges

# Positions scanned per cursor. Splitting the text into lanes lets NumPy advance thousands of cursors per step.
_LANE_LENGTH = 256

# Maximum number of (position, pattern) candidates verified per batch.
_MAX_CANDIDATES = 1 << 20


class WuManber:
    """Matcher for equal-length ``patterns``, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = min(24, max(12, patterns.size.bit_length() + 1))
        max_shift = self.length - self.block + 1
        # Shift table: how far a cursor can advance without missing a match, indexed by its suffix block's hash.
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            hashes = self._hash([patterns[:, offset + i] for i in range(self.block)])
            self.shifts[hashes] = max_shift - 1 - offset
        self.by_suffix = np.argsort(hashes, kind="stable")
        self.suffixes = hashes[self.by_suffix]

    def _hash(self, block: list[np.ndarray]) -> np.ndarray:
        hashes = np.zeros(len(block[0]), np.uint64)
        for word_ids in block:
            hashes = (hashes + word_ids.astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return (hashes >> (64 - self.bits)).astype(np.int64)

    def _suffix_at(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(
            [
                text[starts + offset]
                for offset in range(self.length - self.block, self.length)
            ]
        )

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        num_positions = max(0, len(text) - self.length + 1)
        cursors = np.arange(0, num_positions, _LANE_LENGTH)
        lane_ends = np.minimum(cursors + _LANE_LENGTH, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix_at(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < lane_ends
            cursors = cursors[active]
            lane_ends = lane_ends[active]
        return np.concatenate(candidates)

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return all matches as a two-row array of start positions and pattern indices."""
        candidates = self.stops(text)
        suffixes = self._suffix_at(text, candidates)
        bucket_starts = np.searchsorted(self.suffixes, suffixes)
        sizes = np.searchsorted(self.suffixes, suffixes, "right") - bucket_starts
        matches = [np.zeros((2, 0), np.int64)]
        for chunk in chunk_by_size(sizes, _MAX_CANDIDATES):
            starts = np.repeat(candidates[chunk], sizes[chunk])
            pattern_ids = self.by_suffix[
                concat_ranges(bucket_starts[chunk], sizes[chunk])
            ]
            for offset in range(self.length):
                is_match = text[starts + offset] == self.patterns[pattern_ids, offset]
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([starts, pattern_ids]))
        return np.hstack(matches)
