"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from cardsieve.llm.arrays import sizes_to_offsets, find_run_starts

# Longer codes would make the decoding table, which has 2**length entries, too large.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using package-merge (Larmore and Hirschberg, 1990).

    Ids with a zero count get length 0. Frequency ties are broken by giving lower ids the longer codes.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_BITS or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits (up to {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)
    packages = np.zeros(0, np.int64)
    leaf_masks = []
    for _ in range(max_length):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class Codebook:
    """Canonical Huffman codebook for the given ``lengths``. Codes are assigned in order of length, then token id.

    Codes are written most significant bit first. The bit offset of every ``stride``-th token is recorded as a
    checkpoint from which decoding can start.
    """

    def __init__(self, lengths: np.ndarray, stride: int):
        self.lengths = lengths.astype(np.uint8)
        self.stride = stride
        self.longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self.ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.shares = 1 << (self.longest - lengths[self.ordered].astype(np.int64))
        # Codes are left-aligned in 64-bit integers.
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.ordered] = sizes_to_offsets(self.shares)[:-1].astype(
            np.uint64
        ) << (64 - self.longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``longest`` bits of input to ``token_id << 5 | code_length``."""
        return np.repeat(
            (self.ordered << 5 | self.lengths[self.ordered]).astype(np.uint32),
            self.shares,
        )

    def encode(self, token_ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the bitstream, zero-padded to a 32-bit word boundary plus one extra word, and its checkpoints."""
        lengths = self.lengths.take(token_ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_offsets(lengths)[:-1]
        # Codes are shorter than 32 bits, so a code starts in every word and none spans more than two words.
        shifted_codes = self.codes.take(token_ids) >> (offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, find_run_starts(offsets >> 5)
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), offsets[:: self.stride].copy()

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)``, vectorized across the checkpoints for that range."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        words = np.frombuffer(bitstream, ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        first_block = start // self.stride
        offsets = checkpoints[first_block : (stop - 1) // self.stride + 1].astype(
            np.int64
        )
        entries = np.empty((self.stride, len(offsets)), np.uint32)
        for step in range(self.stride):
            lookahead = word_pairs.take(offsets >> 5, mode="clip") << (
                offsets & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> (64 - self.longest)).view(np.int64),
                mode="clip",
                out=entries[step],
            )
            offsets += entries[step] & 31
        return (entries.T >> 5).ravel()[
            start - first_block * self.stride : stop - first_block * self.stride
        ]
