"""Vectorized tokenization and n-gram hashing for a batch of texts, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cardsieve.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64

# Word separators. All are ASCII, so splitting UTF-8 bytes on them never breaks a multi-byte character.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# WHITESPACE as the body of a character class, for use in Spark regular expressions.
WHITESPACE_CLASS = r"\x20\x09-\x0D"

LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_HASH_BASE = 0xD1342543DE82EF95
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this many bytes are hashed individually.
_LONG_WORD_BYTES = 64


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """A batch of texts tokenized into one flat sequence of words. Null texts are treated as empty.

    ``bounds`` holds the index of each text's first word. ``starts`` and ``ends`` are the byte offsets of each word
    in ``content``, and ``offsets`` holds the byte offset of each text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ):
        _, offsets, content = (
            texts.fill_null("")
            .cast(pa.large_binary())
            .take(np.arange(len(texts)))
            .buffers()
        )
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.content = content.to_pybytes()[: self.offsets[-1]]
        in_word = np.frombuffer(
            self.content.translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self._separators = separators
        self._case = LOWER_CASE if lower else None

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self.content.translate(self._case, self._separators)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks and vectorized across words."""
        padded = self.content.translate(self._case) + bytes(8)
        windows = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefix = windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(prefix ^ lengths.view(np.uint64) * np.uint64(_HASH_BASE))
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = windows[self.starts[active] + offset] & _LOW_BYTE_MASKS.take(
                lengths[active] - offset, mode="clip"
            )
            hashes[active] = splitmix64(hashes[active] ^ chunk)
            active = active[lengths[active] > offset + 8]
        for word_idx in active:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(_HASH_BASE, len(self.starts)), out=prefix_sums[1:]
        )
        return prefix_sums, _powers(pow(_HASH_BASE, -1, 1 << 64), len(self.starts))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each span. Intended for spans of up to 200 words."""
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return a 128-bit hash of each word span. Supports spans of any length."""
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in spans],
            pa.binary(),
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in each span, and the shingle count per span.

        A non-empty span shorter than ``width`` produces a single shingle; an empty span produces none.
        """
        counts = np.maximum(ends - starts - width + 1, ends > starts)
        shingle_starts = concat_ranges(starts, counts)
        return (
            self.run_hashes(
                shingle_starts,
                np.minimum(shingle_starts + width, np.repeat(ends, counts)),
            ),
            counts,
        )
