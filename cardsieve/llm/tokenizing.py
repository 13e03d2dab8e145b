"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardsieve.llm.arrays import sizes_to_offsets, concat_ranges
from cardsieve.llm.words import WHITESPACE, Words

# Number of words whose token ids a worker caches (about 150 MB) before resetting the cache.
REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 32

# Characters allowed in a stem: ASCII letters and accented Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_STEM_PATTERN = re.compile(f"[{_LETTERS}]+")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). The file is only needed on the driver."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _gather_sequences(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the id sequences at ``indices`` and return them with their new offsets."""
    sizes = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], sizes)], sizes_to_offsets(sizes)


class Encoder:
    """Encodes batches of texts without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct word is
    encoded only once, which is several times faster. If it also lowercases and splits on punctuation, "Word," is looked
    up as "word" and ",". Both behaviors are detected by probing the tokenizer; the fallback is to encode full texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.remembered: dict[bytes, bytes] = {}
        probe_words = ["It's", "of", "the", "café,", "12", "(x)"]
        expected_ids = [
            token_id for word in probe_words for token_id in self._whole(word)
        ]
        separators = [char * count for char in WHITESPACE.decode() for count in (1, 2)]
        self.by_word = all(
            self._whole(sep + sep.join(probe_words) + sep) == expected_ids
            for sep in separators
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        stem_ids = self._stem(_LETTERS)
        self.by_stem = not any(token[:1].isalpha() for token in added_tokens) and all(
            self._whole(_LETTERS + suffix)
            == stem_ids + self._whole(suffix)
            == self._whole(_LETTERS.lower() + suffix)
            for suffix in ["", *string.punctuation]
        )

    def _as_model_input(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _stem(self, letters: str) -> list[int]:
        """Encode a stem directly with the model, since stems are never pre-split and are normalized per character."""
        return [
            token.id for token in self.model.tokenize(letters.translate(self.spelling))
        ]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        return array(
            "I",
            (
                self._stem(text)
                if self.by_stem and _STEM_PATTERN.fullmatch(text)
                else self._whole(text)
            ),
        ).tobytes()

    def _recall(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self.remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self.remembered) + len(cache_misses) > REMEMBERED_WORDS:
            self.remembered = {
                word: ids for word, ids in zip(words, encoded) if ids is not None
            }
        for index in cache_misses:
            encoded[index] = self._encode_word(words[index])
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self.remembered[words[index]] = encoded[index]
        return encoded

    def _encode_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stripped_words = pc.ascii_rtrim(words, string.punctuation)
        is_splittable = pc.and_(
            pc.match_substring_regex(stripped_words, f"^{_STEM_PATTERN.pattern}$"),
            self.by_stem,
        )
        stems = pc.if_else(is_splittable, pc.utf8_lower(stripped_words), words)
        suffixes = pc.if_else(
            is_splittable, pc.utf8_ltrim(words, _LETTERS), pa.scalar("", words.type)
        )
        pieces = (
            pa.concat_arrays([stems, suffixes])
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        encoded = self._recall(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        )
        interleaved_indices = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = _gather_sequences(
            np.frombuffer(b"".join(encoded), np.uint32), offsets, interleaved_indices
        )
        return ids, offsets[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. Null texts produce no tokens."""
        if not self.by_word:
            ids_per_text = [
                np.array(self._whole(text or ""), np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = Words(texts, lower=False)
        ids, offsets = _gather_sequences(
            *self._encode_vocabulary(words.vocabulary.cast(pa.large_string())),
            words.ids,
        )
        return ids, offsets[words.bounds]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, so it and its word cache are reused across tasks."""
    return Encoder(definition)
