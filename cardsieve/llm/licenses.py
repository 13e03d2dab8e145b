"""Fuzzy detection of short license notices, including misspelled or garbled ones.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every occurrence
contains at least one seed unchanged. A single Aho-Corasick automaton finds all seeds, and only the surrounding words
are verified, using the ``regex`` library's fuzzy matching.

Texts and notices are normalized to words joined by single spaces, with A-Z lowercased. Words are delimited by ASCII
whitespace, control characters and punctuation, and matches consist of whole words. A null or empty text has no words
and no matches, and long texts are never truncated. Rows are scanned independently, so duplicate rows and null ids
need no special handling. Other columns are ignored, and empty input gives an empty result.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice, pairwise, product

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    length,
    lit,
    sort_array,
    transform,
)

from cardsieve.cluster import repartition_if_single_split
from cardsieve.llm.tasks import make_text_udf
from cardsieve.llm.words import LOWER_CASE, NOT_ALPHANUMERIC

_NORMALIZATION_TABLE = bytes(
    ord(" ") if code in NOT_ALPHANUMERIC else code for code in LOWER_CASE
)
_WORD_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")

_MATCH_FIELDS = {
    "label": pa.string(),
    "phrase": pa.string(),
    "edits": pa.int64(),
    "word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_SCAN_SCHEMA = """n_words bigint,
    matches array<struct<label: string, phrase: string, edits: bigint, word: bigint, start: bigint, end: bigint>>"""


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A ``phrase`` identifying a license ``label``, matched within a Levenshtein distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        object.__setattr__(self, "phrase", _normalize_text(self.phrase))
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds, returned as (offset, seed) pairs."""
        num_seeds = self.max_edits + 1
        boundaries = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return [(start, self.phrase[start:end]) for start, end in pairwise(boundaries)]


# Common license phrases. About one edit per ten characters is allowed; abbreviations must match exactly.
NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "spdx license identifier apache", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("bsd", "spdx license identifier bsd", 1),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "proprietary and confidential", 2),
    LicenseNotice("public-domain", "cc0 1 0"),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)


@lru_cache(maxsize=1024)
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")


@lru_cache(maxsize=1 << 16)
def _edit_distance(notice: LicenseNotice, candidate: str) -> int | None:
    """Return the edit distance between the phrase and ``candidate``, or ``None`` if it exceeds ``max_edits``."""
    allowed_edits = range(
        abs(len(candidate) - len(notice.phrase)), notice.max_edits + 1
    )
    return next(
        (
            edits
            for edits in allowed_edits
            if _compile_fuzzy_pattern(notice.phrase, edits).fullmatch(candidate)
        ),
        None,
    )


@lru_cache(maxsize=8)
def _build_seed_automaton(notices: tuple[LicenseNotice, ...]) -> ahocorasick.Automaton:
    """Build an automaton that maps each seed to its notices and the offset of its last character in each phrase."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        for offset, seed in notice.seeds():
            automaton.add_word(
                seed, [*automaton.get(seed, []), (notice, offset + len(seed) - 1)]
            )
    automaton.make_automaton()
    return automaton


def _find_nearby_spaces(padded: str, center: int, max_distance: int) -> list[int]:
    window = range(
        max(0, center - max_distance), min(len(padded), center + max_distance + 1)
    )
    return [position for position in window if padded[position] == " "]


def _find_verified_matches(
    padded: str, notices: tuple[LicenseNotice, ...]
) -> Iterator[tuple[int, int, int, LicenseNotice]]:
    """Yield each match's edit distance, the positions of the spaces to its left and right, and its notice."""
    seed_hits = _build_seed_automaton(notices).iter(padded)
    for notice, phrase_start in {
        (notice, seed_end - offset)
        for seed_end, entries in seed_hits
        for notice, offset in entries
    }:
        left_spaces = _find_nearby_spaces(padded, phrase_start - 1, notice.max_edits)
        right_spaces = _find_nearby_spaces(
            padded, phrase_start + len(notice.phrase), notice.max_edits
        )
        for left, right in product(left_spaces, right_spaces):
            if (
                left < right
                and (edits := _edit_distance(notice, padded[left + 1 : right]))
                is not None
            ):
                yield edits, left, right, notice


def _scan_text(text: str, notices: tuple[LicenseNotice, ...]) -> dict:
    normalized = _normalize_text(text)
    padded = f" {normalized} "
    selected = []
    covered = set()
    for edits, left, right, notice in sorted(
        set(_find_verified_matches(padded, notices)), key=lambda match: match[:3]
    ):
        match_positions = {
            (notice.label, notice.phrase, i) for i in range(left + 1, right)
        }
        if edits == 0 or covered.isdisjoint(match_positions):
            covered |= match_positions
            selected.append((left, right, notice.label, notice.phrase, edits))
    word_limit = padded.count(
        " ", 0, max((right for _, right, *_ in selected), default=0)
    )
    spans = [word.span() for word in islice(_WORD_PATTERN.finditer(text), word_limit)]
    matches, word_idx, position = [], 0, 0
    for left, right, label, phrase, edits in sorted(selected):
        word_idx = word_idx + padded.count(" ", position, left)
        position = left
        start = spans[word_idx][0]
        end = spans[word_idx + padded.count(" ", left + 1, right)][1]
        matches.append(
            {
                "label": label,
                "phrase": phrase,
                "edits": edits,
                "word": word_idx,
                "start": start,
                "end": end,
            }
        )
    return {"n_words": normalized.count(" ") + bool(normalized), "matches": matches}


def _scan(notices: tuple[LicenseNotice, ...], texts: pa.Array) -> pa.Array:
    scanned = [_scan_text(text or "", notices) for text in texts.to_pylist()]
    return pa.array(
        scanned,
        pa.struct(
            {"n_words": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
        ),
    )


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, their sorted ``labels`` and a ``score`` for each input row.

    Each match has a ``label``, a ``phrase``, its number of ``edits``, the zero-based index of its first ``word``, and
    ``start`` and ``end`` code point offsets in the original text. Every exact match is reported. A fuzzy match is
    dropped if it overlaps a match of the same notice with fewer edits, with ties going to the earlier start. The
    score is the highest ``1 - edits / phrase length`` among the matches, or 0 if there are none.
    """
    if not notices:
        raise ValueError("there are no notices to search for")
    scan_udf = make_text_udf(
        docs.sparkSession, partial(_scan, tuple(notices)), _SCAN_SCHEMA
    )
    scanned = repartition_if_single_split(docs.select("doc_id", "text")).select(
        "doc_id", scan_udf("text").alias("scanned")
    )
    similarities = transform(
        "scanned.matches", lambda match: 1 - match.edits / length(match.phrase)
    )
    return scanned.select(
        "doc_id",
        "scanned.*",
        sort_array(array_distinct("scanned.matches.label")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )
