"""Tests for license scanning. The notices are synthetic and the misspellings are intentional."""

import random

import pytest

from cardsieve.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.support import make_corpus, make_edge_case_rows, plain_words
from tests.support import assert_same_rows


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def perturb_phrase(phrase: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "e", " ", "é"])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_finds_all_matches_within_edit_limit_with_minimum_distance(spark):
    notice = LicenseNotice("reserved", "All rights reserved", 2)
    rng = random.Random(0)
    affixes = ["", "al ", "x, ", " d", " e e"]
    texts = [
        perturb_phrase(notice.phrase, rng).join(rng.choices(affixes, k=2))
        for _ in range(800)
    ]
    for row in scan_licenses(make_corpus(spark, enumerate(texts)), [notice]).collect():
        text, words = texts[row.doc_id], plain_words(texts[row.doc_id])
        spans = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(distance(notice.phrase, span) for span in spans)
        assert [match.edits for match in row.matches] == [min_distance] * (
            min_distance <= 2
        ), text
        for match in row.matches:
            assert (
                distance(
                    notice.phrase, " ".join(plain_words(text[match.start : match.end]))
                )
                == min_distance
            )
            assert match.word == len(plain_words(text[: match.start]))


def test_labels_spans_and_scores(spark):
    texts = [
        "😀é CC-BY cc_by\nCC BY-SA",
        "GNU Genral Public Licence.",
        "acc by; cc bye; rights reserved",
    ]
    texts.append("All rights reserved. ALL RIGHTS RESERVED")
    rows = sorted(scan_licenses(make_corpus(spark, enumerate(texts))).collect())
    assert [row.labels for row in rows] == [
        ["cc-by", "cc-by-sa"],
        ["gpl"],
        [],
        ["reserved"],
    ]
    assert [row.score for row in rows] == pytest.approx([1, 20 / 22, 0, 1])
    actual = [
        [(match.word, text[match.start : match.end]) for match in row.matches]
        for text, row in zip(texts, rows)
    ]
    assert actual[0] == [(1, "CC-BY"), (3, "cc_by"), (5, "CC BY"), (5, "CC BY-SA")]
    assert actual[1:] == [
        [(1, "Genral Public Licence")],
        [],
        [(0, "All rights reserved"), (3, "ALL RIGHTS RESERVED")],
    ]


def test_scans_full_text_of_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text} Apache License")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(plain_words(text)), ["apache"] * bool(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        scan_licenses(make_corpus(spark, rows)).select("doc_id", "n_words", "labels"),
        expected,
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_notice_length_must_exceed_edit_limit():
    with pytest.raises(ValueError):
        LicenseNotice("short", "(c)", 1)
