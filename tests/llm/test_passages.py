import random

import pytest

from cardsieve.llm.passages import drop_duplicate_passages, find_duplicate_passages
from tests.llm import support
from tests.llm.support import (
    ConcurrentResults,
    blank_words,
    make_corpus,
    replace_random_words,
    preserves_corpus_columns,
    lower,
    make_edge_case_rows,
    generate_text,
    runs,
)
from tests.support import assert_same_rows

PARAGRAPH = generate_text(1, 48)
PASSAGE = generate_text(2, 50)
ROWS = [
    (
        1,
        f"Title\n{PARAGRAPH}\n{generate_text(3, 200)} {PASSAGE} {generate_text(4, 200)}",
    ),
    (2, f"Héad\n{PARAGRAPH.upper()} more\ntail\n"),
    (3, f"{generate_text(5, 90)} {PASSAGE} {generate_text(6, 90)}"),
    (4, "start " + PASSAGE.replace(" ", "\n") + " end"),
    (5, f"{generate_text(7, 90)} {generate_text(2, 49)} {generate_text(8, 90)}"),
    (6, f"{generate_text(9, 60)}\n{generate_text(9, 60)}"),
    (7, replace_random_words(PARAGRAPH, 1, 8)),
    (8, PASSAGE),
    (9, f"{PASSAGE}\n{PARAGRAPH}\nrest\n{PASSAGE} "),
    (10, "same " * 80),
    (11, "other " + "same " * 51),
    *(
        (20 + n, replace_random_words(generate_text(10, 90), n, 1 + n % 3))
        for n in range(40)
    ),
    *(
        (
            100 + n,
            f"{generate_text(100 + n, random.Random(n).randrange(80))} {generate_text(11 + n // 2, 50 + n)}",
        )
        for n in range(40)
    ),
    (200, generate_text(9009, 70)),
    *make_edge_case_rows(),
]

LINES = [generate_text(300 + n, 16) for n in range(8)]
SHORT_LINES = [
    LINES,
    [f"{line} edit" if i % 2 else line for i, line in enumerate(LINES)],
    [
        generate_text(310, 9),
        *LINES[1:3],
        generate_text(311, 9),
        *LINES[3:6],
        generate_text(312, 9),
    ],
    [generate_text(313, 40), LINES[0], generate_text(314, 40)],
    [generate_text(315, 20), generate_text(316, 20), generate_text(317, 5)],
    [
        generate_text(318, 12),
        generate_text(315, 20),
        generate_text(316, 20),
        generate_text(317, 5),
        generate_text(319, 12),
    ],
    generate_text(320, 35).split(),
    f"{generate_text(321, 70)} {generate_text(320, 35)} {generate_text(322, 70)}".split(),
]


def brute_force_removed_words() -> list[set[int]]:
    """Return the word positions removed from each row. Assumes ``ROWS`` is sorted by id."""
    removed = [set() for _ in ROWS]
    first_seen = {}
    paragraphs = []
    for row_index, row in enumerate(ROWS):
        for start, ngram in enumerate(runs(blank_words(lower(row[1])), 50)):
            if first_seen.setdefault(ngram, row) != row:
                removed[row_index].update(range(start, start + 50))
        start = 0
        for words in map(blank_words, lower(row[1]).split("\n")):
            if len(words) >= 30:
                paragraphs.append(
                    (
                        row_index,
                        range(start, start + len(words)),
                        support.shingle_set(words, 5),
                    )
                )
            start += len(words)
    for (row_index, positions, _), root in zip(
        paragraphs, support.find_similarity_components([p[2] for p in paragraphs], 80)
    ):
        if ROWS[paragraphs[root][0]] != ROWS[row_index]:
            removed[row_index].update(positions)
    return removed


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    return ConcurrentResults(
        report=lambda: find_duplicate_passages(make_corpus(shuffling_spark, ROWS)),
        rewritten=lambda: drop_duplicate_passages(make_corpus(spark, ROWS)),
        short_lines=lambda: find_duplicate_passages(
            make_corpus(spark, enumerate(map("\n".join, SHORT_LINES)))
        ),
        empty=lambda: drop_duplicate_passages(make_corpus(spark, [])),
    )


def test_passage_dedup_matches_brute_force(results):
    expected = []
    for row, removed in zip(ROWS, brute_force_removed_words()):
        retained_words = [
            word for pos, word in enumerate(blank_words(row[1])) if pos not in removed
        ]
        expected.append(
            (
                row[0],
                len(retained_words) + len(removed),
                len(removed),
                sorted(removed),
                retained_words,
            )
        )
    actual = [
        (
            *row[:3],
            [pos for span in row.removed for pos in range(*span)],
            blank_words(row.text),
        )
        for row in results["report"]
    ]
    assert_same_rows(actual, expected)


def test_preserves_formatting_of_retained_text(results):
    texts = {row.doc_id: row.text for row in results["report"]}
    originals = {row[0]: row[1] for row in ROWS}
    assert [texts[doc_id] for doc_id in (2, 4, 8, 9, None)] == [
        "Héad\ntail\n",
        "start\nend",
        "",
        "rest",
        "",
    ]
    assert texts[3] == f"{generate_text(5, 90)} {generate_text(6, 90)}"
    assert all(
        texts[doc_id] == originals[doc_id]
        for doc_id in (1, 5, 6, 7, 9001, 9002, 9003, 9004, 9005, 9006)
    )


def test_removes_near_duplicate_made_of_short_lines(results):
    texts = {row.doc_id: row.text for row in results["short_lines"]}
    assert [texts[0], texts[1]] == ["\n".join(LINES), ""]


def test_removes_duplicate_short_lines_at_any_offset_and_keeps_adjacent_lines(results):
    retained_lines = {
        row.doc_id: row.text.split("\n") for row in results["short_lines"]
    }
    assert retained_lines[2] == [
        generate_text(310, 9),
        generate_text(311, 9),
        generate_text(312, 9),
    ]
    assert retained_lines[5] == [generate_text(318, 12), generate_text(319, 12)]
    assert (
        retained_lines[7]
        == f"{generate_text(321, 70)} {generate_text(322, 70)}".split()
    )
    assert all(retained_lines[doc_id] == SHORT_LINES[doc_id] for doc_id in (3, 4, 6))


def test_drop_duplicate_passages_preserves_columns(spark, results):
    assert_same_rows(
        [row[:2] for row in results["rewritten"]],
        [(row.doc_id, row.text) for row in results["report"]],
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in results["rewritten"]
    )
    assert (
        preserves_corpus_columns(results["rewritten"], make_corpus(spark, []))
        and results["empty"] == []
    )
