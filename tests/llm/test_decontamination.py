import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.decontamination import (
    Overlap,
    measure_contamination,
    drop_contaminated,
)
from cardsieve.llm.wu_manber import WuManber
from tests.llm.support import (
    ConcurrentResults,
    make_corpus,
    preserves_corpus_columns,
    make_edge_case_rows,
    plain_words,
    generate_text,
    runs,
)
from tests.support import assert_same_rows

QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"{generate_text(1, 14)} and so on"),
    (2, "Two words"),
    (2, "Two words"),
    (3, "ÉÉ"),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(None, generate_text(2, 13)), (5, None), (6, "")]
ROWS = [
    (1, QUESTION.upper().replace(" ", ",\n")),
    (2, f"{generate_text(3, 247)} {generate_text(1, 13)}"),
    (3, f"{generate_text(3, 248)} {generate_text(1, 13)}"),
    (4, f"{generate_text(1, 12)} two"),
    (5, "words éé"),
    (6, "two_words two words, ÉÉ"),
    (7, generate_text(2, 13)),
    *make_edge_case_rows(),
]


def searched(text: str | None) -> tuple:
    words = plain_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        if width := min(13, len(plain_words(item_text))):
            item_ngrams = set(runs(plain_words(item_text), width))
            for start in (
                start
                for start, ngram in enumerate(runs(words, width))
                if ngram in item_ngrams
            ):
                hits.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(map(str, item_ids - {None})),
        len(hits) > 0 and 20 * len(hits) >= len(words),
    )


@pytest.fixture(scope="module")
def results(spark):
    docs = make_corpus(spark, ROWS)
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    return ConcurrentResults(
        whole=lambda: measure_contamination(docs, benchmark),
        in_parts=lambda: measure_contamination(docs, benchmark, Overlap(part_bytes=80)),
        kept=lambda: drop_contaminated(docs, benchmark),
        no_items=lambda: measure_contamination(docs, benchmark.limit(0)),
        empty=lambda: drop_contaminated(make_corpus(spark, []), benchmark),
    )


@pytest.mark.parametrize("name", ["whole", "in_parts"])
def test_contamination_matches_brute_force(results, name):
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in results[name]
    ]
    assert_same_rows(actual, [(row[0], *searched(row[1])) for row in ROWS])
    assert {row.doc_id for row in results[name] if row.contaminated} == {1, 2, 6, 7}


def test_keeps_clean_rows_and_preserves_columns(spark, results):
    assert_same_rows(
        [row[:2] for row in results["kept"]],
        [row[:2] for row in ROWS if row[0] not in (1, 2, 6, 7)],
    )
    assert preserves_corpus_columns(results["kept"], make_corpus(spark, []))


def test_empty_tables(results):
    assert results["empty"] == [] and [row.n_hit for row in results["no_items"]] == [
        0
    ] * len(ROWS)


@given(st.integers(0, 1500), st.integers(1, 9), st.integers(1, 4), st.integers(0, 99))
@settings(deadline=None)
def test_wu_manber_finds_all_matches(text_length, pattern_length, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=text_length)
    patterns = rng.integers(alphabet_size, size=(5, pattern_length))
    pattern_tuples = list(map(tuple, patterns.tolist()))
    ngrams = enumerate(runs(text.tolist(), pattern_length))
    expected = [
        (start, i)
        for start, ngram in ngrams
        for i, pattern in enumerate(pattern_tuples)
        if ngram == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(text).tolist())) == expected


def test_wu_manber_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=(500, 13)))
    assert (
        matcher.shifts.mean() > 9
        and len(matcher.stops(rng.integers(1000, size=100_000))) < 1000
    )
