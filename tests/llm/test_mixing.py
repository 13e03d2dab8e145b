from collections import Counter
from dataclasses import replace

import pytest

from cardsieve.llm.mixing import (
    WILDCARD,
    Recipe,
    compute_leaf_budgets,
    sample_mixture,
    build_mixture_schedule,
)
from tests.llm.support import (
    ConcurrentResults,
    blank_words,
    make_corpus,
    preserves_corpus_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

# Number of ten-word documents per (language, source).
DOC_COUNTS = {
    ("en", "big"): 300,
    ("en", "small"): 2,
    ("de", "big"): 5,
    ("en", "shelf"): 40,
    ("en", "spam"): 50,
}
LEAVES = [leaf for leaf, count in DOC_COUNTS.items() for _ in range(count)]
ROWS = [
    (doc_id, generate_text(doc_id, 10), *leaf) for doc_id, leaf in enumerate(LEAVES)
]
RECIPE = Recipe(
    weights={
        ("web",): 2,
        ("books",): 1,
        (WILDCARD, "de"): 5,
        ("web", "de"): 1,
        (WILDCARD, WILDCARD, "spam"): 0,
    },
    domains={"shelf": "books"},
    other_domain="web",
    total_tokens=1515,
    max_epochs=2,
)


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    docs = make_corpus(spark, ROWS)
    return ConcurrentResults(
        schedule=lambda: build_mixture_schedule(docs, RECIPE),
        rearranged=lambda: sample_mixture(
            make_corpus(shuffling_spark, ROWS[::-1]).repartition(5), RECIPE
        ),
        reseeded=lambda: build_mixture_schedule(docs, replace(RECIPE, seed=1)),
        odd=lambda: build_mixture_schedule(
            make_corpus(spark, make_edge_case_rows()),
            Recipe(corpus_share=9, max_epochs=3),
        ),
        empty=lambda: sample_mixture(make_corpus(spark, []), Recipe()),
        budgets=lambda: compute_leaf_budgets(docs, RECIPE),
        larger=lambda: compute_leaf_budgets(docs, replace(RECIPE, total_tokens=3000)),
        by_rows=lambda: compute_leaf_budgets(docs, Recipe(total_tokens=8, tokens="1")),
    )


def budgets(rows) -> dict:
    return {(row.lang, row.source): row.budget for row in rows}


def test_leaf_shortfall_is_redistributed_within_domain(results):
    assert budgets(results["budgets"]) == dict(zip(DOC_COUNTS, [870, 40, 100, 505, 0]))


def test_domain_shortfall_is_redistributed_across_domains(results):
    assert budgets(results["larger"]) == dict(zip(DOC_COUNTS, [2060, 40, 100, 800, 0]))


def test_supports_custom_token_count_expression(results):
    assert budgets(results["by_rows"]) == dict(zip(DOC_COUNTS, [1, 1, 4, 1, 1]))


def test_each_leaf_samples_full_epochs_then_partial_epoch(results):
    epoch_counts = Counter(
        (row.lang, row.source, row.epoch) for row in results["schedule"]
    )
    full_epochs = {
        (*leaf, epoch): DOC_COUNTS[leaf]
        for leaf in [("en", "small"), ("de", "big")]
        for epoch in (0, 1)
    }
    assert epoch_counts == full_epochs | {
        ("en", "big", 0): 87,
        ("en", "shelf", 0): 40,
        ("en", "shelf", 1): 11,
    }
    assert len({(row.doc_id, row.epoch) for row in results["schedule"]}) == len(
        results["schedule"]
    )
    assert (
        max(
            row.place
            for row in results["schedule"]
            if (row.lang, row.source) == ("en", "big")
        )
        < 0
    )


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, results):
    samples = {
        name: Counter(row.doc_id for row in results[name])
        for name in ("schedule", "rearranged", "reseeded")
    }
    assert samples["schedule"] == samples["rearranged"] != samples["reseeded"]
    assert preserves_corpus_columns(results["rearranged"], make_corpus(spark, []))


def test_handles_edge_case_rows_and_caps_budget_at_max_epochs(results):
    token_counts = [
        (doc_id, lang, source, len(blank_words(text)))
        for doc_id, text, lang, source in make_edge_case_rows()
    ]
    expected = [(*row, epoch) for row in token_counts if row[-1] for epoch in range(3)]
    assert_same_rows([(row.doc_id, *row[2:6]) for row in results["odd"]], expected)
    assert results["empty"] == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("web",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
