"""Tests for the Kneser-Ney model against a reference implementation, and for the classifier on synthetic languages."""

import random
import re
from collections import Counter, defaultdict
from math import exp, log

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    sequence,
    transform,
    xxhash64,
)

from cardsieve.llm.kneser_ney import KneserNeyModel, discounts
from cardsieve.llm.quality_classifier import (
    Cutoffs,
    drop_high_perplexity,
    evaluate_perplexity,
    get_trusted_ids,
)
from tests.llm.support import (
    ConcurrentResults,
    make_corpus,
    preserves_corpus_columns,
    lower,
    make_edge_case_rows,
    runs,
)
from tests.support import assert_same_rows


def sentence(seed: int, language: str = "en", choices: int = 3, words: int = 40) -> str:
    """Generate text from a Markov chain with `choices` possible transitions per state."""
    rng = random.Random(seed)
    state = seed % 60
    tokens = []
    for _ in range(words):
        state = (7 * state + int(choices * rng.random() ** 2)) % 60
        tokens.append("the" if rng.random() < 0.1 else f"{language}{state}")
    return " ".join(tokens)


class ReferenceTrigramModel:
    def __init__(self, texts: list[str]):
        self.known = {word for text in texts for word in self.words(text)}
        counts_by_order = [
            Counter(ngram for text in texts for ngram in self.trigrams(text))
        ]
        for _ in range(2):
            counts_by_order.insert(
                0, Counter(ngram[1:] for ngram in counts_by_order[0])
            )
        self.discounts, self.after = [], defaultdict(dict)
        for counts in counts_by_order:
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts.append(
                [0, *(estimates if min(estimates) > 0 else [0.5, 1, 1.5])]
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.chances = {}

    @staticmethod
    def words(text: str | None) -> list[str]:
        return re.findall(r'[^\x20\x09-\x0D.,;:"()]+', lower(text))

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [
            word if word in self.known else "<unknown>" for word in self.words(text)
        ]
        return runs(["<s>", "<s>", *words, "</s>"], 3) if words else []

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        if ngram not in self.chances:
            next_counts = self.after[ngram[:-1]]
            order_discounts = self.discounts[len(ngram) - 1]
            prob = self.chance(ngram[1:])
            if next_counts:
                count = next_counts.get(ngram[-1], 0)
                backoff_mass = sum(
                    order_discounts[min(n, 3)] for n in next_counts.values()
                )
                prob = (
                    count - order_discounts[min(count, 3)] + backoff_mass * prob
                ) / sum(next_counts.values())
            self.chances[ngram] = prob
        return self.chances[ngram]

    def perplexity(self, text: str | None) -> float | None:
        ngrams = self.trigrams(text)
        probs = [self.chance(ngram) for ngram in ngrams]
        return exp(-sum(map(log, probs)) / len(ngrams)) if ngrams else None


TRAINING_TEXTS = [
    *(f"{sentence(seed)}, Rare{seed // 3} ({seed})." for seed in range(60)),
    None,
    "",
    sentence(1),
]
SCORING_ROWS = [
    *enumerate(
        [*TRAINING_TEXTS[:5], *map(sentence, range(100, 110)), *["the the " * 40] * 900]
    ),
    *make_edge_case_rows(),
]

CLEAN_ROWS = [(seed, sentence(seed), "en") for seed in range(200)]
CLEAN_ROWS += [
    (seed, sentence(seed, "de", choices=25), "de") for seed in range(200, 400)
]
SHUFFLED_ROWS = [
    (500 + n, " ".join(sorted(sentence(n).split())), "en") for n in range(10)
]
EXCESS_PUNCTUATION_ROWS = [
    (600 + n, sentence(n, "de").replace(" ", "!! "), "de") for n in range(10)
]
# Synthetic low-quality data: most of the English texts, plus many duplicates in a language with no trusted texts.
BULK_LOW_QUALITY_ROWS = [
    (1000 + n, " ".join(sorted(sentence(n).split())), "en") for n in range(300)
]
UNTRUSTED_ROWS = [(2000 + n, sentence(2000 + n), "fr") for n in range(20)]
DUPLICATE_ROWS = [(3000 + n, BULK_LOW_QUALITY_ROWS[0][1], "fr") for n in range(40)]
CUTOFFS = Cutoffs(corpus_quantile=0.5, trusted_quantile=1.0, held_out=0.3)


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    def fit_and_score(head_words, num_passes):
        docs = make_corpus(spark, SCORING_ROWS).select(
            "doc_id", "text", xxhash64("text").alias("text_hash")
        )
        model = KneserNeyModel.fit(
            make_corpus(spark, enumerate(TRAINING_TEXTS)), head_words
        )
        return docs.join(model.perplexities(docs, num_passes), "text_hash", "left")

    docs = make_corpus(
        shuffling_spark,
        [*CLEAN_ROWS, *SHUFFLED_ROWS, *EXCESS_PUNCTUATION_ROWS, *make_edge_case_rows()],
    )
    trusted_docs = docs.filter("doc_id < 400 AND doc_id % 4 > 0")
    noisy_docs = make_corpus(
        spark, [*CLEAN_ROWS, *BULK_LOW_QUALITY_ROWS, *UNTRUSTED_ROWS, *DUPLICATE_ROWS]
    )
    return ConcurrentResults(
        whole=lambda: fit_and_score(10_000, 1),
        small_head=lambda: fit_and_score(70, 2),
        no_head=lambda: fit_and_score(0, 1),
        verdicts=lambda: evaluate_perplexity(docs, trusted_docs, CUTOFFS),
        kept=lambda: drop_high_perplexity(docs, trusted_docs, CUTOFFS),
        flooded=lambda: evaluate_perplexity(
            noisy_docs, noisy_docs.filter("doc_id < 400 AND doc_id % 4 > 0"), CUTOFFS
        ),
        untrained=lambda: evaluate_perplexity(
            make_corpus(spark, make_edge_case_rows()), make_corpus(spark, [])
        ),
        empty=lambda: drop_high_perplexity(
            make_corpus(spark, []), make_corpus(spark, [])
        ),
    )


@pytest.mark.parametrize("name", ["whole", "small_head", "no_head"])
def test_perplexities_match_reference_model(results, name):
    model = ReferenceTrigramModel(TRAINING_TEXTS)
    assert len(model.known) > 70 and len(results[name]) == len(SCORING_ROWS)
    assert sum(
        model.chance(("the", "en7", word))
        for word in [*model.known, "<unknown>", "</s>"]
    ) == pytest.approx(1)
    for row in results[name]:
        expected = model.perplexity(row.text)
        assert row.perplexity == (
            None if expected is None else pytest.approx(expected, rel=1e-5)
        )


def test_large_vocabulary_retains_singleton_words(spark):
    words = transform(
        sequence(col("id") * 1000, col("id") * 1000 + 999),
        lambda n: concat(lit("w"), n),
    )
    model = KneserNeyModel.fit(
        spark.range(2200).select(array_join(words, " ").alias("text"))
    )
    # Synthetic inputs: trusted words in training order, the same words reversed, and out-of-vocabulary words.
    docs = make_corpus(
        spark, enumerate(["w5 w6 w7", "w7 w6 w5", "x5 x6 x7"])
    ).withColumn("text_hash", xxhash64("text"))
    scored_df = (
        docs.select("doc_id", "text_hash")
        .join(model.perplexities(docs, 1), "text_hash")
        .orderBy("doc_id")
    )
    in_order, out_of_order, out_of_vocab = (
        row.perplexity for row in scored_df.collect()
    )
    assert 100 * in_order < out_of_vocab
    p_word, p_unknown, p_end = (
        count / 2_202_200 + 1_100_001.5 / 2_202_200 / 2_200_002
        for count in (0.5, 0, 2198.5)
    )
    assert out_of_order == pytest.approx((p_word**3 * p_end / 2**5) ** -0.25, rel=1e-5)
    assert out_of_vocab == pytest.approx(
        (p_unknown**3 * p_end / 2**2) ** -0.25, rel=1e-5
    )


def test_long_text_perplexity_is_unchanged_by_duplicates_across_partitions(spark):
    text = sentence(7, choices=25, words=20_000)
    model = KneserNeyModel.fit(make_corpus(spark, enumerate(TRAINING_TEXTS)))
    (row,) = model.perplexities(
        spark.range(0, 5, 1, 5).select(lit(text).alias("text")), 1
    ).collect()
    assert row.perplexity == pytest.approx(
        ReferenceTrigramModel(TRAINING_TEXTS).perplexity(text), rel=1e-5
    )


def test_discounts_fall_back_to_defaults_for_degenerate_counts():
    assert discounts(np.array([100, 50, 20, 10])).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    assert (
        discounts(np.array([5, 0, 0, 0])).tolist()
        == discounts(np.array([9, 1, 90, 1])).tolist()
        == [0, 0.5, 1, 1.5]
    )


def test_drops_low_quality_and_keeps_unseen_clean_text_per_language(results):
    kept_ids = {row.doc_id for row in results["verdicts"] if row.kept}
    assert not kept_ids & {row[0] for row in SHUFFLED_ROWS + EXCESS_PUNCTUATION_ROWS}
    assert len(kept_ids & set(range(0, 400, 4))) >= 92
    cutoffs = {row.lang: row.cutoff for row in results["verdicts"]}
    assert cutoffs["de"] > 2 * cutoffs["en"] and cutoffs[None] is not None


def test_low_quality_text_does_not_shift_trusted_cutoff(results):
    baseline_cutoffs, noisy_cutoffs = (
        {row.lang: row.cutoff for row in results[name]}
        for name in ("verdicts", "flooded")
    )
    assert noisy_cutoffs["en"] == baseline_cutoffs["en"]
    assert not {row.doc_id for row in results["flooded"] if row.kept} & {
        row[0] for row in BULK_LOW_QUALITY_ROWS
    }


def test_cutoff_without_trusted_text_counts_duplicates_once(results):
    kept_ids = {
        row.doc_id for row in results["flooded"] if row.kept and row.lang == "fr"
    }
    assert len(kept_ids) > len(UNTRUSTED_ROWS) / 2 and not kept_ids & {
        row[0] for row in DUPLICATE_ROWS
    }


def test_texts_without_words_are_rejected(results):
    actual = [
        (row.perplexity, row.kept)
        for row in results["verdicts"]
        if row.doc_id in (9001, 9002, 9003)
    ]
    assert actual == [(None, False)] * 3


def test_filter_returns_passing_rows_and_preserves_columns(spark, results):
    assert_same_rows(
        [row[:1] for row in results["kept"]],
        [row[:1] for row in results["verdicts"] if row.kept],
    )
    assert (
        preserves_corpus_columns(results["kept"], make_corpus(spark, []))
        and results["empty"] == []
    )


def test_empty_trusted_set_keeps_all_texts_with_words(results):
    assert [
        row.doc_id
        for row in sorted(row for row in results["untrained"] if not row.kept)
    ] == [9001, 9002, 9003]


def test_trusted_ids_require_a_good_label_and_no_bad_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    assert_same_rows(
        get_trusted_ids(
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
        ),
        [(1,), (2,)],
    )
