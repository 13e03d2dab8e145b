import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardsieve.llm import sketches
from cardsieve.llm.quality_rules import (
    filter_by_quality_rules,
    compute_text_metrics,
    evaluate_quality_rules,
    build_metric_sketches,
)
from tests.llm.support import (
    ConcurrentResults,
    blank_words,
    make_corpus,
    preserves_corpus_columns,
    make_edge_case_rows,
    generate_text,
    runs,
)
from tests.support import assert_same_rows, get_physical_plan


def code(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "|| ")


BASELINE_ROWS = [(n, generate_text(n, 80), "en", "news") for n in range(100)] + [
    (n, code(n), "en", "code") for n in range(100, 132)
]
RULE_TEST_CASES = {
    200: (code(200), "news", "word_length,symbols"),
    201: (code(201), "code", ""),
    202: (code(202), "tiny", "word_length,symbols"),
    203: (generate_text(203, 80, 90).replace("w", "WWW"), "news", "capitals"),
    204: (generate_text(204, 80) + "\nhome" * 9, "news", "duplicate_lines"),
    205: (
        f"{generate_text(205, 60)} {generate_text(1, 20)} {generate_text(1, 20)}",
        "news",
        "repeated_words",
    ),
}
NOISE_ROWS = [
    (300 + n, "".join(random.Random(n).choices("aab é#<\n\n  \x0b", k=n * 9)), "xx")
    for n in range(60)
]
ROWS = [
    *BASELINE_ROWS,
    *(
        (doc_id, text, "en", source)
        for doc_id, (text, source, _) in RULE_TEST_CASES.items()
    ),
    *NOISE_ROWS,
    *make_edge_case_rows(),
]


def compute_expected_stats(text: str | None) -> tuple:
    words = blank_words(text)
    lines = [line for line in (text or "").split("\n") if blank_words(line)]
    trigram_counts = Counter(runs(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(runs(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    docs = make_corpus(shuffling_spark, ROWS)
    previous_sketches = build_metric_sketches(
        compute_text_metrics(make_corpus(spark, BASELINE_ROWS))
    )
    return ConcurrentResults(
        verdicts=lambda: evaluate_quality_rules(docs),
        kept=lambda: filter_by_quality_rules(docs),
        alone=lambda: evaluate_quality_rules(
            make_corpus(spark, [(1, code(1), "en", "news")])
        ),
        merged=lambda: evaluate_quality_rules(
            make_corpus(spark, [(1, code(1), "en", "news")]), earlier=previous_sketches
        ),
        empty=lambda: filter_by_quality_rules(make_corpus(spark, [])),
    )


def test_counts_match_python_reference(results):
    assert_same_rows(
        [row[:7] for row in results["verdicts"]],
        [(row[0], *compute_expected_stats(row[1])) for row in ROWS],
    )
    assert not any(row.kept and row.base_failed for row in results["verdicts"])


def test_rules_use_per_source_thresholds(results):
    rows_by_id = {row.doc_id: row for row in results["verdicts"]}
    assert all(rows_by_id[row[0]].kept for row in BASELINE_ROWS)
    for doc_id, (_, source, expected_failures) in RULE_TEST_CASES.items():
        if source != "tiny":
            assert (rows_by_id[doc_id].failed_rules, rows_by_id[doc_id].kept) == (
                expected_failures,
                not expected_failures,
            )


def test_small_source_falls_back_to_language_thresholds(spark):
    result_df = evaluate_quality_rules(
        make_corpus(
            spark, [*BASELINE_ROWS[:40], (202, RULE_TEST_CASES[202][0], "en", "tiny")]
        )
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id", "failed_rules"),
        [(202, RULE_TEST_CASES[202][2])],
    )


def test_sketches_from_previous_batches_affect_thresholds(results):
    assert [row.kept for row in results["alone"] + results["merged"]] == [True, False]


def test_filter_returns_passing_rows_and_preserves_columns(spark, results):
    assert_same_rows(
        [row[:1] for row in results["kept"]],
        [row[:1] for row in results["verdicts"] if row.kept],
    )
    assert (
        preserves_corpus_columns(results["kept"], make_corpus(spark, []))
        and results["empty"] == []
    )


def test_merged_sketches_preserve_relative_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 4, 2700).tolist()
    df = spark.createDataFrame(
        [("g", n % 7, value) for n, value in enumerate([*values, None])],
        ["g", "part", "v"],
    )
    merged = sketches.merge(sketches.build_sketch(df, ["g", "part"], col("v")), ["g"])
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99, "top": 1.0}
    estimates = sketches.estimate_quantiles(merged, ["g"], quantiles).first()
    assert estimates.n == len(values)
    for name, quantile in quantiles.items():
        exact = np.quantile(values, quantile, method="inverted_cdf")
        assert (
            exact
            <= estimates[name]
            <= max(exact, sketches.EPSILON) * sketches.BUCKET_GROWTH_FACTOR
        )


def test_plan_splits_text_once_without_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert (
        plan.count("array_remove(split(") == plan.count("sort_array(") == 1
        and "Python" not in plan
    )
