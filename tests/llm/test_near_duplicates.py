import random

import numpy as np
import pytest

from cardsieve.llm.components import EDGE_SCHEMA, connected_components
from cardsieve.llm.linking import pairwise_intersection_sizes
from cardsieve.llm.minhash import Similarity, compute_signatures
from cardsieve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import support
from tests.llm.support import (
    ConcurrentResults,
    make_corpus,
    replace_random_words,
    preserves_corpus_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)

# Variants whose similarities straddle the threshold, a transitive chain, and pairs exactly at and below the threshold.
EDITED_VARIANTS = [
    replace_random_words(generate_text(1, 150), seed, 1 + seed % 6)
    for seed in range(150)
]
OVERLAPPING_TEXTS = [
    " ".join(generate_text(2, 400).split()[start : start + 100])
    for start in range(0, 300, 6)
]
BOUNDARY_TEXTS = [
    generate_text(3, 22),
    generate_text(3, 19),
    generate_text(4, 22),
    generate_text(4, 18),
]
SHORT_TEXTS = ["One", "one ", "one two", "ONE\ttwo", "two one", "É", "é"]
TEXTS = [
    *EDITED_VARIANTS,
    *OVERLAPPING_TEXTS,
    *BOUNDARY_TEXTS,
    *SHORT_TEXTS,
    *[generate_text(5, 30)] * 100,
    generate_text(9009, 70),
]
ROWS = [*enumerate(random.Random(0).sample(TEXTS, len(TEXTS))), *make_edge_case_rows()]


def brute_force_near_duplicates(width: int, threshold_pct: int) -> list[tuple]:
    sets = [
        support.shingle_set(support.blank_words(support.lower(row[1])), width)
        for row in ROWS
    ]
    roots = support.find_similarity_components(sets, threshold_pct)
    return [
        (row[0], len(shingles), ROWS[root][0], ROWS[root] == row)
        for row, shingles, root in zip(ROWS, sets, roots)
    ]


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    return ConcurrentResults(
        one_tile=lambda: find_near_duplicate_groups(
            make_corpus(spark, ROWS), STRICT_SIMILARITY
        ),
        many_tiles=lambda: find_near_duplicate_groups(
            make_corpus(shuffling_spark, ROWS), STRICT_SIMILARITY, chunk_weight=2000
        ),
        kept=lambda: drop_near_duplicates(make_corpus(spark, ROWS)),
        empty=lambda: drop_near_duplicates(make_corpus(spark, [])),
    )


@pytest.mark.parametrize("name", ["one_tile", "many_tiles"])
def test_groups_match_brute_force(results, name):
    assert_same_rows(results[name], brute_force_near_duplicates(3, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark, results):
    expected = {
        row[:2]
        for row, (*_, is_retained) in zip(ROWS, brute_force_near_duplicates(5, 80))
        if is_retained
    }
    assert_same_rows([row[:2] for row in results["kept"]], list(expected))
    assert (
        preserves_corpus_columns(results["kept"], make_corpus(spark, []))
        and results["empty"] == []
    )


@pytest.mark.parametrize("size", [10, 200])
def test_minhash_collision_rates_match_independent_hashes(size):
    num_pairs, num_exclusive = 2000, size // 10
    elements = np.random.default_rng(size).integers(
        2**64, size=(num_pairs, size), dtype=np.uint64
    )
    sizes = np.full(num_pairs, size - num_exclusive)
    matches = np.equal(
        *(
            compute_signatures(side.ravel(), sizes, 240, 42)
            for side in (elements[:, num_exclusive:], elements[:, :-num_exclusive])
        )
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.mean(axis=1).var() == pytest.approx(0.8 * 0.2 / 240, rel=0.2)
    assert matches.reshape(num_pairs, -1, 6).all(axis=2).mean() == pytest.approx(
        0.8**6, abs=0.01
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_false_negative_rate(threshold):
    bands, rows = Similarity(threshold=threshold).banding()
    assert bands * rows <= 256 and (1 - threshold**rows) ** bands <= 1e-6


def test_pairwise_intersection_sizes_across_multiple_blocks():
    sets = [
        np.unique(np.random.default_rng(seed).integers(5000, size=seed * 200))
        for seed in range(1, 12)
    ]
    expected = np.array(
        [[len(np.intersect1d(left, right)) for right in sets] for left in sets]
    )
    assert np.array_equal(
        np.triu(pairwise_intersection_sizes(sets), 1), np.triu(expected, 1)
    )


def test_connected_components_on_graph_too_large_for_one_task(shuffling_spark):
    node_ids = random.Random(1).sample(range(900), 900)
    path = [(n, n + 1) for n in range(299)]
    star = [(300, n) for n in range(301, 600)]
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in [*path, *star, *star, *((n, n + 150) for n in range(600, 750))]
    ]
    actual = dict(
        connected_components(
            shuffling_spark.createDataFrame(edges, EDGE_SCHEMA), task_links=40
        ).collect()
    )
    expected = support.find_connected_components(900, edges)
    assert len(set(actual.values())) == len(set(expected)) == 152
    assert all(expected[actual[node]] == expected[node] for node in range(900))
