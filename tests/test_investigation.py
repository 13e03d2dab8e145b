from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.jobs.investigation import build_case_files
from cardsieve.operators import kdtree, shapley
from cardsieve.operators.cases import CASE_FEATURES
from cardsieve.operators.neighbors import with_neighbors
from cardsieve.operators.projection import fit_pca
from cardsieve.sources.tables import load
from tests.support import assert_same_rows, to_tuples


@settings(deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(1, 700),
    width=st.integers(1, 4),
    count=st.integers(1, 30),
    values=st.sampled_from([2, 10, 10**6]),
)
def test_local_knn_search_matches_brute_force(seed, size, width, count, values):
    rng = np.random.default_rng(seed)
    points = rng.integers(values, size=(size, width)).astype(float)
    query_points = rng.integers(-values, 2 * values, size=(20, width)).astype(float)
    radii = rng.choice([0, 1, values / 2, np.inf], 20)
    expected = [
        (query_index, point_index, distance)
        for query_index, distances in enumerate(
            kdtree.length(points - query_points[:, None])
        )
        for distance, point_index in sorted(zip(distances, range(size)))[:count]
        if distance <= radii[query_index]
    ]
    assert (
        list(zip(*kdtree.find_nearest_neighbors(points, query_points, radii, count)))
        == expected
    )


def test_cells_stay_balanced_when_most_points_share_a_coordinate():
    points = np.random.default_rng(0).normal(size=(40_000, 3))
    points[:, 0] = np.where(points[:, 0] > 1, 1e6 * points[:, 0], 0)
    tree = kdtree.SplitTree(5)
    tree.fit(points[:2000])
    assert np.bincount(tree.home(points)).max() < 2 * len(points) / 32


def test_neighbors_across_many_cells_match_brute_force(shuffling_spark):
    rng = np.random.default_rng(1)
    points = np.concatenate(
        [
            rng.integers(6, size=(300, 2)),
            rng.normal(size=(300, 2)),
            np.zeros((300, 2)),
            [[1e6, -1e6]],
        ]
    )
    ids = [
        f"{'😀～'[number % 2]}{number:04d}" for number in rng.permutation(len(points))
    ]
    rows = [(key, *point) for key, point in zip(ids, points.tolist())]
    schema = "transaction_id string, x double, y double"
    df = shuffling_spark.createDataFrame([*rows, ("incomplete", 0.0, None)], schema)
    expected = {
        key: sorted(pair for pair in zip(distances.tolist(), ids) if pair[1] != key)[:7]
        for key, distances in zip(ids, kdtree.length(points - points[:, None]))
    }
    result_rows = with_neighbors(df, df, ["x", "y"], count=7, cell_rows=10).collect()
    assert {row.transaction_id: row.neighbors for row in result_rows} == expected | {
        "incomplete": []
    }


def test_approximate_search_has_high_recall_with_small_cells(spark):
    points = np.random.default_rng(2).normal(size=(1500, 3))
    df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points.tolist())],
        ["transaction_id", *"xyz"],
    )
    kth_distances = np.sort(kdtree.length(points - points[:, None]), axis=1)[:, 10]
    result_rows = with_neighbors(df, df, list("xyz"), slack=0.5, cell_rows=50).collect()
    is_true_neighbor = [
        neighbor.distance <= kth_distances[row.transaction_id]
        for row in result_rows
        for neighbor in row.neighbors
    ]
    assert (
        len(is_true_neighbor) == 10 * len(points) and np.mean(is_true_neighbor) > 0.95
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_table_returns_all_other_rows_as_neighbors(spark, size):
    df = spark.range(size).selectExpr("id AS transaction_id", "id AS x")
    assert [len(row.neighbors) for row in with_neighbors(df, df, ["x"]).collect()] == [
        size - 1
    ] * size


def test_pca_projects_single_row_to_zeros(spark):
    df = spark.createDataFrame([(3.0, 4.0)], "x double, y double")
    assert to_tuples(fit_pca(df, ["x", "y"]).project(df)) == [(3.0, 4.0, 0.0, 0.0)]


def test_shapley_values_average_marginal_contributions_over_all_permutations(spark):
    background = [[0.0, 1.0, 2.0], [3.0, -1.0, 0.5]]
    instance = [2.0, 5.0, -4.0]

    def evaluate_coalition(coalition):
        masked_rows = [
            [instance[i] if i in coalition else row[i] for i in range(3)]
            for row in background
        ]
        return np.mean([a * b * c + max(a, c) for a, b, c in masked_rows])

    feature_orders = list(permutations(range(3)))
    shapley_values = [
        np.mean(
            [
                evaluate_coalition(order[: order.index(i) + 1])
                - evaluate_coalition(order[: order.index(i)])
                for order in feature_orders
            ]
        )
        for i in range(3)
    ]
    ranks = np.argsort(np.argsort(-np.abs(shapley_values))) + 1
    df = spark.createDataFrame(
        [("t", *instance), ("incomplete", 1.0, None, 1.0)],
        ["transaction_id", "a", "b", "c"],
    )
    scorer = shapley.formula_scorer("a * b * c + greatest(a, c)")
    contributions_df = shapley.contributions(df, ["a", "b", "c"], scorer, background)
    assert_same_rows(
        contributions_df,
        [
            ("t", *entry, evaluate_coalition(range(3)), evaluate_coalition([]))
            for entry in zip("abc", instance, shapley_values, ranks)
        ],
    )


def test_shapley_values_for_many_features_require_sampled_permutations(spark):
    feature_names = [f"x{i}" for i in range(18)]
    df = spark.range(1).selectExpr(
        "id AS transaction_id", *[f"3 AS {name}" for name in feature_names]
    )
    scorer = shapley.formula_scorer(
        " + ".join(f"{weight} * {name}" for weight, name in enumerate(feature_names))
    )
    with pytest.raises(ValueError, match="pass orderings"):
        shapley.contributions(df, feature_names, scorer, [[1.0] * 18])
    contributions_df = shapley.contributions(
        df, feature_names, scorer, [[1.0] * 18], orderings=4
    )
    assert_same_rows(
        contributions_df.select("feature", "contribution"),
        [(name, 2.0 * weight) for weight, name in enumerate(feature_names)],
    )


def test_case_files_cover_exactly_the_selected_payments(spark, data_dir, tmp_path):
    payments_df = load(spark, data_dir, "case_transactions")
    selected_df = (
        payments_df.dropna()
        .filter("NOT under_review")
        .orderBy("transaction_id")
        .limit(2)
    )
    scorer = shapley.formula_scorer("feature1")
    case_files = build_case_files(
        selected_df,
        payments_df,
        load(spark, data_dir, "cardholders"),
        scorer,
        str(tmp_path),
    )
    rows_per_payment = {
        "cases": 1,
        "baselines": len(CASE_FEATURES),
        "contributions": len(CASE_FEATURES),
        "coordinates": 11,
    }
    for name, row_count in rows_per_payment.items():
        assert_same_rows(
            case_files[name].groupBy("transaction_id").count(),
            [(row[0], row_count) for row in to_tuples(selected_df)],
        )
    assert {
        row.feature
        for row in case_files["contributions"].filter("contribution != 0").collect()
    } == {"feature1"}
