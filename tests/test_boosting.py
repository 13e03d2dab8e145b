"""Tests for gradient boosting: parity with MLlib and computational cost. All data is synthetic."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier

from cardsieve.models import boosting, curves, metrics, training, tuning
from cardsieve.models.model import MAX_BINS, FEATURES_COLUMN, FraudModel
from cardsieve.models.training import (
    Boosting,
    fit_boosted,
    fit_boosted_models,
    fit_with_curve,
    training_set,
)
from tests.support import assert_same_rows, pairwise_auc, to_tuples

FEATURES = ["x", "y", "level"]


def planted(spark, num_rows):
    random_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000003) / 1000003 AS {name}"
        for name in ("x", "y", "luck")
    ]
    return spark.range(num_rows).selectExpr(
        "id AS transaction_id",
        *random_exprs,
        "id % 7 - 3 AS level",
        "int(luck < 0.1 + 0.5 * x * y + 0.02 * level) AS is_fraud",
        "IF(id % 5 = 0, 'test', 'train') AS split",
    )


@pytest.fixture(scope="module")
def data(spark):
    return training_set(planted(spark, 4000), FEATURES)


@pytest.fixture(scope="module")
def large_data(spark):
    return training_set(planted(spark, 100_000), FEATURES)


def predict_probabilities(model, data):
    scored_df = model.with_probability(data.holdout).select("probability")
    return scored_df.toArrow()[0].to_numpy()


def count_jobs(spark, action):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@pytest.mark.parametrize("name", ["data", "large_data"])
def test_trees_match_mllib(request, monkeypatch, name):
    monkeypatch.setattr(boosting, "LINEAGE_ROUNDS", 3)
    data = request.getfixturevalue(name)
    params = Boosting(rounds=5, learning_rate=0.2, max_depth=4, num_leaves=12)
    estimator = GBTClassifier(
        featuresCol=FEATURES_COLUMN,
        labelCol="is_fraud",
        weightCol="weight",
        maxBins=MAX_BINS,
    )
    estimator.setParams(maxIter=5, stepSize=0.2, maxDepth=4, seed=params.seed)
    estimator.setMinWeightFractionPerNode(params.least_leaf_share(data.train_weight))
    expected = FraudModel.boosted(
        data.inputs, estimator.fit(data.rows.filter("NOT held_out"))
    )
    fitted = fit_boosted(data, params)
    assert fitted.shape() == expected.shape()
    np.testing.assert_allclose(
        predict_probabilities(fitted, data),
        predict_probabilities(expected, data),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        *(model.trees.featureImportances.toArray() for model in (fitted, expected))
    )


def test_search_trials_share_data_scans(spark, data):
    def count_search_jobs(num_trials):
        search_space = {"learning_rate": tuning.Between(0.01, 0.2)}
        base_params = Boosting(rounds=10, max_depth=4)
        return count_jobs(
            spark,
            lambda: tuning.random_search(
                data, search_space, num_trials, lambda _: {"one": 1}, "one", base_params
            ),
        )

    assert count_search_jobs(4) < 2 * count_search_jobs(1)


def test_fit_is_independent_of_model_batching_and_parallelism(large_data, monkeypatch):
    sampling_params = Boosting(
        rounds=3, max_depth=3, subsample=0.7, colsample_bytree=0.6
    )
    param_sets = [
        Boosting(rounds=4, max_depth=2, least_gain=10),
        sampling_params,
        replace(sampling_params, seed=-1, rounds=1),
    ]
    batch_models = fit_boosted_models(large_data, param_sets)
    assert [model.trees.getNumTrees for model in batch_models] == [1, 3, 1]
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(boosting, "MAX_DIRECT_TASKS", 1)
    single_model = fit_boosted(large_data, sampling_params)
    assert np.array_equal(
        predict_probabilities(single_model, large_data),
        predict_probabilities(batch_models[1], large_data),
    )


def test_subsampling_draws_individual_payments_from_weighted_rows(spark):
    df = spark.createDataFrame(
        [(1.0, 1, 250_000), (1.0, 0, 750_000)], "x double, is_fraud int, weight bigint"
    )
    model = fit_boosted(training_set(df, ["x"]), Boosting(rounds=1, subsample=0.6))
    probability = model.with_probability(df).first().probability
    assert 1e-9 < abs(np.log(probability / (1 - probability)) / 2 + 0.5) < 0.005


def test_auc_monitoring_does_not_retrain_trees(data, monkeypatch):
    trained_rounds = []

    def boost_spy(*args):
        for trees in boosting.boost(*args):
            trained_rounds.append(trees)
            yield trees

    monkeypatch.setattr(training, "boost", boost_spy)
    monkeypatch.setattr(curves, "BLOCK_ROUNDS", 4)
    curve = fit_with_curve(data, Boosting(learning_rate=0.3, max_depth=1, patience=1))
    assert 3 < curve.last_round <= len(trained_rounds) < curve.last_round + 4
    assert list(curves.auc_by_round(curve.last_model, data.holdout)) == curve.valid_auc


def test_bulk_scores_match_row_by_row_scores(spark):
    df = planted(spark, 500).selectExpr(
        "* EXCEPT (x, y)", "IF(x < 0.1, NULL, x) AS x", "IF(y < 0.1, NULL, y) AS y"
    )
    model = fit_boosted(
        training_set(df, FEATURES, ["level"], {"x": -1.0}),
        Boosting(rounds=3, max_depth=3),
    )
    for variant in (model, model.first_trees(spark, 2), replace(model, steps=())):
        assert_same_rows(
            variant.with_bulk_probability(df), variant.with_probability(df)
        )


def test_holdout_metrics_avoid_row_by_row_scoring(spark, data, monkeypatch):
    model = fit_boosted(data, Boosting(rounds=3, max_depth=3))
    holdout = (
        planted(spark, 4000)
        .filter("split = 'test'")
        .selectExpr("*", "double(transaction_id % 90) AS amount")
    )
    scored_df = model.with_probability(holdout)
    ranked = sorted(
        to_tuples(
            scored_df.selectExpr(
                "-probability", "transaction_id", "is_fraud", "is_fraud * amount"
            )
        )
    )
    detection_rates = np.sum(ranked[:40], axis=0) / np.sum(ranked, axis=0)
    auc = pairwise_auc(to_tuples(scored_df.select("probability", "is_fraud")))
    monkeypatch.setattr(model.trees, "transform", None)
    expected = {
        "roc_auc": auc,
        "fraud_detection_rate": detection_rates[2],
        "fraud_value_detection_rate": detection_rates[3],
    }
    assert metrics.holdout_metrics(model, holdout) == pytest.approx(expected)


def test_auc_curve_collapses_same_label_runs_and_stays_exact(spark, data, monkeypatch):
    model = fit_boosted(data, Boosting(rounds=8, learning_rate=0.5))
    original_auc = curves.area_under_roc
    ranked_counts = []
    df = (
        planted(spark, 4000)
        .filter("is_fraud = 0 OR luck < 0.005")
        .selectExpr("*", "level + 4 AS weight")
    )

    def auc_spy(staged_df, *args, **kwargs):
        ranked_counts.append(staged_df.filter("place = 7").count())
        return original_auc(staged_df, *args, **kwargs)

    monkeypatch.setattr(curves, "area_under_roc", auc_spy)
    monkeypatch.setattr(curves, "RANGE_ROWS", 500)
    monkeypatch.setattr(curves, "BORDER_SHARE", 0.1)
    aucs = list(curves.auc_by_round(model, df))
    scored_rows = model.with_margins(df, model.leaf_steps(spark)).collect()
    payments = [row for row in scored_rows for _ in range(row.weight)]
    expected = [
        pairwise_auc([(row.margins[round_idx], row.is_fraud) for row in payments])
        for round_idx in range(8)
    ]
    assert aucs == pytest.approx(expected, abs=1e-12)
    assert ranked_counts[0] <= 3 * sum(row.is_fraud for row in scored_rows) + 8
