"""Model tests on synthetic data where fraud is likely when x is high or the colour is red."""

import random
from dataclasses import asdict, replace
from math import ceil, exp, nan

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsieve.jobs.investigation import explain_model
from cardsieve.models import curves, tuning
from cardsieve.models.model import FEATURES_COLUMN
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.runs import Run
from cardsieve.models.training import (
    Boosting,
    Forest,
    fit_boosted,
    fit_forest,
    fit_with_curve,
    training_set,
    prepare_training_rows,
)
from tests.support import assert_same_rows, pairwise_auc, to_tuples

FEATURES = ["x", "noise", "colour"]
PARAMS = Boosting(rounds=6, learning_rate=0.2, num_leaves=15)


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = random.Random(4), []
    for transaction_id in range(3000):
        x = rng.random()
        colour = rng.choice(["red", *["green", "", " blue"] * 8])
        label = int(rng.random() < (0.35 if x > 0.9 or colour == "red" else 0.01))
        records.append(
            (
                transaction_id,
                x,
                rng.random(),
                colour,
                label,
                "test" if transaction_id % 3 == 0 else "train",
            )
        )
    edge_cases = [
        (-1, None, 0.5, "red", 1, "train"),
        (-2, nan, 0.5, "red", 1, "train"),
        (-3, 0.5, 0.5, None, 0, "test"),
    ]
    schema = "transaction_id int, x double, noise double, colour string, is_fraud int, split string"
    return spark.createDataFrame(
        [*records, *edge_cases, (-4, 0.5, 0.5, "unseen", None, "test")], schema
    ).cache()


@pytest.fixture(scope="module")
def data(rows):
    return training_set(rows, FEATURES)


@pytest.fixture(scope="module")
def boosted(data):
    return fit_boosted(data, PARAMS)


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows.filter("split = 'train'"), FEATURES, Forest(trees=20))


@pytest.fixture(params=["boosted", "forest"])
def model(request):
    return request.getfixturevalue(request.param)


def compute_split_auc(model, rows, split):
    scored_df = model.with_probability(
        prepare_training_rows(rows, FEATURES).filter(col("split") == split)
    )
    return pairwise_auc(to_tuples(scored_df.select("probability", "is_fraud")))


def test_model_ranks_rare_fraud_on_holdout(spark, model, rows):
    assert compute_split_auc(model, rows, "test") > 0.82
    importances = model.importances(spark).collect()
    assert importances[-1].feature == "noise" and sum(
        row.importance for row in importances
    ) == pytest.approx(1)


def test_rows_with_missing_features_are_kept_unscored(model, rows):
    scored_by_id = {
        row.transaction_id: row
        for row in model.score(rows.filter("transaction_id < 0")).collect()
    }
    for transaction_id in (-1, -2, -3):
        row = scored_by_id[transaction_id]
        assert (row.scorable, row.probability, row.score, row.prediction) == (
            False,
            None,
            None,
            None,
        )
    assert (
        scored_by_id[-4].scorable
        and scored_by_id[-4].score == 1000 * scored_by_id[-4].probability
    )


def test_missing_features_are_imputed_in_training_and_after_reload(workspace, rows):
    data = training_set(rows, FEATURES, defaults={"x": 0.95})
    assert data.train_weight == 2002
    workspace.models.register("planted", fit_boosted(data, replace(PARAMS, rounds=2)))
    model = workspace.models.load("planted")
    incomplete_df = rows.filter("transaction_id IN (-1, -2)")
    scored_df = model.score(incomplete_df)
    assert scored_df.filter("scorable AND x IS NULL").count() == 1
    assert_same_rows(
        scored_df.drop("x"),
        model.score(incomplete_df.withColumn("x", lit(0.95))).drop("x"),
    )


def test_score_rejects_schema_mismatch(model, rows):
    with pytest.raises(ValueError, match="lacks the feature columns x"):
        model.score(rows.drop("x"))
    with pytest.raises(ValueError, match="must be numeric"):
        model.score(rows.withColumn("x", lit("1")))


def test_registered_versions_match_fitted_model_scores(
    spark, workspace, boosted, forest, rows
):
    models = [forest, boosted, boosted.first_trees(spark, 2)]
    assert [
        workspace.models.register("planted", model).version for model in models
    ] == [1, 2, 3]
    for version, model in enumerate(models, 1):
        assert_same_rows(
            *(
                m.score(rows).drop("x")
                for m in (model, workspace.models.load("planted", version))
            )
        )
    for name, version in (("planted", 0), ("planted", 4), ("other", None)):
        with pytest.raises(LookupError):
            workspace.models.load(name, version)


def test_stage_is_pinned_to_version_until_next_promotion(workspace, boosted, forest):
    registry = workspace.models
    registry.register("planted", forest)
    with pytest.raises(LookupError, match="stage production"):
        registry.load("planted", "production")
    registry.promote("planted", "production")
    registry.register("planted", boosted)
    registry.promote("planted", "staging")
    assert [
        registry.load("planted", stage).kind for stage in ("production", "staging")
    ] == ["forest", "boosted"]
    for version_or_stage, expected_version in (("staging", 2), (1, 1)):
        registry.promote("planted", "production", version_or_stage)
        assert registry.describe("planted", "production").version == expected_version
    with pytest.raises(LookupError):
        registry.promote("planted", "production", 3)


def test_rollback_restores_previous_versions_and_persists_history(
    spark, workspace, forest
):
    registry = workspace.models
    for _ in range(3):
        registry.promote(
            "planted", "Production", registry.register("planted", forest).version
        )
    assert [registry.roll_back("planted", "Production").version for _ in range(2)] == [
        2,
        1,
    ]
    for stage in ("Production", "Staging"):
        with pytest.raises(LookupError, match="no previous holder"):
            registry.roll_back("planted", stage)
    history_df = (
        ModelRegistry(spark, registry.folder)
        .stage_history("planted")
        .select("action", "version")
    )
    assert to_tuples(history_df) == [
        ("promote", 1),
        ("promote", 2),
        ("promote", 3),
        ("roll back", 2),
        ("roll back", 1),
    ]
    assert registry.load("planted", 3).kind == "forest"


def test_trees_reach_max_depth_within_leaf_limit(workspace, boosted, rows):
    subsampled_model = fit_boosted(
        training_set(rows, FEATURES, for_subsampling=True),
        replace(PARAMS, subsample=0.6),
    )
    for model in (boosted, subsampled_model):
        shape = model.shape()
        assert (shape["fitted_trees"], shape["fitted_depth"]) == (
            PARAMS.rounds,
            PARAMS.max_depth,
        )
        assert 8 < shape["fitted_leaves"] <= PARAMS.num_leaves
    workspace.register_model("planted", boosted, Run("planted", asdict(PARAMS), {}))
    logged = workspace.runs.read().first().params
    assert (logged["fitted_depth"], logged["patience"], logged["least_gain"]) == (
        "6",
        "None",
        "None",
    )


def test_duplicates_become_weights_unless_subsampling(rows):
    duplicated_df = rows.selectExpr(
        "*", "explode(sequence(1, IF(transaction_id = 1, 2500, 1)))"
    )
    for expected_copies, for_subsampling in ((1, False), (2500, True)):
        data = training_set(duplicated_df, FEATURES, for_subsampling=for_subsampling)
        assert (data.train_weight, data.test_weight, data.row_count) == (
            4499,
            1000,
            2999 + expected_copies,
        )
        stats_df = data.rows.selectExpr("count(*)", "sum(weight)", "max(weight)")
        assert to_tuples(stats_df) == [
            (data.row_count, data.total_weight, 2500 // expected_copies)
        ]


def test_models_learn_high_cardinality_categorical_feature(spark, workspace):
    df = spark.range(6000).selectExpr(
        "string(id % 600) AS shop", "int(pmod(hash(id % 600), 2)) AS is_fraud"
    )
    for model in (
        fit_forest(df, ["shop"], Forest(trees=2)),
        fit_boosted(training_set(df, ["shop"]), PARAMS),
    ):
        workspace.models.register("shops", model)
        for candidate in (model, workspace.models.load("shops")):
            assert (
                pairwise_auc(
                    to_tuples(candidate.score(df).select("probability", "is_fraud"))
                )
                > 0.99
            )


def test_training_is_deterministic_across_cluster_sizes(spark, monkeypatch):
    def fit_and_dump_trees(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", cores)
        df = session.range(0, 60_000, 1, cores).selectExpr(
            "hash(id) AS x", "int(id % 9 = 0) AS is_fraud"
        )
        return [
            tree.toDebugString.partition("\n")[2]
            for tree in fit_forest(df, ["x"], Forest(2, 3)).trees.trees
        ]

    assert fit_and_dump_trees(2) == fit_and_dump_trees(24)


def test_training_requires_complete_labelled_rows(rows):
    for fit in (training_set, fit_forest):
        with pytest.raises(ValueError, match="no labelled rows"):
            fit(rows.filter("transaction_id < 0"), FEATURES)


@pytest.mark.parametrize("rule", [{"least_gain": 0.1}, {"patience": 3}])
def test_boosting_stops_early_on_noise(rows, rule):
    model = fit_boosted(
        training_set(rows, ["noise"]), Boosting(learning_rate=0.3, **rule)
    )
    assert model.trees.getNumTrees < 15


def test_early_stopping_preserves_holdout_auc_and_skips_later_blocks(
    data, rows, monkeypatch
):
    params = Boosting(rounds=35, learning_rate=0.2, max_depth=2)
    full_model = fit_boosted(data, params)
    original_auc = curves.area_under_roc
    calls = []
    monkeypatch.setattr(
        curves,
        "area_under_roc",
        lambda *args, **kwargs: calls.append(1) or original_auc(*args, **kwargs),
    )
    curve = curves.truncate_to_best_round(full_model, data.holdout, patience=5)
    assert len(calls) == ceil(curve.last_round / curves.BLOCK_ROUNDS) < 4
    for stopped_model in (
        curve.model,
        fit_boosted(data, replace(params, least_gain=0.1)),
    ):
        assert stopped_model.trees.getNumTrees < params.rounds
        assert (
            compute_split_auc(stopped_model, rows, "test")
            > compute_split_auc(full_model, rows, "test") - 0.01
        )


def test_learning_curve_matches_models_fitted_with_fewer_trees(data, rows, monkeypatch):
    monkeypatch.setattr(curves, "BLOCK_ROUNDS", 2)
    curve = fit_with_curve(data, replace(PARAMS, patience=2))
    train_auc = list(
        curves.auc_by_round(
            curve.last_model, data.rows.filter("NOT held_out").drop(FEATURES_COLUMN)
        )
    )
    assert len(train_auc) == curve.last_round
    for num_trees in {1, 3, curve.best_round}:
        refitted_model = fit_boosted(data, replace(PARAMS, rounds=num_trees))
        assert train_auc[num_trees - 1] == pytest.approx(
            compute_split_auc(refitted_model, rows, "train")
        )
        assert curve.valid_auc[num_trees - 1] == pytest.approx(
            compute_split_auc(refitted_model, rows, "test")
        )
    assert compute_split_auc(curve.model, rows, "test") == pytest.approx(
        max(curve.valid_auc)
    )


def test_final_margin_converts_to_probability(spark, boosted, rows):
    margins_df = boosted.with_margins(
        rows.dropna().limit(20), boosted.leaf_steps(spark)
    )
    for row in boosted.with_probability(margins_df).collect():
        assert 1 / (1 + exp(-2 * row.margins[-1])) == pytest.approx(row.probability)


@pytest.mark.parametrize(
    ("aucs", "expected"),
    [
        ([0.6, 0.7, 0.7, 0.6, 0.9], (2, 4)),
        ([0.6, 0.5, 0.7, 0.8], (4, 4)),
        ([None] * 5, (1, 3)),
        ([0.5], (1, 1)),
    ],
)
def test_early_stopping_finds_best_and_last_round(aucs, expected):
    best_round, auc_history = curves.apply_early_stopping(aucs, patience=2)
    assert (best_round, len(auc_history)) == expected


def test_sampled_params_are_distinct_and_within_search_space():
    samples = tuning.sample_params(tuning.CARD_SEARCH_SPACE, 25, Boosting())
    assert len(set(samples)) == 25 and samples == tuning.sample_params(
        tuning.CARD_SEARCH_SPACE, 25, Boosting()
    )
    assert all(
        0.01 <= params.learning_rate <= 0.2 and params.num_leaves in (15, 31, 63, 127)
        for params in samples
    )
    assert len(tuning.sample_params({"max_depth": [2, 3]}, 25, Boosting())) == 2


def test_best_trial_breaks_ties_by_lowest_number():
    trials = [
        tuning.Trial(number, Boosting(), {"auc": auc}, None)
        for number, auc in enumerate([None, 0.8, 0.8], 1)
    ]
    assert tuning.SearchResult(trials, [], "auc").best.number == 2


def test_run_log(workspace):
    assert workspace.runs.read().isEmpty()
    parent = Run("search", {"depth": 3}, {"auc": 0.75})
    workspace.runs.append(parent)
    workspace.runs.append(Run("trial", {}, {"auc": None}, parent.run_id))
    runs_df = (
        workspace.runs.read()
        .orderBy("recorded_at")
        .select("name", "parent_id", "params", "metrics")
    )
    assert runs_df.collect() == [
        ("search", None, {"depth": "3"}, {"auc": 0.75}),
        ("trial", parent.run_id, {}, {"auc": None}),
    ]


def test_contributions_and_base_value_sum_to_probability(model, rows):
    sample_df = rows.filter("transaction_id < 12")
    shap_df = explain_model(
        model, sample_df, prepare_training_rows(rows, FEATURES), background=20
    ).cache()
    totals_df = shap_df.groupBy("transaction_id").agg(
        F.sum("contribution") + F.max("base_value"), F.max("probability")
    )
    scored_df = model.score(sample_df).filter("scorable")
    assert_same_rows(
        totals_df,
        scored_df.selectExpr("transaction_id", "probability AS total", "probability"),
    )
