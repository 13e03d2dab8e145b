"""End-to-end tests of training job reports, run logging and model registration, using small ensembles."""

import uuid
from datetime import date
from functools import partial
from math import ceil

import pytest

from cardsieve.jobs import card_model, training
from cardsieve.jobs.features import publish_card_features, publish_customer_features
from cardsieve.jobs.labels import write_label_versions
from cardsieve.models.training import Boosting, Forest, prepare_training_rows
from cardsieve.operators.card_features import MODEL_FEATURES, filter_complete_payments
from cardsieve.operators.cases import CASE_FEATURES
from cardsieve.sources.tables import load
from cardsieve.sources.text import read_csv
from cardsieve.workspace import Workspace
from tests.support import assert_same_rows, pairwise_auc, to_tuples

FAST_BOOSTING_PARAMS = Boosting(rounds=4)


@pytest.fixture(params=[False, True], ids=["standard", "awkward"])
def awkward(request):
    """Whether to use the edge-case tables. Their labels are random, so metrics must be consistent but may be poor."""
    return request.param


@pytest.fixture
def table(awkward, spark, shuffling_spark, data_dir, awkward_dir):
    return (
        partial(load, shuffling_spark, awkward_dir)
        if awkward
        else partial(load, spark, data_dir)
    )


@pytest.fixture
def workspace(table, tmp_path):
    return Workspace(
        table("cities").sparkSession, str(tmp_path), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def card_payments(workspace, table):
    payments = table("card_transactions")
    publish_card_features(workspace, payments)
    return payments


@pytest.fixture
def cases(table):
    return table("case_transactions")


def test_train_shop_forest(workspace, table):
    scored = training.train_shop_forest(workspace, table("web_transactions")).collect()
    (run,) = workspace.runs.read().collect()
    correct_count = sum(row.prediction == row.is_fraud for row in scored)
    assert run.metrics["training_accuracy"] == pytest.approx(
        correct_count / len(scored)
    )
    assert abs(sum(row.probability - row.is_fraud for row in scored)) < 0.01 * len(
        scored
    )
    assert pairwise_auc([(row.probability, row.is_fraud) for row in scored]) > 0.65
    assert (run.params["trees"], workspace.models.describe("shop_forest").run_id) == (
        "50",
        run.run_id,
    )


def test_train_card_booster(workspace, card_payments, awkward):
    result = card_model.train_card_booster(
        workspace, card_payments, params=FAST_BOOSTING_PARAMS
    )
    scored = result.model.score(
        workspace.features.attach(result.payments, {"card_features": MODEL_FEATURES})
    )
    card_features = workspace.features.read("card_features")
    scored_by_lookup = result.model.with_looked_up_probability(
        result.payments, card_features, "card_number"
    )
    assert_same_rows(
        *(
            df.select("transaction_id", "probability")
            for df in (scored, scored_by_lookup)
        )
    )
    labelled = filter_complete_payments(card_payments).filter("is_fraud IS NOT NULL")
    assert_same_rows(
        *(df.select("transaction_id", "is_fraud") for df in (scored, labelled))
    )
    auc = pairwise_auc(
        to_tuples(scored.filter("split = 'test'").select("probability", "is_fraud"))
    )
    assert awkward or auc > 0.7
    assert workspace.runs.read().first().metrics["test_auc"] == pytest.approx(auc)
    accuracy = (
        scored.filter("split = 'test'")
        .selectExpr("avg(int(prediction = is_fraud))")
        .first()[0]
    )
    assert result.metrics["test_accuracy"] == pytest.approx(accuracy)
    unlabelled_cards = card_features.filter("fraud_ratio IS NULL")
    assert {
        row.scorable
        for row in workspace.models.load("card_model").score(unlabelled_cards).collect()
    } == {True}


def test_tune_card_booster(spark, workspace, card_payments):
    trials = card_model.tune_card_booster(
        workspace, card_payments, trials=3, base=FAST_BOOSTING_PARAMS
    ).collect()
    ranked_trials = sorted(trials, key=lambda trial: (-trial.val_auc, trial.trial_no))
    assert [trial.is_best for trial in ranked_trials] == [True, False, False]
    exported = read_csv(spark, workspace.path("reports/card_model_trials")).collect()
    assert [int(row.trial_no) for row in exported] == [
        trial.trial_no for trial in ranked_trials
    ]
    parent_run, *child_runs = sorted(
        workspace.runs.read().collect(), key=lambda run: run.parent_id is not None
    )
    assert [run.parent_id for run in child_runs] == [
        workspace.models.describe("card_model").run_id
    ] * 3
    assert parent_run.metrics["val_auc"] == ranked_trials[0].val_auc
    assert int(parent_run.params["num_leaves"]) == ranked_trials[0].num_leaves


def test_tune_customer_booster(workspace, table):
    payments = table("daily_transactions")
    report = training.tune_customer_booster(
        workspace, payments, date(2025, 4, 29), 0.1, trials=2, base=FAST_BOOSTING_PARAMS
    )
    best_trial = max(
        sorted(report["trials"].collect()),
        key=lambda trial: trial.fraud_value_detection_rate,
    )
    refit = workspace.runs.read().filter("name = 'refit'").first()
    assert best_trial.is_best and refit.metrics == pytest.approx(
        {name: best_trial[name] for name in refit.metrics}
    )
    assert workspace.models.describe("customer_model").run_id == refit.run_id
    assert (
        sum(row.tx_count for row in report["labels"].collect()) == best_trial.input_rows
    )
    assert (
        len({row.feature for row in report["importances"].collect()} - {"amount"}) == 6
    )


def test_train_with_learning_curve(workspace, cases):
    curve = training.train_with_learning_curve(
        workspace, cases, CASE_FEATURES, "cases", FAST_BOOSTING_PARAMS
    ).collect()
    best_point = max(curve, key=lambda point: point.valid_auc)
    assert [point for point in curve if point.is_best] == [best_point]
    assert best_point.input_rows == prepare_training_rows(cases, CASE_FEATURES).count()
    assert workspace.models.load("cases").trees.getNumTrees == best_point.round_no
    assert (
        workspace.runs.read().filter("parent_id IS NOT NULL").count()
        == len(curve)
        == FAST_BOOSTING_PARAMS.rounds
    )


def test_score_table_by_model_name(workspace, cases):
    training.train_booster(
        workspace, cases, CASE_FEATURES, "cases", FAST_BOOSTING_PARAMS
    )
    scored = training.score_table(workspace, cases, "cases", "scored")
    assert_same_rows(scored.select(*cases.columns), cases)
    assert (
        scored.filter("scorable").count()
        == cases.dropna(subset=list(CASE_FEATURES)).count()
    )
    assert workspace.table("scored").describe().notes == {
        "model": "cases",
        "model_version": 1,
    }


def test_run_champion_challenger(workspace, cases):
    report = training.run_champion_challenger(
        workspace, cases, CASE_FEATURES, "cases", Forest(10), FAST_BOOSTING_PARAMS
    )
    champion, challenger = report.collect()
    label_counts = [
        row["count"]
        for row in prepare_training_rows(cases, CASE_FEATURES)
        .groupBy("is_fraud")
        .count()
        .collect()
    ]
    holdout_count = sum(ceil(3 * count / 10) for count in label_counts)
    assert (
        champion[1:3]
        == challenger[1:3]
        == (sum(label_counts) - holdout_count, holdout_count)
    )
    challenger_wins = (
        challenger.fraud_value_detection_rate > champion.fraud_value_detection_rate
    )
    assert (champion.is_winner, challenger.is_winner) == (
        not challenger_wins,
        challenger_wins,
    )
    assert workspace.models.describe("cases").kind == (
        "boosted" if challenger_wins else "forest"
    )
    assert workspace.runs.read().count() == 2


def test_train_on_data_versions(workspace, table, awkward):
    payments_table = workspace.table("payments")
    write_label_versions(
        payments_table, table("daily_transactions"), table("label_updates")
    )
    early, mature = training.train_on_versions(
        workspace, payments_table, [0, 3], params=Forest(10)
    ).collect()
    assert (
        mature.fraud_rows
        == prepare_training_rows(payments_table.read(3), training.PAYMENT_FEATURES)
        .filter("is_fraud = 1")
        .count()
    )
    assert awkward or (
        early.fraud_rows < mature.fraud_rows
        and early.mean_probability < mature.mean_probability
    )
    assert {run.params["data_version"] for run in workspace.runs.read().collect()} == {
        "0",
        "3",
    }
    assert len(workspace.models.versions("payment_forest")) == 2


def test_train_on_customer_feature_table(workspace, table):
    payments = table("daily_transactions")
    features = publish_customer_features(workspace, payments, date(2025, 4, 29))
    report = training.train_on_feature_table(
        workspace, payments, params=FAST_BOOSTING_PARAMS, decline_rate=0.1
    )
    rows = report["scored"].collect()
    metadata = workspace.models.describe("customer_feature_model")
    assert (
        metadata.inputs["features"] == features.columns[1:]
        and metadata.notes["feature_table"] == "customer_features"
    )
    fraud_declined = [
        row.declined for row in rows if row.split == "test" and row.is_fraud
    ]
    assert workspace.runs.read().first().metrics[
        "fraud_detection_rate"
    ] == pytest.approx(sum(fraud_declined) / len(fraud_declined))
    assert (
        sum(row.tx_count for row in report["labels"].collect()) == len(rows)
        and report["importances"].count() == 15
    )


def test_point_in_time_model_is_saved_at_best_round(workspace, table):
    params = Boosting(rounds=4, patience=2)
    rows = card_model.train_point_in_time_booster(
        workspace, table("card_transactions"), "past", params
    ).collect()
    timestamps = {
        split: [row.ts for row in rows if row.split == split]
        for split in ("train", "valid", "test")
    }
    assert (
        max(timestamps["train"])
        == sorted(row.ts for row in rows)[ceil(3 * len(rows) / 5) - 1]
        < min(timestamps["valid"])
    )
    assert max(timestamps["valid"]) < min(timestamps["test"])
    runs_by_round = {
        int(run.params["round_no"]): run
        for run in workspace.runs.read().filter("parent_id IS NOT NULL").collect()
    }
    valid_auc = pairwise_auc(
        [(row.probability, row.is_fraud) for row in rows if row.split == "valid"]
    )
    assert runs_by_round[rows[0].best_round].metrics["valid_auc"] == pytest.approx(
        valid_auc
    )
    assert (workspace.models.load("past").trees.getNumTrees, len(runs_by_round)) == (
        rows[0].best_round,
        rows[0].last_round,
    )
