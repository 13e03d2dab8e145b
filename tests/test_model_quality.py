"""Check the output structure and fraud ranking quality of model queries with full ensembles and hyperparameter searches."""

import os
from collections import Counter, defaultdict

import pytest

from cardsieve.plans import all_sql_statements
from tests.support import assert_same_rows, connect_duckdb, pairwise_auc

pytestmark = pytest.mark.full_size


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def rows(request, spark, full_size_result):
    """Collect the result of the query whose name is the test name without its `test_` prefix."""
    return spark.read.parquet(
        full_size_result(request.node.name.removeprefix("test_"))
    ).collect()


def held_out_auc(rows):
    return pairwise_auc(
        [(row.probability, row.is_fraud) for row in rows if row.split == "test"]
    )


def get_unique_best(rows, metric):
    best_row = max(sorted(rows), key=lambda row: row[metric])
    assert [row for row in rows if row.is_best] == [best_row]
    assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
    return best_row


def test_tune_customer_model_value(rows):
    best_trial = get_unique_best(rows, "fraud_value_detection_rate")
    assert (
        len(rows) == 10
        and best_trial.fraud_value_detection_rate > 0.1
        and best_trial.roc_auc > 0.6
    )


def test_tune_card_model_auc(rows):
    assert (
        len({row[2:8] for row in rows}) == 25
        and get_unique_best(rows, "val_auc").val_auc > 0.75
    )


def test_train_forest_model(rows):
    assert abs(sum(row.probability - row.is_fraud for row in rows)) < 0.01 * len(rows)
    assert pairwise_auc([(row.probability, row.is_fraud) for row in rows]) > 0.65


def test_train_card_model(rows):
    split_counts = Counter(payment[1:] for payment in {row[:3] for row in rows})
    for label in (0, 1):
        assert (
            abs(
                split_counts[label, "test"]
                - 0.2 * (split_counts[label, "test"] + split_counts[label, "train"])
            )
            < 1
        )
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    assert held_out_auc(rows) > 0.75


def test_boosting_learning_curve(rows):
    best_row = get_unique_best(rows, "valid_auc")
    assert len(rows) == min(100, best_row.round_no + 10)
    assert best_row.valid_auc > 0.8 and max(rows).train_auc > min(rows).train_auc


def test_score_with_saved_model(rows, large_dir):
    labels = dict(
        connect_duckdb(large_dir)
        .sql("SELECT transaction_id, is_fraud FROM case_transactions")
        .fetchall()
    )
    assert sorted(row.transaction_id for row in rows) == sorted(labels)
    assert all(row.scorable == (row.probability is not None) for row in rows)
    assert (
        pairwise_auc(
            [
                (row.probability, labels[row.transaction_id])
                for row in rows
                if row.scorable
            ]
        )
        > 0.8
    )


def test_feature_importances(rows):
    assert (
        len({row.feature for row in rows}) == 15
        and 0.9 < sum(row.importance for row in rows) < 1 + 1e-9
    )
    assert {"amount", "merchant_id"} <= {
        row.feature for row in rows if row.importance_rank <= 5
    }


def test_champion_challenger(rows):
    assert all(row.roc_auc > 0.8 for row in rows)
    assert [row for row in rows if row.is_winner] == [
        max(rows, key=lambda row: row.fraud_value_detection_rate)
    ]


def test_retrain_on_label_versions(rows):
    early_label_metrics, mature_label_metrics = sorted(rows)
    assert (
        min(early_label_metrics.roc_auc, mature_label_metrics.roc_auc) > 0.6
        and mature_label_metrics.mean_probability > early_label_metrics.mean_probability
    )


def test_explain_model_scores(rows):
    contribution_by_payment = defaultdict(float)
    abs_contribution_by_feature = defaultdict(float)
    for row in rows:
        contribution_by_payment[row.transaction_id] += row.contribution
        abs_contribution_by_feature[row.feature] += abs(row.contribution)
    for row in rows:
        assert contribution_by_payment[row.transaction_id] == pytest.approx(
            row.probability - row.base_value, abs=1e-6
        )
    assert (
        abs_contribution_by_feature["feature1"]
        > abs_contribution_by_feature["feature5"]
    )


def test_live_card_scoring(rows, large_dir):
    connection = connect_duckdb(large_dir)
    input_rows = connection.sql(
        "SELECT transaction_id, card_number, amount, merchant_name FROM card_transactions"
    ).fetchall()
    labels = dict(
        connection.sql(
            "SELECT transaction_id, is_fraud FROM card_transactions"
        ).fetchall()
    )
    assert_same_rows([row[:4] for row in rows], input_rows)
    assert all(row.has_features == (row.fraud_score is not None) for row in rows)
    assert len({(row.card_number, row.fraud_score) for row in rows}) == len(
        {row.card_number for row in rows}
    )
    assert (
        pairwise_auc(
            [
                (row.fraud_score, labels[row.transaction_id])
                for row in rows
                if row.has_features
            ]
        )
        > 0.75
    )


def test_raw_to_live_detection(rows):
    assert sorted(row.decline_rate for row in rows) == [0.01, 0.02, 0.05, 0.1, 0.2]
    for row in rows:
        assert (
            0.5 * row.decline_rate
            < row.flagged_count / row.scored_count
            < 1.5 * row.decline_rate
        )
    max_decline_row = max(rows)
    assert (
        max_decline_row.fraud_detection_rate
        > 1.5 * max_decline_row.flagged_count / max_decline_row.total_count
    )


def test_train_customer_feature_model(rows):
    ranked_test_rows = sorted(
        (-row.probability, row.transaction_id) for row in rows if row.split == "test"
    )
    assert (
        sorted((-row.probability, row.transaction_id) for row in rows if row.declined)
        == ranked_test_rows[: len(ranked_test_rows) // 20]
    )
    assert len({(row.customer_id, row.probability) for row in rows}) == len(
        {row.customer_id for row in rows}
    )
    assert held_out_auc(rows) > 0.58


def test_train_point_in_time_model(rows, large_dir):
    training_set = connect_duckdb(large_dir).sql(
        all_sql_statements()["point_in_time_training_set"]
    )
    expected = training_set.select("transaction_id, is_fraud, prior_count").fetchall()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    ((best_round, last_round),) = {(row.best_round, row.last_round) for row in rows}
    assert last_round == min(100, best_round + 10) and all(
        0 <= row.probability <= 1 for row in rows
    )
    assert held_out_auc(rows) > 0.72


def test_promote_model_version(rows):
    rows_by_step = defaultdict(list)
    for row in rows:
        rows_by_step[row.step_no, row.stage, row.model_version].append(row)
    expected_stage_versions = [
        ("Production", 1),
        ("Staging", 2),
        ("Production", 3),
        ("Production", 1),
        ("Production", 2),
    ]
    assert [step[1:] for step in sorted(rows_by_step)] == expected_stage_versions
    scores = [
        frozenset((row.transaction_id, row.probability) for row in rows_by_step[step])
        for step in sorted(rows_by_step)
    ]
    assert scores[:2] == scores[3:] and len(set(scores)) == 3
    assert all(
        pairwise_auc([(row.probability, row.is_fraud) for row in step_rows]) > 0.65
        for step_rows in rows_by_step.values()
    )


def test_live_shop_scoring(rows, large_dir):
    input_relation = connect_duckdb(large_dir).sql(
        "SELECT transaction_id, amount, merchant_id, is_fraud FROM web_transactions"
    )
    assert Counter((row[0], *row[2:5]) for row in rows) == Counter(
        input_relation.fetchall()
    )
    assert all(
        row.scorable == (None not in row[2:4]) == (row.probability is not None)
        for row in rows
    )
    assert len({(*row[2:4], row.probability) for row in rows}) == len(
        {row[2:4] for row in rows}
    )
    assert (
        pairwise_auc([(row.probability, row.is_fraud) for row in rows if row.scorable])
        > 0.65
    )
