"""Monitoring and evaluation tests on a score log small enough to verify by hand."""

import random
from datetime import date

import pytest

from cardsieve.operators import evaluation, monitoring
from tests.support import assert_same_rows, at, to_tuples

SCORES = [950.0, 900.0, 900.0, 800.0, 800.0, 500.0, 499.0, 100.0, 50.0, float("nan")]
AMOUNTS = [100.0, 200.0, 50.0, 300.0, 20.0, 150.0, 250.0, 10.0, 30.0, 1000.0]
LABELS = [1, 1, 0, 1, 0, 1, 1, 0, 0, 1]


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (i, at(days=2 * i), *row) for i, row in enumerate(zip(SCORES, AMOUNTS, LABELS))
    ]
    schema = (
        "transaction_id int, ts timestamp, score double, amount double, is_fraud int"
    )
    return spark.createDataFrame(rows, schema).cache()


def test_summary_counts(log):
    assert to_tuples(monitoring.summary_counts(log)) == [(10, 6, 4, 9, 1)]


def test_thresholds_are_exclusive_and_rates_include_unscored_fraud(log):
    report_df = monitoring.detection_report(log, [900.0, 800.0, 799.5]).select(
        *monitoring.SWEEP_COLUMNS
    )
    expected = [
        (900.0, 1, 1, 100.0, 1 / 6, 0.05),
        (800.0, 3, 2, 300.0, 2 / 6, 0.15),
        (799.5, 5, 3, 600.0, 3 / 6, 0.3),
    ]
    assert_same_rows(report_df, expected)


def test_value_detection_rate_is_zero_when_amounts_net_to_zero(spark):
    frauds = [(999.0, 0.1, 1), (1.0, 0.2, 1), (1.0, -0.3, 1)]
    df = spark.createDataFrame(frauds, "score double, amount double, is_fraud int")
    assert (
        monitoring.detection_report(df, [800]).first().fraud_value_detection_rate == 0
    )


def test_histogram_includes_max_and_widens_zero_width_range(log):
    assert to_tuples(monitoring.histogram(log, bins=3)) == [
        (1, 50, 350, 2),
        (2, 350, 650, 2),
        (3, 650, 950, 5),
    ]
    assert to_tuples(monitoring.histogram(log.filter("score = 900"), bins=2)) == [
        (1, 899.5, 900, 0),
        (2, 900, 900.5, 2),
    ]


def test_daily_workload_includes_days_without_transactions(log):
    days = {
        row.alert_date: row[2:]
        for row in monitoring.daily_workload(log, [900]).collect()
    }
    assert len(days) == 19
    assert [days[date(2025, 1, day)] for day in (1, 2, 3)] == [
        (1, 1, 1, 0, 100, 0),
        (0,) * 6,
        (1, 0, 0, 0, 0, 200),
    ]


@pytest.mark.parametrize(
    ("rate", "expected"),
    [
        (0.05, (9, 0, None, 5, 0, 0.0, 0.0)),
        (0.25, (9, 2, 900.0, 5, 2, 0.4, 0.3)),
        (1.0, (9, 9, 50.0, 5, 5, 1.0, 1.0)),
    ],
)
def test_decline_cutoff_splits_tied_scores(log, rate, expected):
    assert_same_rows(evaluation.decline_detection(log, rate), [expected])


def test_decline_cutoff_splits_duplicate_rows(spark):
    df = spark.range(49).selectExpr(
        "'a' AS transaction_id", "700D AS score", "0.07D AS amount", "1 AS is_fraud"
    )
    assert_same_rows(
        evaluation.decline_detection(df, 0.1), [(49, 4, 700.0, 49, 4, 4 / 49, 4 / 49)]
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(log):
    assert_same_rows(evaluation.area_under_roc(log), [(5, 4, 0.7)])
    assert to_tuples(evaluation.area_under_roc(log.filter("is_fraud = 1"))) == [
        (5, 0, None)
    ]


def test_weighted_auc_matches_auc_on_duplicated_rows(log):
    weighted_df = log.selectExpr("*", "transaction_id + 1 AS copies")
    exploded_df = weighted_df.selectExpr("*", "explode(sequence(1, copies))")
    assert_same_rows(
        evaluation.area_under_roc(weighted_df, weight="copies"),
        evaluation.area_under_roc(exploded_df),
    )


def test_reports_handle_empty_log(log):
    empty_df = log.filter("transaction_id < 0")
    assert to_tuples(monitoring.summary_counts(empty_df)) == [(0,) * 5]
    sweep_df = monitoring.detection_report(empty_df).select(*monitoring.SWEEP_COLUMNS)
    assert [row[1:] for row in to_tuples(sweep_df)] == [(0,) * 5] * 5
    assert to_tuples(evaluation.confusion(empty_df)) == [(0,) * 7]
    assert to_tuples(evaluation.area_under_roc(empty_df)) == [(0, 0, None)]
    assert to_tuples(evaluation.decline_detection(empty_df)) == [
        (0, 0, None, 0, 0, 0, 0)
    ]
    monitoring_reports = [monitoring.histogram, monitoring.daily_workload]
    for report in (
        *monitoring_reports,
        evaluation.precision_recall,
        evaluation.weekly_thresholds,
    ):
        assert report(empty_df).isEmpty()


@pytest.mark.parametrize("tied", [False, True])
@pytest.mark.parametrize(
    ("size", "rate"),
    [(0, 0.05), (1, 1.0), (21, 0.05), (100, 0.29), (1019, 0.05), (2600, 0.5)],
)
def test_declined_rows_match_top_n_by_score(spark, size, rate, tied):
    rng = random.Random(size)
    ids = [rng.randrange(9) if tied else i for i in range(size)]
    rows = [
        (key, float(key % 3) if tied else rng.random(), float(key), key % 2)
        for key in ids
    ]
    declined = sorted(rows, key=lambda row: (-row[1], row[0]))[: int(size * rate)]
    scores_df = spark.createDataFrame(
        rows, "transaction_id int, score double, amount double, is_fraud int"
    ).cache()
    result_df = evaluation.decline_detection(scores_df, rate).select(
        "declined_count", "cutoff_score", "detected_count"
    )
    assert to_tuples(result_df) == [
        (
            len(declined),
            declined[-1][1] if declined else None,
            sum(row[3] for row in declined),
        )
    ]
    flagged = to_tuples(
        evaluation.with_declined(scores_df, scores_df.amount >= 0, rate)
    )
    assert len(flagged) == size and sorted(
        row[:4] for row in flagged if row[4]
    ) == sorted(declined)
