"""Tests for batch job outputs and idempotency."""

from datetime import date

import pytest
from pyspark.sql.functions import count_if, expr

from cardsieve.jobs import features, labels, reports
from cardsieve.operators.labels import changes_from_reports, label_timeline
from cardsieve.operators.sampling import time_quantile_conditions
from cardsieve.sources import feeds
from cardsieve.sources.tables import load
from tests.support import assert_same_rows, at, make_table, to_tuples


def test_card_feed_load_is_idempotent(spark, awkward_dir, tmp_path):
    lines = feeds.load_feed(spark, awkward_dir, "card_csv")
    output_dir = f"{tmp_path}/cards"
    first_run = {
        name: to_tuples(table)
        for name, table in reports.load_card_feed(lines, output_dir).items()
    }
    second_run = reports.load_card_feed(lines, output_dir)
    for name, rows in first_run.items():
        assert_same_rows(second_run[name], rows)
    assert second_run["clean"].columns == [
        "line_id",
        "file_name",
        *feeds.card_feed_schema().names,
    ]
    assert {row.status for row in second_run["quarantine"].collect()} == {
        "malformed",
        "incomplete",
    }
    assert second_run["quarantine"].select(*lines.columns).exceptAll(lines).isEmpty()


def test_score_report_picks_up_new_log_files(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()

    def write_report_and_count_rows():
        report = reports.write_score_log_report(
            feeds.read_lines(spark, str(log_dir)), f"{tmp_path}/report"
        )
        return {name: table.count() for name, table in report.items()}

    assert write_report_and_count_rows() == {
        "detection": 5,
        "histogram": 0,
        "newest": 0,
        "unreadable": 0,
    }
    # The last line is truncated on purpose.
    (log_dir / "a.csv").write_text(
        "transaction_id,score,amount,is_fraud,timestamp\nt1,901,5,1,2025-01-01T00:00:00\nt2,3"
    )
    assert write_report_and_count_rows() == {
        "detection": 5,
        "histogram": 50,
        "newest": 1,
        "unreadable": 1,
    }
    assert to_tuples(spark.read.parquet(f"{tmp_path}/report/unreadable")) == [
        ("a.csv", "t2,3")
    ]


def test_label_job_resumes_after_a_failed_merge(spark, workspace, awkward_dir):
    payments, label_updates = (
        load(spark, awkward_dir, name)
        for name in ("daily_transactions", "label_updates")
    )
    failing_updates = label_updates.withColumn(
        "is_fraud",
        expr("IF(label_day = 60, boolean(raise_error('interrupted')), is_fraud)"),
    )
    with pytest.raises(Exception, match="interrupted"):
        labels.report_label_maturity(workspace, payments, failing_updates)
    table = workspace.table("payments")
    assert table.describe().version == 1

    report = labels.report_label_maturity(workspace, payments, label_updates)
    history = sorted(row[:2] for row in report["history"].collect())
    assert history == [(0, "WRITE"), (1, "MERGE"), (2, "MERGE"), (3, "MERGE")]
    assert (
        report["preview"].count() == 10
        and report["bad_records"].first().row_count == payments.count()
    )
    timeline = labels.read_label_timeline(table)
    assert_same_rows(
        timeline,
        label_timeline(payments, changes_from_reports(label_updates), range(4)),
    )
    for version in range(4):
        snapshot = table.read(version).select("transaction_id", "is_fraud")
        assert_same_rows(
            timeline.select("transaction_id", f"is_fraud_v{version}"), snapshot
        )


def test_label_batch_merge_is_idempotent(spark, workspace):
    table = workspace.table("payments")
    table.write(
        make_table(
            spark,
            "daily_transactions",
            [{"transaction_id": "a", "is_fraud": False}] * 2,
        )
    )
    assert [row[3:] for row in labels.build_audit_history(table).collect()] == [
        (2, 0, 0, 0, 0)
    ]
    batch = make_table(
        spark,
        "label_updates",
        [(1, "a", 30, True), (2, "a", 30, None), (3, "unknown", 30, True)],
    )
    for updates in (batch, batch, batch.limit(0)):
        labels.merge_label_batch(table, updates)
    merges = sorted(labels.build_audit_history(table).collect())[1:]
    assert [row[3:] for row in merges] == [
        (2, 3, 1, 2, 2),
        (2, 3, 1, 2, 0),
        (2, 0, 0, 0, 0),
    ]
    assert to_tuples(labels.get_duplicate_reports(table, 1)) == [("a", 2)]


def test_relabelling_updates_catalog_and_preserves_first_version(spark, workspace):
    payments = make_table(
        spark,
        "web_transactions",
        [{"transaction_id": "a", "amount": 901.0, "is_fraud": 0}],
    )
    table = labels.write_and_relabel(workspace, payments)
    assert spark.table(workspace.catalog_name("shop_payments")).first().is_fraud == 1
    assert table.read(0).first().is_fraud == 0


def test_feature_refresh_is_idempotent(spark, workspace, data_dir):
    payments = load(spark, data_dir, "daily_transactions")
    features.refresh_customer_features(workspace, payments, date(2025, 3, 15))
    published = workspace.features.describe(features.MONTHLY_FEATURES)
    first_refresh = features.refresh_customer_features(
        workspace, payments, date(2025, 4, 29)
    )
    assert_same_rows(
        features.refresh_customer_features(workspace, payments, date(2025, 4, 29)),
        first_refresh,
    )
    refreshed = workspace.features.describe(features.MONTHLY_FEATURES)
    assert (refreshed.version, refreshed.description, refreshed.tags) == (
        1,
        published.description,
        published.tags,
    )
    assert set(refreshed.tags) == {"use_case", "owner", "window_sizes", "source"}


def test_refresh_without_recent_payments_keeps_all_rows(spark, workspace, data_dir):
    payments = load(spark, data_dir, "daily_transactions").filter(
        "transaction_date < '2025-03-30'"
    )
    published = features.refresh_customer_features(
        workspace, payments, date(2025, 3, 15)
    )
    refreshed = features.refresh_customer_features(
        workspace, payments, date(2025, 4, 29)
    )
    assert to_tuples(refreshed.groupBy("outcome").count()) == [
        ("kept", published.count())
    ]


def test_duplicate_ids_in_batch_are_reported(spark, workspace):
    workspace.table("payments").write(
        make_table(spark, "daily_transactions", [{"transaction_id": "a"}])
    )
    batch = make_table(
        spark,
        "label_updates",
        [(1, "a", 30, True), (2, "a", 30, False), (3, "b", 30, True)],
    )
    labels.apply_label_batch(workspace, batch)
    assert to_tuples(
        spark.read.parquet(workspace.path("reports/payments_merge_1/repeated_ids"))
    ) == [("a", 2)]


def test_json_object_amount_is_invalid_even_with_duplicate_keys(spark):
    # These lines are malformed on purpose.
    values = [
        '"amount":{"x":1,"x":2}',
        '"amount":[{"x":1,"x":2}]',
        '"amount":null,"more":{"amount":{}}',
        '"amount":2',
    ]
    lines = spark.createDataFrame(
        [(f'{{"transaction_id":"a",{value}}}',) for value in values], ["raw_line"]
    )
    assert [row.status for row in feeds.parse_web_feed(lines).collect()] == [
        "invalid",
        "invalid",
        "ok",
        "ok",
    ]


def test_time_split_is_robust_to_outlier_dates(spark):
    timestamps = [
        at(days=-20_000),
        *(at(hours=hour) for hour in range(98)),
        at(days=27_000),
        None,
    ]
    payments = make_table(spark, "card_transactions", [{"ts": ts} for ts in timestamps])
    assert to_tuples(
        payments.select(*map(count_if, time_quantile_conditions(payments, 0.5, 0.805)))
    ) == [(50, 81)]


def test_model_input_lists_its_features(spark, workspace, data_dir):
    payments = load(spark, data_dir, "daily_transactions")
    table, feature_names = features.write_customer_model_input(
        workspace, payments, date(2025, 4, 29)
    )
    assert table.columns == [
        "transaction_id",
        "customer_id",
        "is_fraud",
        "amount",
        *feature_names,
    ]
    assert workspace.table("customer_model_input").describe().notes == {
        "features": feature_names
    }
