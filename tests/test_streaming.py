"""Tests for streaming jobs under restarts, micro-batch replays and late-arriving data."""

import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.models.training import Forest, fit_forest
from cardsieve.operators import monitoring
from cardsieve.operators.cleaning import with_high_amount
from cardsieve.sources import files
from cardsieve.sources.feeds import load_feed, parse_web_feed
from cardsieve.sources.tables import SCHEMAS, load
from cardsieve.streaming import feedback, landing, monitors, scoring
from cardsieve.streaming.sinks import AVAILABLE_NOW, commit_batches, read_appended
from cardsieve.streaming.sources import (
    replay,
    stream_folder,
    stream_lines,
    stream_backfill,
)
from tests.support import assert_same_rows, at, make_table, to_tuples


class StreamingJobHarness:
    """Write batches with a standard schema to an input directory and run a streaming job after each one."""

    def __init__(self, spark, folder, layout, job):
        self.spark = spark
        self.inbox = f"{folder}/inbox"
        self.layout = layout
        self.job = job

    def drain(self):
        self.job(
            stream_folder(self.spark, self.inbox, SCHEMAS[self.layout]),
            every=AVAILABLE_NOW,
        ).awaitTermination()

    def deliver(self, *rows):
        make_table(self.spark, self.layout, list(rows)).coalesce(1).write.mode(
            "append"
        ).parquet(self.inbox)
        self.drain()

    def deliver_with_crash(self, *rows):
        """Crash the job just after it publishes its first output, then restart it so Spark replays the batch."""
        original_publish = files.publish

        def publish_then_crash(*args):
            original_publish(*args)
            raise OSError("crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(files, "publish", publish_then_crash)
            self.deliver(*rows)
        self.drain()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "results")


def scored(transaction_id, minute, score, label=1):
    return transaction_id, at(minutes=minute), float(score), 10.0, label


@pytest.mark.parametrize("file_count", [1, 6])
def test_backfill_streams_in_batches_and_copies_only_when_needed(
    spark, tmp_path, folder, file_count
):
    df, sizes = spark.range(0, 60, 1, file_count), []
    df.write.parquet(f"{tmp_path}/table")
    stream = stream_backfill(spark, f"{tmp_path}/table", df.schema, f"{tmp_path}/spare")
    commit_batches(
        stream,
        folder,
        lambda batch, _: sizes.append(batch.count()),
        every=AVAILABLE_NOW,
    ).awaitTermination()
    assert sizes == [20, 20, 20]
    assert (tmp_path / "spare").exists() == (file_count == 1)


@pytest.mark.parametrize(
    ("layout", "job", "report", "in_batch"),
    [
        (
            "web_transactions",
            monitors.watch_amounts,
            "histogram",
            monitoring.fixed_histogram,
        ),
        (
            "scored_transactions",
            monitors.watch_detection,
            "detection",
            monitoring.detection_report,
        ),
    ],
    ids=["amounts", "detection"],
)
def test_restarted_monitor_matches_batch_report(
    spark, awkward_dir, folder, layout, job, report, in_batch
):
    df = load(spark, awkward_dir, layout)
    replay(df, f"{folder}-inbox", partial(job, folder=folder, every=AVAILABLE_NOW))
    assert_same_rows(monitors.read_report(spark, folder, report), in_batch(df))


def test_ingestion_is_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    payments = load(spark, awkward_dir, "web_transactions")
    lines = load_feed(spark, awkward_dir, "web_json")
    jobs = {
        "features": (
            payments,
            landing.land_payment_features,
            with_high_amount(payments),
        ),
        "lines": (lines, landing.land_web_feed, parse_web_feed(lines).drop("raw_line")),
    }
    for name, (input_df, job, expected) in jobs.items():
        replay(
            input_df,
            f"{tmp_path}/{name}-inbox",
            partial(job, folder=f"{tmp_path}/{name}", every=AVAILABLE_NOW),
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}").select(*expected.columns), expected
        )


def test_scores_are_ingested_exactly_once(spark, tmp_path, folder):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "scored_transactions",
        partial(landing.land_scores, folder=folder),
    )
    harness.deliver(scored("a", 5, 1), scored("a", 5, 1))
    harness.deliver(scored("late", 0, "nan"))
    harness.drain()
    ingested_df = spark.read.parquet(folder).select("transaction_id", "score")
    assert_same_rows(ingested_df, [("a", 1.0), ("a", 1.0), ("late", None)])


def test_ingests_file_with_old_modification_time(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, age_seconds in (("fresh", 0), ("restored", 400 * 86_400)):
        (input_dir / name).write_text(f'{{"transaction_id": "{name}"}}')
        os.utime(input_dir / name, (time.time() - age_seconds,) * 2)
        landing.land_web_feed(
            stream_lines(spark, str(input_dir)), folder, AVAILABLE_NOW
        ).awaitTermination()
    assert {
        row.transaction_id
        for row in landing.read_accepted_payments(spark, folder).collect()
    } == {"fresh", "restored"}


def test_running_query_ingests_new_json_files(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = landing.land_web_feed(
        stream_lines(spark, str(input_dir)), folder, every="100 milliseconds"
    )
    try:
        # The second line of the first file is intentionally truncated.
        input_files = {
            "old": '{"transaction_id": "a"}\n{"trans',
            "new": '{"transaction_id": "b", "country": "UK"}',
        }
        for name, lines in input_files.items():
            files.publish_text(spark, f"{input_dir}/{name}.json", lines)
            deadline = time.monotonic() + 60
            while len(list(Path(folder).glob("_progress/commits/[0-9]*"))) < len(
                list(input_dir.glob("*.json"))
            ):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        query.stop()
    accepted = landing.read_accepted_payments(spark, folder)
    assert_same_rows(
        accepted.select("transaction_id", "country"), [("a", None), ("b", "UK")]
    )
    assert to_tuples(landing.read_quarantined_lines(spark, folder)) == [
        ("old.json", '{"trans', "malformed")
    ]


def test_channel_counts_recover_from_crash_between_report_writes(
    spark, tmp_path, folder
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "web_transactions",
        partial(monitors.watch_channel_counts, folder=folder),
    )
    harness.deliver(
        {"channel": "online", "is_fraud": 1}, {"channel": None, "is_fraud": None}
    )
    assert_same_rows(monitors.read_report(spark, folder, "labels"), [(1, 1), (None, 1)])
    harness.deliver_with_crash(
        {"channel": "online", "is_fraud": 1}, {"channel": "instore", "is_fraud": 1}
    )
    channels = to_tuples(monitors.read_report(spark, folder, "channels"))
    assert channels == [(None, None, 1), ("instore", 1, 1), ("online", 1, 2)]
    assert_same_rows(monitors.read_report(spark, folder, "labels"), [(1, 3), (None, 1)])


def test_recent_window_includes_late_rows_only_if_among_latest(spark, tmp_path, folder):
    job = partial(
        monitors.watch_recent_detection,
        folder=folder,
        threshold=600,
        size=3,
        short_size=2,
    )
    harness = StreamingJobHarness(spark, tmp_path, "scored_transactions", job)
    harness.deliver(scored("a", 10, 100), scored("b", 20, 100), scored("c", 30, 900))
    harness.deliver_with_crash(scored("too late", 5, 900), scored("in time", 25, 601))
    window = monitors.read_report(spark, folder, "window")
    assert_same_rows(
        window.select("recency", "transaction_id"), [(1, "c"), (2, "in time"), (3, "b")]
    )
    assert (
        monitors.read_report(spark, folder, "detection").first().fraud_detection_rate
        == 2 / 3
    )
    histograms = monitors.read_report(spark, folder, "histograms")
    assert histograms.count() == 40
    assert_same_rows(
        histograms.groupBy("window_size").sum("tx_count"), [(3, 3), (2, 2)]
    )


def test_card_summaries_are_upserted(spark, tmp_path, folder):
    def make_payment(card_number, amount, merchant):
        return {
            "card_number": card_number,
            "amount": amount,
            "ts": at(),
            "mcc": "1",
            "merchant_name": merchant,
        }

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "card_transactions",
        partial(monitors.watch_cards, folder=folder),
    )
    harness.deliver(make_payment("a", 1.0, ""), make_payment("b", 5.0, None))
    harness.deliver_with_crash(
        make_payment("a", 3.0, "Shop"),
        make_payment("c", 7.0, "Shop"),
        make_payment(None, 9.0, "Shop"),
    )
    cards = monitors.read_report(spark, folder, "cards")
    summary = cards.select(
        "card_number", "transaction_count", "avg_amount", "unique_merchants"
    )
    assert_same_rows(summary, [("a", 2, 2.0, 2), ("b", 1, 5.0, 0), ("c", 1, 7.0, 1)])


def test_late_label_update_does_not_overwrite_newer_label(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr("cardsieve.sources.versioned.MAX_PENDING_MERGES", 2)
    table = workspace.table("payments")
    landing.initialize_payments_table(
        table,
        make_table(spark, "daily_transactions", [{"transaction_id": k} for k in "ab"]),
    )
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "label_updates",
        partial(landing.merge_label_reports, table=table),
    )
    harness.deliver((1, "a", 90, True), (2, "unknown", 30, True))
    harness.deliver_with_crash((3, "a", 60, False), (4, "b", 30, True))
    harness.deliver((5, "a", 30, None), (6, "b", 30, False))
    merged = table.read().select("transaction_id", "is_fraud", "label_day", "update_id")
    assert_same_rows(merged, [("a", True, 90, 1), ("b", False, 30, 6)])
    assert table.describe().version == 3


def test_checkpoint_reset_is_not_treated_as_replay(spark, tmp_path, workspace):
    table = workspace.table("payments")
    landing.initialize_payments_table(
        table, make_table(spark, "daily_transactions", [{"transaction_id": "a"}])
    )
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "label_updates",
        partial(landing.merge_label_reports, table=table),
    )
    harness.deliver((1, "a", 30, False))
    Path(table.folder, "report_progress").rename(Path(table.folder, "earlier_progress"))
    harness.deliver((2, "a", 60, True))
    assert to_tuples(table.read().select("is_fraud", "update_id")) == [(True, 2)]


def test_alerts_are_deduplicated_regardless_of_lateness(
    shuffling_spark, tmp_path, folder
):
    spark = shuffling_spark
    payments = make_table(
        spark, "daily_transactions", [{"transaction_id": "a", "customer_id": "c"}] * 2
    )
    customer_features = spark.createDataFrame(
        [("c", 4)], "customer_id string, payments int"
    )
    job = partial(
        scoring.raise_alerts,
        payments=payments,
        customer_features=customer_features,
        folder=folder,
    )
    harness = StreamingJobHarness(spark, tmp_path, "scored_transactions", job)
    harness.deliver(scored("quiet", 0, 800), scored("unscored", 0, "nan"))
    harness.deliver_with_crash(
        scored("a", 1, 900), scored("a", 1, 900), scored("b", 100_000, 801)
    )
    harness.deliver(scored("a", 1, 900), scored("a", 2, 950))
    alerts = read_appended(spark, folder).select(
        "transaction_id", "score", "customer_id", "payments"
    )
    assert_same_rows(
        alerts, [("a", 900.0, "c", 4), ("a", 950.0, "c", 4), ("b", 801.0, None, None)]
    )
    assert not Path(folder, "_progress/state").exists()


def test_label_updates_correct_daily_metrics_in_any_arrival_order(
    spark, tmp_path, folder
):
    def start_monitor(_, every):
        streams = [
            stream_folder(spark, harness.inbox, SCHEMAS[harness.layout])
            for harness in (scores, label_updates)
        ]
        return feedback.start_feedback_monitor(*streams, folder, every=every)[-1]

    def read_daily_metrics():
        report = monitors.read_report(spark, folder, "feedback").orderBy("score_date")
        return to_tuples(
            report.select("tx_count", "relabelled_count", "true_alerts", "false_alerts")
        )

    scores, label_updates = (
        StreamingJobHarness(spark, tmp_path / name, name, start_monitor)
        for name in ("scored_transactions", "label_updates")
    )
    Path(scores.inbox).mkdir(parents=True)
    label_updates.deliver((5, "early", 60, None))
    scores.deliver_with_crash(
        scored("a", 0, 900), scored("a", 0, 900), scored("early", 2000, 900)
    )
    assert read_daily_metrics() == [(2, 0, 2, 0), (1, 1, 0, 0)]
    label_updates.deliver((1, "a", 30, False), (9, "early", 30, True))
    assert read_daily_metrics() == [(2, 2, 0, 2), (1, 1, 0, 0)]


def test_shop_scores_and_quality_metrics_recover_from_crash(
    spark, tmp_path, workspace, folder
):
    train_df = with_high_amount(
        spark.range(1000).selectExpr(
            "double(id) AS amount", "int(id > 500) AS is_fraud"
        )
    )
    workspace.models.register(
        "shop", fit_forest(train_df, ["high_amount"], Forest(trees=2))
    )
    job = partial(
        scoring.score_shop_payments,
        workspace=workspace,
        model_name="shop",
        folder=folder,
    )
    harness = StreamingJobHarness(spark, tmp_path, "web_transactions", job)
    harness.deliver({"amount": 900.0, "is_fraud": 1}, {"amount": 900.0})
    harness.deliver_with_crash(
        {"amount": 900.0, "is_fraud": 0}, *[{"amount": 1.0, "is_fraud": 1}] * 3
    )
    assert read_appended(spark, f"{folder}/scored").count() == 6
    quality = monitors.read_report(spark, folder, "quality")
    assert to_tuples(quality.select("precision_rate", "recall_rate")) == [(0.5, 0.25)]


def test_streaming_scores_match_batch_scores(spark, tmp_path, workspace, folder):
    cards = spark.range(40).selectExpr(
        "string(id) AS card_number", "double(id) AS size", "int(id > 20) AS is_fraud"
    )
    model = fit_forest(cards, ["size"], Forest(trees=3))
    workspace.models.register("cards", model)
    job = partial(
        scoring.score_payments,
        workspace=workspace,
        model_name="cards",
        feature_table="sizes",
        folder=folder,
    )
    harness = StreamingJobHarness(spark, tmp_path, "card_transactions", job)

    workspace.features.publish("sizes", cards.drop("size"), "card_number", "")
    with pytest.raises(ValueError, match="lacks the feature columns size"):
        harness.deliver({"card_number": "1"}, {"card_number": "39"})
    workspace.features.publish("sizes", cards.filter("size < 30"), "card_number", "")
    harness.drain()
    workspace.features.publish("sizes", cards, "card_number", "")
    harness.deliver_with_crash({"card_number": "39"}, {"card_number": None})

    batch_scores = dict(
        to_tuples(model.with_probability(cards).select("card_number", "probability"))
    )
    expected = [
        ("1", True, batch_scores["1"]),
        ("39", False, None),
        ("39", True, batch_scores["39"]),
        (None, False, None),
    ]
    assert_same_rows(
        read_appended(spark, folder).select(
            "card_number", "has_features", "fraud_score"
        ),
        expected,
    )
