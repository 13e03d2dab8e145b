"""Streaming jobs, run by replaying the stored tables.

Each query streams a table to its job in several batches and returns the result after the final batch.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.cluster import materialize, estimate_num_partitions
from cardsieve.jobs import detection
from cardsieve.jobs.card_model import train_card_booster
from cardsieve.jobs.features import CARD_FEATURES, publish_card_features
from cardsieve.jobs.training import train_shop_forest
from cardsieve.operators.cleaning import with_high_amount
from cardsieve.operators.customer_features import feature_grid, window_features
from cardsieve.operators.monitoring import MONITOR_COLUMNS, SWEEP_COLUMNS
from cardsieve.operators.sampling import time_quantile_conditions
from cardsieve.plans import AS_OF
from cardsieve.sources import catalog, feeds
from cardsieve.sources.tables import load, table_path
from cardsieve.streaming import feedback, landing, monitors, scoring
from cardsieve.streaming.sinks import AVAILABLE_NOW, read_appended
from cardsieve.streaming.sources import (
    split_into_batches,
    replay,
    replay_multiple_streams,
    create_small_state_session,
    stream_backfill,
    stream_table,
)
from cardsieve.workspace import Workspace

SHOP_COLUMNS = ("transaction_id", "ts", "amount", "merchant_id", "channel", "is_fraud")


def _read_stream(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a standard table as a stream. Its size bounds any job's state, so it determines the state store count."""
    static_df = load(spark, data_dir, table)
    session = create_small_state_session(spark, estimate_num_partitions(static_df))
    schema = static_df.select(*columns).schema
    return stream_backfill(
        session,
        table_path(data_dir, table),
        schema,
        Workspace.scratch(spark).path("batches"),
    )


def _results_folder(spark: SparkSession) -> str:
    return Workspace.scratch(spark).path("results")


def land_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the score log with exactly-once semantics, restarting the job between batches."""
    scores = load(spark, data_dir, "scored_transactions")
    workspace = Workspace.scratch(spark)
    output_dir = workspace.path("scores")
    replay(
        scores,
        workspace.path("inbox"),
        partial(landing.land_scores, folder=output_dir, every=AVAILABLE_NOW),
    )
    return spark.read.schema(scores.schema).parquet(output_dir)


def ingest_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shop's JSON feed, returning typed fields for valid lines and a status for rejected ones."""
    lines = _read_stream(spark, data_dir, "feed_lines").filter("feed = 'web_json'")
    output_dir = _results_folder(spark)
    landing.land_web_feed(lines, output_dir, AVAILABLE_NOW).awaitTermination()
    output_schema = StructType(
        [*StructType.fromDDL("line_id bigint, status string"), *feeds.web_feed_schema()]
    )
    return (
        spark.read.schema(output_schema)
        .parquet(output_dir)
        .select(*output_schema.names)
    )


def live_high_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the high-amount feature to a stream of shop payments."""
    payments = _read_stream(spark, data_dir, "web_transactions", SHOP_COLUMNS)
    output_dir = _results_folder(spark)
    landing.land_payment_features(
        payments, output_dir, AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(with_high_amount(payments).schema).parquet(output_dir)


def _count_appended_payments(spark: SparkSession, data_dir: str) -> str:
    payments = load(spark, data_dir, "web_transactions").select(*SHOP_COLUMNS)
    workspace = Workspace.scratch(spark)
    table = workspace.catalog_name("landed_payments")
    output_dir = workspace.path("results")
    catalog.create_empty_table(
        spark, table, payments.schema, workspace.path("landed_payments")
    )
    stream = stream_table(create_small_state_session(spark), table)
    for batch in split_into_batches(payments, 3):
        catalog.append_to_table(batch, table)
        monitors.watch_channel_counts(
            stream, output_dir, AVAILABLE_NOW
        ).awaitTermination()
    return output_dir


def live_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per channel and label as batches are appended to a table."""
    return monitors.read_report(
        spark, _count_appended_payments(spark, data_dir), "channels"
    )


def live_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per label, using the same job that maintains the per-channel counts."""
    return monitors.read_report(
        spark, _count_appended_payments(spark, data_dir), "labels"
    )


def live_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming histogram of shop payment amounts."""
    payments = _read_stream(
        create_small_state_session(spark), data_dir, "web_transactions", ["amount"]
    )
    output_dir = _results_folder(spark)
    monitors.watch_amounts(payments, output_dir, AVAILABLE_NOW).awaitTermination()
    return monitors.read_report(spark, output_dir, "histogram")


def live_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative totals, missed frauds and detection metrics by threshold over a score stream."""
    scores = _read_stream(spark, data_dir, "scored_transactions")
    output_dir = _results_folder(spark)
    monitors.watch_detection(scores, output_dir, every=AVAILABLE_NOW).awaitTermination()
    return monitors.read_report(spark, output_dir, "detection").select(*MONITOR_COLUMNS)


def live_recent_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection metrics over the latest 1,000 payments in a score stream."""
    scores = _read_stream(spark, data_dir, "scored_transactions")
    output_dir = _results_folder(spark)
    monitors.watch_recent_detection(
        scores, output_dir, every=AVAILABLE_NOW
    ).awaitTermination()
    return monitors.read_report(spark, output_dir, "detection").select(
        "total_count",
        "fraud_count",
        "detected_count",
        "detected_value",
        "fraud_detection_rate",
        "fraud_value_detection_rate",
    )


def live_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one summary row per card from a payment stream."""
    columns = ["card_number", "ts", "amount", "mcc", "merchant_name", "is_fraud"]
    payments = _read_stream(spark, data_dir, "card_transactions", columns)
    output_dir = _results_folder(spark)
    monitors.watch_cards(payments, output_dir, AVAILABLE_NOW).awaitTermination()
    return monitors.read_report(spark, output_dir, "cards").select(
        "card_number",
        "transaction_count",
        "avg_amount",
        "max_amount",
        "fraud_tx_count",
        "p95_amount",
        "unique_merchants",
    )


def live_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of possibly out-of-order label reports into the payments table and return the result."""
    table = Workspace.scratch(spark).table("payments")
    landing.initialize_payments_table(
        table, load(spark, data_dir, "daily_transactions")
    )
    landing.merge_label_reports(
        _read_stream(spark, data_dir, "label_updates"), table, AVAILABLE_NOW
    ).awaitTermination()
    return table.read().select(
        "transaction_id", "amount", "is_fraud", *landing.REPORT_ORDER
    )


def live_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per high score in a stream, enriched with the customer's 30-day spending."""
    payments = load(spark, data_dir, "daily_transactions")
    spending = materialize(
        window_features(payments, AS_OF, feature_grid([30], ["tx_count", "avg_amount"]))
    )
    scores = _read_stream(spark, data_dir, "scored_transactions")
    output_dir = _results_folder(spark)
    scoring.raise_alerts(
        scores, payments, spending, output_dir, every=AVAILABLE_NOW
    ).awaitTermination()
    return read_appended(spark, output_dir)


def live_card_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of card payments with the registered model, using the published card features."""
    payments = load(spark, data_dir, "card_transactions")
    workspace = Workspace.scratch(spark)
    publish_card_features(workspace, payments)
    train_card_booster(workspace, payments, "card_model")
    columns = ["transaction_id", "card_number", "amount", "merchant_name"]
    stream = _read_stream(spark, data_dir, "card_transactions", columns)
    output_dir = workspace.path("scored")
    scoring.score_payments(
        stream, workspace, "card_model", CARD_FEATURES, output_dir, AVAILABLE_NOW
    ).awaitTermination()
    return read_appended(spark, output_dir).drop("model_version")


def live_shop_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of shop payments with the production random forest, using only each payment's own fields."""
    workspace = Workspace.scratch(spark)
    output_dir = _results_folder(spark)
    train_shop_forest(
        workspace, load(spark, data_dir, "web_transactions"), "shop_forest"
    )
    workspace.models.promote("shop_forest", "Production")
    columns = ["transaction_id", "ts", "amount", "merchant_id", "is_fraud"]
    stream = _read_stream(spark, data_dir, "web_transactions", columns)
    scoring.score_shop_payments(
        stream, workspace, "shop_forest", output_dir, AVAILABLE_NOW, "Production"
    ).awaitTermination()
    return read_appended(spark, f"{output_dir}/scored").select(
        *columns, "high_amount", "scorable", "probability", "prediction"
    )


def live_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily detection metrics, updated by fraud reports that arrive before or long after the scores."""
    workspace = Workspace.scratch(spark)
    output_dir = _results_folder(spark)
    session = create_small_state_session(
        spark, estimate_num_partitions(load(spark, data_dir, "scored_transactions"))
    )
    sources = {
        workspace.path(name): load(session, data_dir, name)
        for name in ("scored_transactions", "label_updates")
    }
    replay_multiple_streams(
        sources,
        lambda *streams: feedback.start_feedback_monitor(
            *streams, output_dir, every=AVAILABLE_NOW
        )[-1],
    )
    return monitors.read_report(spark, output_dir, "feedback").drop(
        "fraud_cents", "caught_cents"
    )


def raw_to_live_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw card files to streaming detection metrics.

    The raw feed and the earliest 80% of card payments are stored, aggregated and used for training.
    The remaining payments are then streamed and scored to produce the returned report:
    one row per ``decline_rate``, at the threshold that declines 1, 2, 5, 10 or 20% of the held-out payments.
    """
    payments = load(spark, data_dir, "card_transactions")
    workspace = Workspace.scratch(spark)
    (is_historical,), raw_lines = time_quantile_conditions(
        payments, 0.8
    ), feeds.load_feed(spark, data_dir, "card_csv")
    job = partial(
        detection.run_detection,
        workspace,
        raw_lines,
        payments.filter(is_historical),
        every=AVAILABLE_NOW,
    )
    replay(
        payments.filter(~is_historical),
        workspace.path("inbox"),
        lambda stream: job(stream)[-1],
    )
    report = detection.get_current_detection_metrics(workspace)
    return report.select(
        "decline_rate", *SWEEP_COLUMNS, "total_count", "scored_count", "fraud_count"
    )
