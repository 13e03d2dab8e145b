"""Queries that measure the deployed model's fraud detection performance from its score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_number

from cardsieve.functions.display import format_money, format_percent
from cardsieve.jobs.reports import write_score_log_report
from cardsieve.operators import evaluation, monitoring
from cardsieve.operators.enrichment import (
    SEGMENTS,
    with_payment_details,
    with_review_context,
    with_segments,
)
from cardsieve.operators.ordering import newest
from cardsieve.sources.catalog import select_where
from cardsieve.sources.feeds import load_feed
from cardsieve.sources.tables import load
from cardsieve.workspace import Workspace


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scored_transactions")


def monitor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, fraud, genuine, scored and missed-fraud payment counts."""
    return monitoring.summary_counts(_load_score_log(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged payment count and fraud detection rates, by count and value, at each threshold."""
    return monitoring.detection_report(_load_score_log(spark, data_dir)).select(
        *monitoring.SWEEP_COLUMNS
    )


def score_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitoring report from the raw CSV score log, and return its detection table."""
    report = write_score_log_report(
        load_feed(spark, data_dir, "score_csv"), Workspace.scratch(spark).path("report")
    )
    return report["detection"].select(*monitoring.MONITOR_COLUMNS)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of all scores with 50 equal-width bins."""
    return monitoring.histogram(_load_score_log(spark, data_dir))


def recent_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score histograms for the latest 1,000 and latest 200 payments to detect sudden drift."""
    return monitoring.recent_histograms(newest(_load_score_log(spark, data_dir), 1000))


def recent_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detection metrics at the alert threshold for the latest 1,000 payments, formatted for a dashboard."""
    report = monitoring.detection_report(
        newest(_load_score_log(spark, data_dir), 1000), [monitoring.ALERT_THRESHOLD]
    )
    return report.select(
        "threshold",
        format_number("total_count", 0).alias("payments"),
        format_number("detected_count", 0).alias("frauds_detected"),
        format_money("detected_value", "$", grouped=True).alias("value_detected"),
        format_percent("fraud_detection_rate").alias("detection_rate"),
        format_percent("fraud_value_detection_rate").alias("value_detection_rate"),
    )


def most_recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 scored payments."""
    return monitoring.with_clean_score(newest(_load_score_log(spark, data_dir), 50))


def missed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select low-scoring fraudulent payments from the ``score_log`` view using a SQL predicate."""
    missed_df = select_where(
        _load_score_log(spark, data_dir),
        "score_log",
        f"is_fraud = 1 AND score < {monitoring.MISSED_BELOW}",
    )
    return missed_df.select("transaction_id", "ts", "score", "amount")


def daily_alert_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily alert volume each threshold would have produced, with detected and missed fraud."""
    return monitoring.daily_workload(_load_score_log(spark, data_dir))


def detection_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud detection and false decline rates by card type, entry type, category, city and age."""
    payments = load(spark, data_dir, "daily_transactions")
    cardholders = load(spark, data_dir, "cardholders")
    report = monitoring.segment_detection(
        with_segments(_load_score_log(spark, data_dir), payments, cardholders), SEGMENTS
    )
    return report.selectExpr(
        "dimension",
        "segment",
        "threshold",
        "total_count AS tx_count",
        "fraud_count",
        "flagged_count",
        "detected_count",
        "fraud_detection_rate",
        "fraud_value_detection_rate",
        "precision_rate",
        "genuine_decline_rate",
    )


def score_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score quantiles by entry type and card type."""
    segment_cols = ["entry_type", "card_type"]
    scores = with_payment_details(
        _load_score_log(spark, data_dir),
        load(spark, data_dir, "daily_transactions"),
        segment_cols,
    )
    return monitoring.score_quantiles(scores, segment_cols)


def misclassified_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false positives and false negatives with payment and customer context for analyst review."""
    errors = monitoring.find_misclassified(_load_score_log(spark, data_dir)).select(
        "transaction_id", "error_type", "score", "amount"
    )
    payments = load(spark, data_dir, "daily_transactions")
    cardholders = load(spark, data_dir, "cardholders")
    return with_review_context(errors, payments, cardholders)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision and recall at a probability threshold of 0.5."""
    return evaluation.confusion(_load_score_log(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact area under the ROC curve."""
    return evaluation.area_under_roc(_load_score_log(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and detected fraud value at every possible threshold."""
    return evaluation.precision_recall(_load_score_log(spark, data_dir))


def detection_at_decline_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud count and value detected by declining the highest-scoring 5% of payments."""
    return evaluation.decline_detection(
        _load_score_log(spark, data_dir), ties=["transaction_id", "ts"]
    )


def threshold_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's threshold for a 5% false decline rate, and backtest the previous week's threshold."""
    return evaluation.weekly_thresholds(_load_score_log(spark, data_dir))
