"""Monitoring reports that are refreshed after every micro-batch.

The jobs reuse the batch operators and set no watermark, so late data is never dropped. Each job stores
its reports as versioned tables in its output directory; ``read_report`` returns a report's latest version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve.cluster import run_concurrently
from cardsieve.functions.columns import alias_columns
from cardsieve.operators import monitoring
from cardsieve.operators.card_features import (
    filter_complete_payments,
    spending_aggregates,
)
from cardsieve.operators.ordering import newest
from cardsieve.sources.versioned import Step, VersionedTable
from cardsieve.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    commit_aggregate,
    commit_batches,
)


def _get_report_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/{name}")


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _get_report_table(spark, folder, name).read()


def watch_channel_counts(
    payments: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain two payment count reports: ``channels`` (by channel and label, sorted) and ``labels`` (by label)."""
    channels_table, labels_table = (
        _get_report_table(payments.sparkSession, folder, name)
        for name in ("channels", "labels")
    )

    def refresh_reports(counts_df: DataFrame, step: Step) -> None:
        channels_table.write(
            counts_df.coalesce(1).sortWithinPartitions("channel", "is_fraud"), step
        )
        labels_table.write(
            channels_table.read()
            .groupBy("is_fraud")
            .agg(F.sum("tx_count").alias("tx_count")),
            step,
        )

    return commit_aggregate(
        monitoring.count_labels(payments, "channel"),
        channels_table,
        refresh_reports,
        every=every,
    )


def watch_amounts(
    payments: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the ``histogram`` report: amounts in 20 bins from 0 to 1000, plus underflow and overflow bins."""
    report_table = _get_report_table(payments.sparkSession, folder, "histogram")
    return commit_aggregate(
        monitoring.fixed_histogram(payments), report_table, every=every
    )


def watch_detection(
    scores: DataFrame,
    folder: str,
    thresholds: Sequence[float] = monitoring.THRESHOLDS,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the cumulative ``detection`` report for the whole stream. The state is a single row."""
    report_table = _get_report_table(scores.sparkSession, folder, "detection")
    return commit_aggregate(
        monitoring.detection_report(scores, thresholds), report_table, every=every
    )


def watch_recent_detection(
    scores: DataFrame,
    folder: str,
    threshold: float = monitoring.ALERT_THRESHOLD,
    size: int = 1000,
    short_size: int = 200,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the ``window`` report (the latest ``size`` scores) and its ``detection`` and ``histograms`` reports.

    The latest rows overall are always in the previous window or the current batch, so the window is the only
    state required.
    """
    spark = scores.sparkSession
    window_table = _get_report_table(spark, folder, "window")

    def refresh_reports(batch_df: DataFrame, step: Step) -> None:
        candidates_df = (
            batch_df.unionByName(window_table.read().drop("recency"))
            if window_table.latest()
            else batch_df
        )
        window_table.write(newest(candidates_df, size), step)
        window_df = window_table.read()
        reports = {
            "detection": monitoring.detection_report(window_df, [threshold]),
            "histograms": monitoring.recent_histograms(
                window_df, [size, min(short_size, size)]
            ),
        }
        run_concurrently(
            spark,
            lambda name: _get_report_table(spark, folder, name).write(
                reports[name], step
            ),
            reports,
        )

    return commit_batches(scores, f"{folder}/progress", refresh_reports, every=every)


def watch_cards(
    payments: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the ``cards`` report, with one row per card. Each batch upserts only the cards that changed.

    The 95th percentile and distinct merchant count are approximated with sketches to keep per-card state small.
    """
    cards_table = _get_report_table(payments.sparkSession, folder, "cards")
    # Hash the name because the HLL sketch ignores empty strings.
    merchant_hash = when(isnotnull("merchant_name"), xxhash64("merchant_name"))
    unique_merchants = hll_sketch_estimate(hll_sketch_agg(merchant_hash, 12)).alias(
        "unique_merchants"
    )
    summary_df = (
        filter_complete_payments(payments)
        .groupBy("card_number")
        .agg(*alias_columns(spending_aggregates()), unique_merchants)
    )

    def upsert_cards(updates_df: DataFrame, step: Step) -> None:
        if cards_table.latest():
            cards_table.merge(
                updates_df, "card_number", step, insert=True, check_keys=False
            )
        else:
            cards_table.write(updates_df, step)

    return commit_aggregate(summary_df, cards_table, upsert_cards, "update", every)
