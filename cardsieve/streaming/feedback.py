"""Daily detection metrics, updated incrementally as late fraud reports arrive.

The job chains two queries. The first aggregates each batch of scores and reports by payment, collapsing duplicates
into a single event. The second keeps each payment's event history as state. For each payment updated in a batch, it
subtracts the old contribution from the daily totals and adds the new one, so cost scales with batch size and
historical data is never rescanned. Reports can arrive arbitrarily late, so the state has one entry per payment: use
the RocksDB state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.columns import holds
from cardsieve.functions.numbers import cents, share, nan_to_null
from cardsieve.functions.times import utc_date
from cardsieve.operators.monitoring import ALERT_THRESHOLD
from cardsieve.sources.versioned import Step, VersionedTable
from cardsieve.streaming.landing import REPORT_ORDER
from cardsieve.streaming.sinks import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER_INTERVAL,
    append_once,
    get_appended_batches_glob,
    commit_aggregate,
    commit_batches,
)
from cardsieve.streaming.sources import stream_folder

# Maps each daily total to (column to sum, filter condition).
TOTALS = {
    "tx_count": ("scores", "true"),
    "relabelled_count": ("scores", "label IS DISTINCT FROM own_label"),
    "fraud_count": ("scores", "label"),
    "alert_count": ("scores", "alert"),
    "true_alerts": ("scores", "alert AND label"),
    "false_alerts": ("scores", "alert AND NOT label"),
    "fraud_cents": ("cents", "label"),
    "caught_cents": ("cents", "alert AND label"),
}


def _aggregate_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("transaction_id", "score_date", "own_label", "alert").agg(
        count("alert").alias("scores"),
        F.sum("cents").alias("cents"),
        F.max("report").alias("report"),
    )


def _compute_daily_deltas(updated_df: DataFrame) -> DataFrame:
    """Return per-date deltas: the totals over all ``events`` minus the totals before the ``newest`` batch."""
    signed_df = updated_df.selectExpr(
        "stack(2, 1, events, -1, filter(events, e -> e.batch < newest)) AS (sign, events)"
    )
    events_df = signed_df.selectExpr(
        "sign", "array_max(events.report) AS winner", "inline(events)"
    ).filter("scores > 0")
    labelled_df = events_df.withColumn(
        "label", expr("IF(winner IS NULL, own_label, winner.is_fraud)")
    )
    sum_exprs = [
        f"coalesce(sum(sign * {column}) FILTER (WHERE {condition}), 0) {name}"
        for name, (column, condition) in TOTALS.items()
    ]
    return labelled_df.groupBy("score_date").agg(*map(expr, sum_exprs))


def start_feedback_monitor(
    scores: DataFrame,
    reports: DataFrame,
    folder: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Maintain the ``feedback`` report: alert and fraud totals per UTC scoring date, by each payment's latest label.

    Payments without a label report use the label logged with their score. Reports may arrive before scores.
    """
    spark = scores.sparkSession
    events_folder = f"{folder}/events"
    table = VersionedTable(spark, f"{folder}/feedback")
    raw_events_df = scores.select(
        "transaction_id",
        utc_date("ts").alias("score_date"),
        expr("is_fraud = 1 AS own_label"),
        holds(nan_to_null("score") > threshold).alias("alert"),
        cents("amount").alias("cents"),
    ).unionByName(
        reports.select(
            "transaction_id", struct(*REPORT_ORDER, "is_fraud").alias("report")
        ),
        True,
    )

    def append_events(batch_df: DataFrame, step: Step) -> None:
        append_once(_aggregate_events(batch_df), events_folder, step)

    def update_totals(updated_df: DataFrame, step: Step) -> None:
        totals_df = _compute_daily_deltas(updated_df)
        if table.latest():
            combined_df = totals_df.unionByName(table.read().select(*totals_df.columns))
            totals_df = combined_df.groupBy("score_date").agg(
                *[F.sum(name).alias(name) for name in TOTALS]
            )
        rates = {
            "fraud_detection_rate": share("true_alerts", "fraud_count"),
            "fraud_value_detection_rate": share("caught_cents", "fraud_cents"),
        }
        table.write(totals_df.withColumns(rates), step)

    ingest_query = commit_batches(
        raw_events_df, f"{events_folder}/_progress", append_events, every=every
    )
    if every is AVAILABLE_NOW:
        ingest_query.awaitTermination()
    events_df = stream_folder(
        spark,
        get_appended_batches_glob(events_folder),
        _aggregate_events(raw_events_df).schema,
    )
    # current_timestamp() returns the micro-batch timestamp, which stays the same when the batch is replayed.
    timestamped_df = events_df.withColumn("batch", current_timestamp())
    history_df = timestamped_df.groupBy("transaction_id").agg(
        collect_list(struct(*timestamped_df.columns[1:])).alias("events"),
        F.max("batch").alias("newest"),
    )
    return [
        ingest_query,
        commit_aggregate(history_df, table, update_totals, "update", every),
    ]
