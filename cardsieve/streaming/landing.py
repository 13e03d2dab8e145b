"""Streaming jobs that ingest data into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.cleaning import with_high_amount
from cardsieve.operators.monitoring import with_clean_score
from cardsieve.operators.ordering import latest_per_key
from cardsieve.sources.feeds import (
    WEB_FEED_COLUMNS,
    parse_web_feed,
    clear_accepted_raw_lines,
)
from cardsieve.sources.tables import schema_of
from cardsieve.sources.versioned import Step, VersionedTable
from cardsieve.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    append_rows,
    commit_batches,
)

# Sort key for a payment's label reports: the report with the highest values is the latest.
REPORT_ORDER = ("label_day", "update_id")


def land_scores(
    scores: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append scored payments to the table that monitors read, converting NaN scores to null."""
    return append_rows(
        with_clean_score(scores.to(schema_of("scored_transactions"))), folder, every
    )


def land_payment_features(
    payments: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append each payment with its ``high_amount`` feature, in the batch in which it arrives."""
    return append_rows(with_high_amount(payments), folder, every)


def land_web_feed(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Ingest JSON lines in either web feed layout, partitioned by status.

    Accepted and quarantined lines share one sink, so each batch is parsed once and both are committed atomically.
    """
    return append_rows(
        clear_accepted_raw_lines(parse_web_feed(lines)),
        folder,
        every,
        partition_by=["status"],
    )


def read_accepted_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed payment records accepted by ``land_web_feed``."""
    return spark.read.parquet(folder).filter("status = 'ok'").select(*WEB_FEED_COLUMNS)


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by ``land_web_feed``, with their file name, raw text and status."""
    return spark.read.parquet(folder).filter("status != 'ok'").drop(*WEB_FEED_COLUMNS)


def initialize_payments_table(table: VersionedTable, payments: DataFrame) -> None:
    """Run the idempotent initial load of payments, adding null columns that track each label's source report."""
    null_report_columns = {
        name: lit(None).cast(schema_of("label_updates")[name].dataType)
        for name in REPORT_ORDER
    }
    table.write(payments.withColumns(null_report_columns), step=("first load", 0))


def merge_label_reports(
    reports: DataFrame,
    table: VersionedTable,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Merge each batch as a new version, keeping the latest report per payment regardless of arrival order."""

    def merge_batch(batch_df: DataFrame, step: Step) -> None:
        latest_df = latest_per_key(batch_df, "transaction_id", REPORT_ORDER)
        table.merge(
            latest_df,
            "transaction_id",
            step,
            ["is_fraud", *REPORT_ORDER],
            REPORT_ORDER,
            check_keys=False,
        )

    return commit_batches(
        reports, f"{table.folder}/report_progress", merge_batch, every=every
    )
