"""Payment ingestion and export: raw feeds, file exports and table appends."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cardsieve.functions.columns import holds
from cardsieve.functions.numbers import money_sum
from cardsieve.jobs.reports import load_card_feed
from cardsieve.operators.ordering import last_n_per_key
from cardsieve.operators.profiling import profile_csv
from cardsieve.plans import FIRST_CUTOFF
from cardsieve.sources import catalog, feeds, text
from cardsieve.sources.tables import load
from cardsieve.streaming.sources import split_into_batches
from cardsieve.workspace import Workspace


def ingest_card_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw card feed into clean and quarantine tables, and return every line with its status."""
    tables = load_card_feed(
        feeds.load_feed(spark, data_dir, "card_csv"),
        Workspace.scratch(spark).path("feeds"),
    )
    accepted = tables["clean"].withColumn("status", lit("ok"))
    return accepted.unionByName(tables["quarantine"].drop("raw_line")).select(
        "line_id",
        "status",
        "transaction_id",
        "ts",
        "amount",
        "mcc",
        "merchant_name",
        "auth_code",
        "card_number",
        "is_fraud",
        "lat_lon",
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of both CSV feeds from all their values. Numeric codes remain strings."""
    schemas = {
        "card_csv": feeds.card_feed_schema(),
        "score_csv": feeds.score_log_schema(),
    }
    card_profile, score_profile = (
        profile_csv(
            feeds.load_feed(spark, data_dir, feed), feeds.csv_header(schema)
        ).select(lit(feed).alias("feed"), "*")
        for feed, schema in schemas.items()
    )
    return card_profile.unionByName(score_profile)


def last_arrived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently received records per feed, for spot-checking upstream data."""
    lines = load(spark, data_dir, "feed_lines")
    records = lines.filter(
        "raw_line != '' AND NOT startswith(raw_line, 'transaction_id,')"
    )
    return last_n_per_key(records, "feed", "line_id", 50).select(
        "feed", "recency", "line_id", "file_name", "raw_line"
    )


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write January's payments as CSV, append the rest, and read the output back in a lossless round trip."""
    payments = load(spark, data_dir, "daily_transactions")
    output_dir = Workspace.scratch(spark).path("export")
    in_first_batch = holds(col("transaction_date") <= FIRST_CUTOFF)
    text.write_csv(payments.filter(in_first_batch), output_dir, "overwrite")
    text.write_csv(payments.filter(~in_first_batch), output_dir, "append")
    return text.read_csv(spark, output_dir, payments.schema)


def export_web_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop payments in batches using the JSON feed's schema, and read the output back."""
    payments = load(spark, data_dir, "web_transactions").select(*feeds.WEB_FEED_COLUMNS)
    output_dir = Workspace.scratch(spark).path("export")
    for batch in split_into_batches(payments, 2):
        text.write_jsonl(batch, output_dir, keys=feeds.WEB_FEED_KEYS)
    return text.read_jsonl(spark, output_dir, payments.schema, feeds.WEB_FEED_KEYS)


def append_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two payment batches to a new table, and reconcile row counts, IDs and amounts per business date."""
    payments = load(spark, data_dir, "daily_transactions")
    workspace = Workspace.scratch(spark)
    table_name = workspace.catalog_name("daily_payments")
    catalog.create_empty_table(
        spark, table_name, payments.schema, workspace.path("daily_payments")
    )
    in_first_batch = holds(col("ts") < datetime(2025, 2, 1, tzinfo=timezone.utc))
    for batch in (payments.filter(in_first_batch), payments.filter(~in_first_batch)):
        catalog.append_to_table(batch, table_name)
    return (
        spark.table(table_name)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
            money_sum("amount").alias("total_amount"),
        )
    )
