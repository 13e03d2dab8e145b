"""Queries for payment validation, sampling, enrichment and encoding."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer

from cardsieve.functions import payloads
from cardsieve.operators import cleaning, encoding, sampling
from cardsieve.operators.enrichment import with_dimensions
from cardsieve.operators.monitoring import count_labels
from cardsieve.plans import FIRST_CUTOFF
from cardsieve.sources.tables import load
from cardsieve.sources.text import write_parquet
from cardsieve.workspace import Workspace

log = logging.getLogger(__name__)

SESSION_FEATURES = (
    "channel",
    "country",
    "card_type",
    "customer_segment",
    "merchant_category",
    "attempts",
    "items_in_cart",
    "login_duration",
)


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid payments with the data quality rules they fail, and log the invalid record count."""
    payments = load(spark, data_dir, "daily_transactions").select(
        "transaction_id", "amount", "card_type", "merchant"
    )
    invalid_df = cleaning.find_bad_records(payments)
    log.info("%d bad records", invalid_df.count())
    return invalid_df


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and invalid payment counts, and the failure count for each data quality rule."""
    return cleaning.count_bad_records(load(spark, data_dir, "daily_transactions"))


def preview_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten payments by ID as a deterministic preview."""
    return cleaning.preview(load(spark, data_dir, "daily_transactions"))


def observed_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of payments observed by the end of January."""
    return count_labels(
        cleaning.filter_by_cutoff(
            load(spark, data_dir, "daily_transactions"), FIRST_CUTOFF
        )
    )


def half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 50% sample for cheaper model runs, and return all payments with a ``sampled`` flag."""
    payments = load(spark, data_dir, "daily_transactions")
    write_parquet(
        sampling.sample_rows(payments, 0.5), Workspace.scratch(spark).path("sample")
    )
    return payments.select(
        "transaction_id", "amount", "is_fraud", sampling.in_sample(0.5).alias("sampled")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled payments 70/30, stratified by fraud label."""
    labelled_df = load(spark, data_dir, "daily_transactions").filter(
        "is_fraud IS NOT NULL"
    )
    return sampling.with_stratified_split(
        labelled_df.select("transaction_id", "is_fraud", "amount"), 0.3
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with card and customer details, coordinates and the merchant category name."""
    tables = (
        "daily_transactions",
        "cards",
        "cardholders",
        "cities",
        "merchant_categories",
    )
    return with_dimensions(*[load(spark, data_dir, table) for table in tables]).select(
        "transaction_id",
        "customer_id",
        "amount",
        "mcc",
        "issued_card_type",
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "city",
        "home_lat",
        "home_lon",
        "city_lat",
        "city_lon",
        "merchant_category",
    )


def channel_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop payments by channel and label, including each label's total across channels."""
    counts = count_labels(load(spark, data_dir, "web_transactions"), "channel")
    return counts.withColumn(
        "label_total", F.sum("tx_count").over(Window.partitionBy("is_fraud"))
    )


def scoring_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each payment's features as JSON requests in records and split format, and parse the former back."""
    feature_cols = ["amount", "merchant_id", "high_amount"]
    payments = cleaning.with_high_amount(load(spark, data_dir, "web_transactions"))
    requests = payments.select(
        "transaction_id",
        payloads.build_records_request(feature_cols).alias("records_json"),
        payloads.build_split_request(feature_cols).alias("split_json"),
    )
    parsed_records = payloads.parse_records_request(
        "records_json", payments.select(*feature_cols).schema
    )
    return requests.select("*", inline_outer(parsed_records))


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode shop payments as numeric feature vectors, saving the category codes and feature types for scoring."""
    payments = load(spark, data_dir, "web_transactions").dropna(
        subset=[*SESSION_FEATURES, "amount", "is_fraud"]
    )
    feature_types = encoding.infer_feature_kinds(payments, SESSION_FEATURES)
    log.info("feature kinds: %s", feature_types)
    codes_table = Workspace.scratch(spark).table("category_codes")
    categorical_cols = [
        name
        for name, feature_type in feature_types.items()
        if feature_type == "categorical"
    ]
    codes_table.write(
        encoding.category_codes(payments, categorical_cols),
        notes={"kinds": feature_types},
    )
    encoded_df = encoding.with_feature_vector(
        payments, feature_types, codes_table.read()
    )
    return encoded_df.select("transaction_id", "is_fraud", "amount", "features")
