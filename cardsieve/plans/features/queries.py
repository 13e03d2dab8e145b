"""Card and customer features, and training sets built from them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from cardsieve.jobs import features as jobs
from cardsieve.operators import card_features, customer_features
from cardsieve.operators.joins import merge_features
from cardsieve.plans import AS_OF
from cardsieve.sources.tables import load
from cardsieve.workspace import Workspace


def _load_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_features.filter_complete_payments(
        load(spark, data_dir, "card_transactions")
    )


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per merchant category."""
    return card_features.category_rates(_load_card_payments(spark, data_dir))


def attach_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card payment with the fraud rate of its merchant category."""
    return card_features.with_category_rate(
        _load_card_payments(spark, data_dir)
    ).select(
        "transaction_id",
        "card_number",
        "mcc",
        "amount",
        "is_fraud",
        "fraud_ratio_per_mcc",
    )


def card_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the card's trailing 7-, 30- and 60-day average amount to each payment."""
    payments = _load_card_payments(spark, data_dir).select(
        "transaction_id", "card_number", "ts", "amount"
    )
    return card_features.with_rolling_averages(payments)


def card_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete payment for each card."""
    return card_features.latest_payments(_load_card_payments(spark, data_dir)).select(
        "card_number",
        "transaction_id",
        "ts",
        "amount",
        "mcc",
        "merchant_name",
        "is_fraud",
    )


def card_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card features for snapshot models, with counts, amounts and labels from the latest payment only."""
    return card_features.summarize_latest_payments(_load_card_payments(spark, data_dir))


def card_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behavioural features for every card and return the published table."""
    return jobs.publish_card_features(
        Workspace.scratch(spark), load(spark, data_dir, "card_transactions")
    )


def card_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each card payment's label to the card's published features."""
    workspace = Workspace.scratch(spark)
    payments = load(spark, data_dir, "card_transactions")
    jobs.publish_card_features(workspace, payments)
    return jobs.build_card_training_data(workspace, payments)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled card payments with features from strictly earlier payments, to avoid data leakage."""
    payments = _load_card_payments(spark, data_dir).select(
        "transaction_id", "is_fraud", *card_features.REQUIRED_COLUMNS
    )
    labelled = card_features.with_prior_features(payments).filter(
        "is_fraud IS NOT NULL"
    )
    return labelled.drop(*card_features.REQUIRED_COLUMNS)


def high_amount_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shop payments with the high-amount flag and a surrogate key, and return the published table."""
    return jobs.publish_payment_features(
        Workspace.scratch(spark), load(spark, data_dir, "web_transactions")
    )


def customer_30d_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's spending over the last 30 days."""
    return customer_features.window_features(
        load(spark, data_dir, "daily_transactions"), AS_OF
    )


def customer_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by customer and merchant over the last 30 days."""
    return customer_features.merchant_features(
        load(spark, data_dir, "daily_transactions"), AS_OF
    )


def customer_merchant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending concentration: payments per merchant and the total across merchants."""
    payments = load(spark, data_dir, "daily_transactions")
    return customer_features.window_features(
        payments, AS_OF, customer_features.MERCHANT_ROLLUP_FEATURES
    )


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sixteen customer features over five windows and return the published table."""
    payments = load(spark, data_dir, "daily_transactions")
    return jobs.publish_customer_features(Workspace.scratch(spark), payments, AS_OF)


def customer_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer features and return their catalog metadata: type, coverage, key and tags."""
    workspace = Workspace.scratch(spark)
    jobs.publish_customer_features(
        workspace, load(spark, data_dir, "daily_transactions"), AS_OF
    )
    return workspace.features.list_features(jobs.CUSTOMER_FEATURES)


def customer_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day customer features for the last 13 weekly as-of dates."""
    dates = [AS_OF - timedelta(weeks=weeks) for weeks in range(13)]
    payments = load(spark, data_dir, "daily_transactions")
    return jobs.backfill_customer_features(
        payments, dates, Workspace.scratch(spark).path("weekly_features")
    )


def customer_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer features as of mid-March, refresh as of late April, and return each row's upsert outcome."""
    workspace = Workspace.scratch(spark)
    payments = load(spark, data_dir, "daily_transactions")
    jobs.refresh_customer_features(workspace, payments, date(2025, 3, 15))
    refreshed = jobs.refresh_customer_features(workspace, payments, AS_OF)
    leading_columns = ["customer_id", "as_of", "outcome"]
    return refreshed.select(*leading_columns, *refreshed.drop(*leading_columns).columns)


def merge_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly spending, card counts and case history, keeping customers present in any of the three."""
    weekly_features = customer_features.feature_grid([7], ["tx_count", "avg_amount"])
    spending = customer_features.window_features(
        load(spark, data_dir, "daily_transactions"), AS_OF, weekly_features
    )
    cards = (
        load(spark, data_dir, "cards")
        .groupBy("customer_id")
        .agg(count("*").alias("card_count"))
    )
    cases = (
        load(spark, data_dir, "case_transactions")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(count("*").alias("case_count"), avg("feature1").alias("avg_feature1"))
    )
    return merge_features([spending, cards, cases], "customer_id")


def customer_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer model's input: labelled payments with customer features and no missing values."""
    payments = load(spark, data_dir, "daily_transactions")
    return jobs.write_customer_model_input(Workspace.scratch(spark), payments, AS_OF)[0]
