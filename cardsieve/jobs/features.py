"""Jobs that build, publish and refresh feature tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsieve.cluster import half_size_tasks
from cardsieve.operators import card_features, customer_features
from cardsieve.operators.cleaning import (
    feature_columns,
    with_high_amount,
    with_surrogate_id,
)
from cardsieve.operators.customer_features import (
    METRICS,
    STANDARD_FEATURES,
    Feature,
    Metric,
)
from cardsieve.sources.partitioned import overwrite_date_partitions
from cardsieve.sources.versioned import Step
from cardsieve.workspace import Workspace

CARD_FEATURES = "card_features"
CUSTOMER_FEATURES = "customer_features"
MONTHLY_FEATURES = "customer_month_features"
PAYMENT_FEATURES = "payment_features"
OWNER = "fraud-analytics"


def publish_card_features(
    workspace: Workspace,
    payments: DataFrame,
    name: str = CARD_FEATURES,
    step: Step | None = None,
) -> DataFrame:
    """Publish one row of behavioural features per card, aggregated from its complete payment records."""
    features = card_features.summarize_cards(
        card_features.filter_complete_payments(payments)
    )
    description = "Spending, fraud history and trailing mean amounts of each card, as of its latest payment"
    workspace.features.publish(name, features, "card_number", description, step=step)
    return workspace.features.read(name)


def build_card_training_data(
    workspace: Workspace, payments: DataFrame, name: str = CARD_FEATURES
) -> DataFrame:
    """Return the label and published card features for each complete, labelled payment, without the card number."""
    labels = card_features.filter_labelled_payments(payments).select(
        "transaction_id", "is_fraud", "card_number"
    )
    return workspace.features.attach(labels, {name: card_features.MODEL_FEATURES}).drop(
        "transaction_id", "card_number"
    )


def _build_customer_tags(
    features: Sequence[Feature], owner: str, source: str
) -> dict[str, str]:
    window_sizes = ",".join(map(str, sorted({days for _, days in features})))
    return {
        "use_case": "fraud_detection",
        "owner": owner,
        "window_sizes": window_sizes,
        "source": source,
    }


def publish_customer_features(
    workspace: Workspace,
    payments: DataFrame,
    as_of: date,
    features: Sequence[Feature] = STANDARD_FEATURES,
    metrics: Mapping[str, Metric] = METRICS,
    name: str = CUSTOMER_FEATURES,
    owner: str = OWNER,
    source: str = "daily_transactions",
) -> DataFrame:
    """Publish one row of spending features per customer, over lookback windows that end on ``as_of``."""
    features_df = customer_features.window_features(payments, as_of, features, metrics)
    description = f"Spending and merchant use of each customer over lookback windows ending on {as_of}"
    workspace.features.publish(
        name,
        features_df,
        "customer_id",
        description,
        _build_customer_tags(features, owner, source),
    )
    return workspace.features.read(name)


def refresh_customer_features(
    workspace: Workspace,
    payments: DataFrame,
    as_of: date,
    name: str = MONTHLY_FEATURES,
    owner: str = OWNER,
    source: str = "daily_transactions",
) -> DataFrame:
    """Upsert the 30-day features as of a date; the first refresh publishes the table.

    Customers without recent payments keep their existing row. ``as_of`` is each row's feature date and ``outcome``
    records how the last refresh affected it. Refreshing for the same date or an earlier one is a no-op.
    """
    features = customer_features.window_features(payments, as_of)
    step = ("refresh", as_of.toordinal())
    snapshot = features.select(
        "customer_id", lit(as_of).alias("as_of"), *features.columns[1:]
    )
    if workspace.features.exists(name):
        workspace.features.upsert(name, snapshot, outcome="outcome", step=step)
    else:
        tags = _build_customer_tags(customer_features.MONTH_FEATURES, owner, source)
        description = (
            "Spending of each customer over 30 days, as of their last active refresh"
        )
        inserted = snapshot.withColumn("outcome", lit("inserted"))
        workspace.features.publish(
            name, inserted, "customer_id", description, tags, step
        )
    return workspace.features.read(name)


def backfill_customer_features(
    payments: DataFrame, dates: Iterable[date], path: str
) -> DataFrame:
    """Overwrite each date's partition with the 30-day features as of that date. Other partitions are unchanged."""
    dates = list(dates)
    # Use smaller tasks: adjacent dates repeat values within a row, so the shuffle data compresses unusually well.
    with half_size_tasks(payments.sparkSession):
        return overwrite_date_partitions(
            customer_features.window_features_by_date(payments, dates),
            path,
            "as_of",
            dates,
        )


def publish_payment_features(
    workspace: Workspace, payments: DataFrame, name: str = PAYMENT_FEATURES
) -> DataFrame:
    """Publish shop payment features under a surrogate key, adding the high-amount flag and excluding the label."""
    features = with_high_amount(
        payments.select("transaction_id", "amount", "merchant_id", "channel")
    )
    description = "Amount, merchant, channel and high-amount flag of each shop payment"
    workspace.features.publish(name, with_surrogate_id(features), "id", description)
    return workspace.features.read(name)


def write_customer_model_input(
    workspace: Workspace,
    payments: DataFrame,
    as_of: date,
    name: str = "customer_model_input",
) -> tuple[DataFrame, list[str]]:
    """Write the customer model's input table with its feature column names as metadata, and return both."""
    model_input = customer_features.build_model_input(payments, as_of)
    feature_names = feature_columns(model_input, customer_features.NON_FEATURE_COLUMNS)
    table = workspace.table(name)
    return (
        table.read(table.write(model_input, notes={"features": feature_names}).version),
        feature_names,
    )
