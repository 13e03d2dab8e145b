"""Behavioural features for cards and merchant categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
)

from cardsieve.cluster import materialize_for_join
from cardsieve.functions.columns import alias_columns
from cardsieve.functions.numbers import cents, money_mean
from cardsieve.functions.times import MICROS_PER_DAY
from cardsieve.operators.history import HistoricalMax, HistoricalSum, with_history
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import latest_per_key

REQUIRED_COLUMNS = ("card_number", "amount", "ts", "mcc")
TRAILING_DAYS = (7, 30, 60)

# Input features of the card model.
MODEL_FEATURES = (
    "transaction_count",
    "avg_amount",
    "p95_amount",
    "fraud_ratio",
    "fraud_ratio_per_mcc",
    "avg_amount_7d",
    "avg_amount_30d",
    "avg_amount_60d",
)

# The fraud ratio is null for a card or category with no labels. The model imputes 0 (no known fraud).
MODEL_DEFAULTS = {"fraud_ratio": 0.0, "fraud_ratio_per_mcc": 0.0}

# An approximate percentile of n values has a rank error of at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2500


def filter_complete_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null card, amount, timestamp and category, as the rest of this module expects."""
    return payments.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def filter_labelled_payments(payments: DataFrame) -> DataFrame:
    """Keep complete payments that have a fraud label."""
    return filter_complete_payments(payments).filter("is_fraud IS NOT NULL")


def category_rates(payments: DataFrame, category: str = "mcc") -> DataFrame:
    """Compute the fraud ratio per category. The denominator includes unlabelled payments."""
    counts = payments.groupBy(category).agg(
        count("*").alias("tx_count"), F.sum("is_fraud").alias("fraud_count")
    )
    return counts.withColumn(
        f"fraud_ratio_per_{category}", try_divide("fraud_count", "tx_count")
    )


def with_category_rate(payments: DataFrame, category: str = "mcc") -> DataFrame:
    """Add the fraud ratio of each payment's category, computed over the whole table."""
    rates = category_rates(payments, category).drop("tx_count", "fraud_count")
    return lookup_join(payments, materialize_for_join(rates), category)


def with_rolling_averages(
    payments: DataFrame,
    window_days: Sequence[int] = TRAILING_DAYS,
    key: str = "card_number",
) -> DataFrame:
    """Add ``avg_amount_<N>d``: the card's mean amount over the N days up to and including the payment's timestamp."""
    measures = {
        f"{column}_{days}": HistoricalSum(column, days)
        for days in window_days
        for column in ("_cents", "_one")
    }
    totals = with_history(
        payments.withColumns({"_cents": cents("amount"), "_one": lit(1)}),
        key,
        "ts",
        measures,
    )
    rolling_averages = [
        expr(f"_cents_{days} / _one_{days} / 100 AS avg_amount_{days}d")
        for days in window_days
    ]
    return totals.select(*payments.columns, *rolling_averages)


def latest_payments(payments: DataFrame) -> DataFrame:
    """Each card's newest payment; of several at one instant, that with the greatest id."""
    return latest_per_key(payments, "card_number", ["ts", "transaction_id"])


def spending_aggregates() -> dict[str, Column]:
    """Return the mergeable per-card aggregates, which can also be updated incrementally in a streaming query."""
    return {
        "transaction_count": count("*"),
        "avg_amount": money_mean("amount"),
        "p95_amount": percentile_approx("amount", 0.95, PERCENTILE_ACCURACY),
        "max_amount": F.max("amount"),
        "fraud_tx_count": F.sum("is_fraud"),
    }


def summarize_cards(
    payments: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Return one row per card with lifetime aggregates and features as of its latest payment.

    The payments are scanned twice. The first pass aggregates cards and categories together, and its counts identify
    hot keys. Rolling averages are needed at only one timestamp per card, so the second pass uses conditional
    aggregates instead of windows. This lets each task partially aggregate high-volume cards before the shuffle by card.
    """
    stack_expr = "stack(2, card_number, merchant_name, NULL, NULL, NULL, mcc) AS (card_number, merchant_name, mcc)"
    # Count distinct merchants in this pass: combining a distinct count with the percentile would make Spark keep a
    # percentile sketch for every (card, merchant) pair.
    key_stats = materialize_for_join(
        payments.selectExpr("unix_micros(ts) AS micros", "is_fraud", stack_expr)
        .groupBy("card_number", "mcc")
        .agg(
            count("*").alias("row_count"),
            F.max("micros").alias("_latest"),
            count_distinct("merchant_name").alias("unique_merchants"),
            try_divide(F.sum("is_fraud"), count("*")).alias("fraud_ratio_per_mcc"),
        )
    )
    card_stats = key_stats.filter("mcc IS NULL")
    mcc_stats = key_stats.filter("card_number IS NULL")
    card_lookup = card_stats.select("card_number", "_latest", "unique_merchants")
    payments_with_age = lookup_join(
        payments, card_lookup, "card_number", "inner", key_counts=card_stats
    ).withColumns(
        {"_age": expr("_latest - unix_micros(ts)"), "_cents": cents("amount")}
    )
    rolling_averages = {
        f"avg_amount_{days}d": expr(
            f"avg(_cents) FILTER (WHERE _age <= {days * MICROS_PER_DAY}) / 100"
        )
        for days in window_days
    }
    card_aggregates = payments_with_age.groupBy("card_number", "unique_merchants").agg(
        *alias_columns(spending_aggregates() | rolling_averages),
        avg("is_fraud").alias("fraud_ratio"),
        expr("max_by(mcc, struct(transaction_id, mcc)) FILTER (WHERE _age = 0) AS mcc"),
    )
    cards = lookup_join(
        card_aggregates,
        mcc_stats.select("mcc", "fraud_ratio_per_mcc"),
        "mcc",
        key_counts=mcc_stats,
    )
    return cards.select(
        "card_number",
        "transaction_count",
        "avg_amount",
        "p95_amount",
        "max_amount",
        "unique_merchants",
        "fraud_tx_count",
        "fraud_ratio",
        "fraud_ratio_per_mcc",
        *rolling_averages,
    )


def summarize_latest_payments(
    payments: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Return the ``summarize_cards`` columns with counts, amounts and labels from each card's latest payment only.

    Models trained on single-payment snapshots need their features in this form.
    """
    history_cols = [
        "fraud_ratio_per_mcc",
        *[f"avg_amount_{days}d" for days in window_days],
    ]
    latest_features = latest_payments(payments).selectExpr(
        "card_number",
        "1L AS transaction_count",
        "amount AS avg_amount",
        "amount AS p95_amount",
        "amount AS max_amount",
        "bigint(merchant_name IS NOT NULL) AS unique_merchants",
        "bigint(is_fraud) AS fraud_tx_count",
        "double(is_fraud) AS fraud_ratio",
    )
    return latest_features.join(
        summarize_cards(payments, window_days).select("card_number", *history_cols),
        "card_number",
    )


def with_prior_features(payments: DataFrame, window_days: int = 30) -> DataFrame:
    """Add card and category features computed from strictly earlier payments to avoid label leakage."""
    inputs = payments.withColumns(
        {
            "_one": lit(1),
            "_cents": cents("amount"),
            "_labelled": isnotnull("is_fraud").cast("int"),
        }
    )
    card_aggs = {
        "prior_count": HistoricalSum("_one", include_now=False),
        "prior_max_amount": HistoricalMax("amount", include_now=False),
        "_card_cents": HistoricalSum("_cents", include_now=False),
        "_card_labelled": HistoricalSum("_labelled", include_now=False),
        "_card_frauds": HistoricalSum("is_fraud", include_now=False),
        "_recent_rows": HistoricalSum("_one", window_days, include_now=False),
        "_recent_cents": HistoricalSum("_cents", window_days, include_now=False),
    }
    mcc_aggs = {
        "_mcc_rows": HistoricalSum("_one", include_now=False),
        "_mcc_labelled": HistoricalSum("_labelled", include_now=False),
        "_mcc_frauds": HistoricalSum("is_fraud", include_now=False),
    }
    totals = with_history(
        with_history(inputs, "card_number", "ts", card_aggs),
        "mcc",
        "ts",
        mcc_aggs,
        source=inputs,
    )
    return totals.select(
        *payments.columns,
        "prior_count",
        expr("try_divide(_card_cents, prior_count) / 100 AS prior_avg_amount"),
        "prior_max_amount",
        expr("try_divide(_card_frauds, _card_labelled) AS prior_fraud_ratio"),
        expr(
            f"try_divide(_recent_cents, _recent_rows) / 100 AS prior_avg_amount_{window_days}d"
        ),
        expr(
            "CASE WHEN _mcc_labelled > 0 THEN _mcc_frauds / _mcc_rows END AS prior_fraud_ratio_per_mcc"
        ),
    )
