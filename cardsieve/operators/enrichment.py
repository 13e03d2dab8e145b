"""Enrich payments and scores with attributes from related tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cardsieve.cluster import fits_broadcast, materialize
from cardsieve.operators.joins import lookup_join

SEGMENTS = ("card_type", "entry_type", "mcc", "city", "age_band")
UNKNOWN_CATEGORY = "Unknown"


def with_dimensions(
    payments: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    cities: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Add the issued card type, customer details, home and city coordinates and merchant category to each payment."""
    customers_df = cardholders.selectExpr(
        "customer_id",
        "first_name AS customer_first_name",
        "last_name AS customer_last_name",
        "age AS customer_age",
        "city",
        "home.lat AS home_lat",
        "home.lon AS home_lon",
    )
    dimensions = {
        "card_id": cards.selectExpr("card_id", "card_type AS issued_card_type"),
        "customer_id": customers_df,
        "mcc": categories.select("mcc", "merchant_category"),
    }
    enriched_df = payments
    for join_key, dimension_df in dimensions.items():
        enriched_df = lookup_join(
            enriched_df, dimension_df, join_key, key_source=payments
        )
    geocoded_df = lookup_join(
        enriched_df,
        cities.selectExpr("city", "lat AS city_lat", "lon AS city_lon"),
        "city",
    )
    return geocoded_df.withColumn(
        "merchant_category", coalesce("merchant_category", lit(UNKNOWN_CATEGORY))
    )


def distinct_payment_details(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, deduplicated by transaction ID. Rows sharing an ID are duplicates, so no data is lost."""
    return payments.select("transaction_id", *columns).dropDuplicates(
        ["transaction_id"]
    )


def with_payment_details(
    scores: DataFrame, payments: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add payment columns to each score, deduplicating payments first to avoid join fan-out."""
    return lookup_join(
        scores, distinct_payment_details(payments, columns), "transaction_id"
    )


def with_segments(
    scores: DataFrame, payments: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Add the payment and customer ``SEGMENTS`` columns to each score. Unknown values are null."""
    enriched_df = with_payment_details(
        scores, payments, ["customer_id", "card_type", "entry_type", "mcc"]
    )
    customers_df = cardholders.selectExpr(
        "customer_id", "city", "floor(age / 10) * 10 AS age_band"
    )
    return lookup_join(
        enriched_df if fits_broadcast(customers_df) else materialize(enriched_df),
        customers_df,
        "customer_id",
    )


def with_review_context(
    errors: DataFrame, payments: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Add merchant, entry type and customer details to the distinct payments in ``errors`` for analyst review."""
    details_df = distinct_payment_details(
        payments, ["customer_id", "merchant", "entry_type"]
    )
    customers_df = cardholders.selectExpr(
        "customer_id", "age AS customer_age", "city AS customer_city"
    )
    review_df = errors.join(details_df, "transaction_id", "left")
    enriched_df = lookup_join(
        review_df, customers_df, "customer_id", key_source=payments
    )
    return enriched_df.select(*review_df.columns, "customer_age", "customer_city")
