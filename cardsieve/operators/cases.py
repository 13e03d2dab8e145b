"""Case enrichment for fraud investigators. Payments are ordered by transaction ID, which increases over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cardsieve.functions.display import format_money, format_payment
from cardsieve.functions.numbers import null_to_zero
from cardsieve.operators.joins import lookup_join, prefilter_by_keys
from cardsieve.operators.ordering import last_n_per_key
from cardsieve.operators.projection import PrincipalComponents

CASE_FEATURES = ("feature1", "feature2", "feature3", "feature4", "feature5")
SIMILARITY_FEATURES = CASE_FEATURES[:3]
CASE_FORMULA = (
    "feature1 + 0.1D * feature2 * feature3 + 0.2D * greatest(feature4, feature5)"
)
NEIGHBOR_DETAILS = ("is_fraud", "amount", "merchant_category")
PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "age",
    "postcode",
    "num_products",
    "customer_since",
)


def recent_payments(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return each customer's latest ``limit`` payments, with ``recency`` and ``display_line`` columns."""
    recent_df = last_n_per_key(
        payments.filter("customer_id IS NOT NULL"),
        "customer_id",
        "transaction_id",
        limit,
    )
    return recent_df.withColumn(
        "display_line", format_payment("transaction_id", "amount", "merchant_category")
    )


def with_profile(cases: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Add the customer profile columns, which are null for unknown customers."""
    profiles = prefilter_by_keys(
        cardholders.select("customer_id", *PROFILE_COLUMNS), cases, "customer_id"
    )
    return lookup_join(cases, profiles, "customer_id")


def with_recent_ids(
    cases: DataFrame, payments: DataFrame, limit: int = 10
) -> DataFrame:
    """Add ``recent_ids``: the customer's latest transaction IDs across the whole table, newest first."""
    recent_df = (
        recent_payments(prefilter_by_keys(payments, cases, "customer_id"), limit)
        .groupBy("customer_id")
        .agg(sort_array(collect_list("transaction_id"), asc=False).alias("recent_ids"))
    )
    return lookup_join(cases, recent_df, "customer_id").withColumn(
        "recent_ids", coalesce("recent_ids", array())
    )


def compare_to_baseline(
    cases: DataFrame,
    payments: DataFrame,
    features: Sequence[str] = CASE_FEATURES,
    limit: int = 20,
) -> DataFrame:
    """Return one row per case and feature, with its value and its mean over the customer's last ``limit`` payments."""
    baselines = (
        recent_payments(prefilter_by_keys(payments, cases, "customer_id"), limit)
        .groupBy("customer_id")
        .agg(
            count("*").alias("_rows"),
            array(*[avg(name) for name in features]).alias("_means"),
        )
    )
    comparisons = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("current_value"),
            get("_means", index).alias("baseline_mean"),
        )
        for index, name in enumerate(features)
    ]
    return lookup_join(cases, baselines, "customer_id").select(
        "transaction_id",
        inline(array(*comparisons)),
        null_to_zero("_rows").alias("baseline_rows"),
    )


def explode_neighbors(cases: DataFrame, with_self: bool) -> DataFrame:
    """Explode ``neighbors`` into one row per entry, ranked from 1. ``with_self`` prepends the case itself."""
    _, key, *detail_cols = cases.schema["neighbors"].dataType.elementType.names
    neighbors = col("neighbors")
    if with_self:
        neighbors = concat(
            array(struct(lit(0.0).alias("distance"), key, *detail_cols)), neighbors
        )
    return cases.select(
        key, posexplode(neighbors).alias("place", "neighbor")
    ).selectExpr(
        key,
        "place + 1 AS neighbor_rank",
        f"neighbor.{key} AS neighbor_id",
        "neighbor.distance",
        *[f"neighbor.{name}" for name in detail_cols],
    )


def build_plot_points(cases: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Project each case and its ``neighbors`` to plot coordinates, with a label-based ``color`` and a ``caption``.

    Each neighbor must include ``NEIGHBOR_DETAILS`` and the input features of ``components``.
    """
    points = components.project(explode_neighbors(cases, with_self=True)).drop(
        *components.features
    )
    label_text = expr(
        "CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'genuine' ELSE 'unlabelled' END"
    )
    return points.withColumns(
        {
            "color": expr(
                "CASE is_fraud WHEN 1 THEN 'red' WHEN 0 THEN 'green' ELSE 'grey' END"
            ),
            "caption": concat_ws(
                " | ",
                "neighbor_id",
                label_text,
                format_money("amount"),
                "merchant_category",
            ),
        }
    )
