"""Jobs that build case files for investigators and explain model scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsieve.cluster import materialize
from cardsieve.jobs.reports import Tables, deliver
from cardsieve.models.model import FraudModel
from cardsieve.operators import cases, shapley
from cardsieve.operators.cases import CASE_FEATURES, SIMILARITY_FEATURES
from cardsieve.operators.neighbors import with_neighbors
from cardsieve.operators.projection import fit_pca
from cardsieve.operators.sampling import sample_n_rows


def with_nearest_neighbors(
    selected_payments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the ten nearest payments as ``neighbors``, with the fields needed to display and plot them."""
    return with_neighbors(
        selected_payments,
        payments,
        SIMILARITY_FEATURES,
        carry=[*cases.NEIGHBOR_DETAILS, *SIMILARITY_FEATURES],
    )


def build_case_files(
    selected_payments: DataFrame,
    payments: DataFrame,
    cardholders: DataFrame,
    scorer: shapley.Scorer,
    folder: str,
) -> Tables:
    """Write and return four investigation tables for ``selected_payments``, a subset of ``payments``.

    ``cases`` holds each payment with its customer's profile, recent payments and ten nearest neighbors;
    ``baselines`` compares its features to the customer's baseline; ``contributions`` holds each feature's Shapley
    contribution to its score; and ``coordinates`` holds the PCA projection of the payment and its neighbors.
    """
    selected_payments = materialize(selected_payments)
    payments_with_neighbors = materialize(
        with_nearest_neighbors(selected_payments, payments)
    )
    case_files = cases.with_recent_ids(
        cases.with_profile(payments_with_neighbors, cardholders), payments
    ).select(
        "transaction_id",
        "customer_id",
        "amount",
        *cases.PROFILE_COLUMNS,
        "recent_ids",
        col("neighbors.transaction_id").alias("similar_ids"),
        expr(
            "bigint(size(filter(neighbors, neighbor -> neighbor.is_fraud = 1))) AS similar_fraud_count"
        ),
    )
    background = shapley.mean_background(payments, CASE_FEATURES)
    components = fit_pca(payments, SIMILARITY_FEATURES)
    tables = {
        "cases": case_files,
        "baselines": cases.compare_to_baseline(selected_payments, payments),
        "contributions": shapley.contributions(
            selected_payments, CASE_FEATURES, scorer, background
        ),
        "coordinates": cases.build_plot_points(payments_with_neighbors, components),
    }
    return deliver(tables, folder)


def explain_model(
    model: FraudModel,
    selected_payments: DataFrame,
    train_df: DataFrame,
    background: int = 100,
) -> DataFrame:
    """Return Shapley contributions to the fraud probability, using a random sample of training rows as background."""
    features = model.inputs.features
    background_rows = sample_n_rows(train_df, background).select(*features).collect()
    contributions = shapley.contributions(
        selected_payments,
        features,
        lambda df: model.with_probability(df, "score"),
        background_rows,
    )
    return contributions.withColumnRenamed("score", "probability")
