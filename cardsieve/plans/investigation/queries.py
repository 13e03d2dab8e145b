"""Case investigation: payment history, nearest neighbors and per-payment score explanations."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.investigation import (
    build_case_files,
    explain_model,
    with_nearest_neighbors,
)
from cardsieve.models.training import fit_forest, prepare_training_rows
from cardsieve.operators import cases, shapley
from cardsieve.operators.cases import CASE_FEATURES, CASE_FORMULA, SIMILARITY_FEATURES
from cardsieve.operators.neighbors import with_neighbors
from cardsieve.operators.projection import fit_pca
from cardsieve.sources.tables import load
from cardsieve.workspace import Workspace

NEIGHBOR_COLUMNS = {
    name: f"neighbor_{name.removeprefix('merchant_')}"
    for name in cases.NEIGHBOR_DETAILS
}


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "case_transactions")


def customer_last_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last ten payments with formatted display text."""
    return cases.recent_payments(_payments(spark, data_dir)).select(
        "customer_id",
        "recency",
        "transaction_id",
        "amount",
        "merchant_category",
        "display_line",
    )


def feature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features of each payment under review with the means of the customer's last 20 payments."""
    payments = _payments(spark, data_dir)
    return cases.compare_to_baseline(payments.filter("under_review"), payments)


def nearest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment under review followed by its ten nearest neighbors, with their labels."""
    payments = _payments(spark, data_dir).dropna(subset=list(SIMILARITY_FEATURES))
    under_review = payments.filter("under_review")
    neighbors = with_neighbors(
        under_review, payments, SIMILARITY_FEATURES, carry=cases.NEIGHBOR_DETAILS
    )
    return cases.explode_neighbors(neighbors, with_self=True).withColumnsRenamed(
        NEIGHBOR_COLUMNS
    )


def nearest_transactions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute ten approximate nearest neighbors per payment, with high recall, for fast case lookup."""
    payments = _payments(spark, data_dir)
    neighbors = with_neighbors(
        payments, payments, SIMILARITY_FEATURES, carry=["is_fraud"], slack=0.5
    )
    return cases.explode_neighbors(neighbors, with_self=False).withColumnsRenamed(
        NEIGHBOR_COLUMNS
    )


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each payment onto the principal components for the similarity view."""
    payments = _payments(spark, data_dir).dropna(subset=list(SIMILARITY_FEATURES))
    projected = fit_pca(payments, SIMILARITY_FEATURES).project(payments)
    return projected.select("transaction_id", "pc1", "pc2", "pc3", "is_fraud")


def similarity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build similarity plot points for each payment under review and its ten nearest neighbors."""
    payments = _payments(spark, data_dir).dropna(subset=list(SIMILARITY_FEATURES))
    neighbors = with_nearest_neighbors(payments.filter("under_review"), payments)
    return cases.build_plot_points(neighbors, fit_pca(payments, SIMILARITY_FEATURES))


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each payment's formula score, using the feature means as the baseline."""
    payments = _payments(spark, data_dir)
    background = shapley.mean_background(payments, CASE_FEATURES)
    contributions = shapley.contributions(
        payments, CASE_FEATURES, shapley.formula_scorer(CASE_FORMULA), background
    )
    return contributions.drop("contribution_rank")


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature contributions to a random forest's fraud probability for each payment under review."""
    payments = _payments(spark, data_dir)
    training_rows = prepare_training_rows(payments, CASE_FEATURES)
    return explain_model(
        fit_forest(training_rows, CASE_FEATURES),
        payments.filter("under_review"),
        training_rows,
    )


def investigate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case file for each payment under review: customer profile, recent payments and nearest neighbors."""
    payments = _payments(spark, data_dir)
    cardholders = load(spark, data_dir, "cardholders")
    scorer = shapley.formula_scorer(CASE_FORMULA)
    output_dir = Workspace.scratch(spark).path("case_files")
    return build_case_files(
        payments.filter("under_review"), payments, cardholders, scorer, output_dir
    )["cases"]
