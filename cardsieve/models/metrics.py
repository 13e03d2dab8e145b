"""Metrics for logging and comparing models. ``scored`` DataFrames must have ``probability`` and ``is_fraud``."""

from pyspark.sql import DataFrame

from cardsieve.cluster import materialize
from cardsieve.models.model import FraudModel
from cardsieve.models.training import TrainingSet
from cardsieve.operators import evaluation

Metrics = dict[str, float | None]


def auc(scored: DataFrame, weight_col: str | None = None) -> float | None:
    return (
        evaluation.area_under_roc(scored, "probability", weight=weight_col)
        .first()
        .roc_auc
    )


def accuracy(scored: DataFrame, weight_col: str | None = None) -> float:
    return evaluation.confusion(scored, "probability", 0.5, weight_col).first().accuracy


def holdout_auc(model: FraudModel, training_set: TrainingSet) -> float | None:
    return auc(model.with_bulk_probability(training_set.holdout), "weight")


def holdout_metrics(
    model: FraudModel, holdout: DataFrame, decline_rate: float = evaluation.DECLINE_RATE
) -> Metrics:
    """Return the AUC and the fraud detection rates, by count and by value, from declining the riskiest payments."""
    columns = ["transaction_id", "is_fraud", "amount", "probability"]
    scored = materialize(model.with_bulk_probability(holdout).select(*columns))
    detection_df = evaluation.decline_detection(scored, decline_rate, "probability")
    detection_rates = detection_df.select(
        "fraud_detection_rate", "fraud_value_detection_rate"
    ).first()
    return {"roc_auc": auc(scored), **detection_rates.asDict()}
