"""Training and tuning jobs for the card model: boosted trees that score payments using published card features."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from cardsieve.cluster import materialize, materialize_for_join
from cardsieve.jobs.features import CARD_FEATURES
from cardsieve.models import tuning
from cardsieve.models.metrics import Metrics, accuracy, auc, holdout_auc
from cardsieve.models.model import FraudModel
from cardsieve.models.runs import Run
from cardsieve.models.training import (
    EARLY_STOPPING_PARAMS,
    Boosting,
    TrainingSet,
    fit_boosted,
    fit_with_curve,
    training_set,
)
from cardsieve.operators import card_features
from cardsieve.operators.card_features import (
    MODEL_DEFAULTS,
    MODEL_FEATURES,
    filter_labelled_payments,
)
from cardsieve.operators.sampling import with_stratified_split, with_time_split
from cardsieve.sources.text import write_csv
from cardsieve.workspace import Workspace

# Trials use early stopping on the holdout loss, which is tracked during fitting. Set ``patience`` to stop on AUC.
BASE_TRIAL_PARAMS = Boosting(least_gain=0.1)

# Fills the history features of a card's first payment. It is below every real value, so a tree split can isolate it.
NO_HISTORY_SENTINEL = -1e30


@dataclass(frozen=True)
class CardTrainingResult:
    """A fitted card model, its holdout metrics, and the input ``payments`` with their ``split`` column."""

    model: FraudModel
    metrics: Metrics
    payments: DataFrame


def _split_card_payments(payments: DataFrame, seed: int) -> DataFrame:
    return with_stratified_split(filter_labelled_payments(payments), 0.2, seed)


def _build_card_training_set(
    workspace: Workspace, split_df: DataFrame, feature_table: str
) -> TrainingSet:
    """Aggregate payments into weighted rows before the feature join, since a card's payments share its features."""
    weighted_df = materialize_for_join(
        split_df.groupBy("card_number", "is_fraud", "split").agg(
            count("*").alias("weight")
        )
    )
    features_df = workspace.features.attach(
        weighted_df, {feature_table: MODEL_FEATURES}
    )
    return training_set(features_df, MODEL_FEATURES, defaults=MODEL_DEFAULTS)


def fit_card_booster(
    workspace: Workspace, payments: DataFrame, params: Boosting, feature_table: str
) -> CardTrainingResult:
    """Fit the model on published card features, holding out 20% of the labelled payments."""
    split_df = _split_card_payments(payments, params.seed)
    dataset = _build_card_training_set(workspace, split_df, feature_table)
    model = fit_boosted(dataset, params)
    metrics = {
        "test_auc": holdout_auc(model, dataset),
        "test_accuracy": accuracy(model.with_probability(dataset.holdout), "weight"),
        "rounds_kept": model.trees.getNumTrees,
    }
    return CardTrainingResult(model, metrics, split_df)


def train_card_booster(
    workspace: Workspace,
    payments: DataFrame,
    name: str = "card_model",
    params: Boosting = EARLY_STOPPING_PARAMS,
    feature_table: str = CARD_FEATURES,
) -> CardTrainingResult:
    """Fit the card model, log the run and register the model.

    If the features were built from these same payments, their fraud ratios leak the holdout labels and the
    logged metrics overstate production performance. ``jobs.detection`` trains without this target leakage.
    """
    result = fit_card_booster(workspace, payments, params, feature_table)
    workspace.register_model(
        name, result.model, Run(name, asdict(params), result.metrics)
    )
    return result


def tune_card_booster(
    workspace: Workspace,
    payments: DataFrame,
    search_space: tuning.SearchSpace = tuning.CARD_SEARCH_SPACE,
    trials: int = 25,
    name: str = "card_model",
    base: Boosting = BASE_TRIAL_PARAMS,
    feature_table: str = CARD_FEATURES,
) -> DataFrame:
    """Run a random search on validation AUC, register the best model and export the trials as CSV, best first."""
    dataset = _build_card_training_set(
        workspace, _split_card_payments(payments, base.seed), feature_table
    )
    search_result = tuning.random_search(
        dataset,
        search_space,
        trials,
        lambda model: {"val_auc": holdout_auc(model, dataset)},
        "val_auc",
        base,
    )
    workspace.register_model(name, search_result.best.model, *search_result.runs(name))
    report_df = search_result.report(workspace.spark, dataset.total_weight)
    sorted_df = report_df.repartition(1).sortWithinPartitions(
        desc("val_auc"), "trial_no"
    )
    write_csv(sorted_df, workspace.path(f"reports/{name}_trials"), "overwrite")
    return report_df


def train_point_in_time_booster(
    workspace: Workspace,
    payments: DataFrame,
    name: str = "point_in_time_model",
    params: Boosting = EARLY_STOPPING_PARAMS,
) -> DataFrame:
    """Train with early stopping on point-in-time features, computed from strictly earlier payments.

    Labelled payments are split chronologically into 60% train, 20% validation and 20% test. The model from the
    best boosting round is registered. Returns the scored payments from all three sets with their ``split`` column.
    """
    complete_df = card_features.filter_complete_payments(payments)
    complete_df = complete_df.select(
        "transaction_id", "is_fraud", *card_features.REQUIRED_COLUMNS
    )
    features_df = materialize(
        card_features.with_prior_features(complete_df).filter("is_fraud IS NOT NULL")
    )
    feature_cols = [
        column for column in features_df.columns if column not in complete_df.columns
    ]
    split_df = with_time_split(features_df, train=0.6, valid=0.8)
    train_valid_df = split_df.filter("split != 'test'").replace(
        "valid", "test", "split"
    )
    defaults = {
        feature: NO_HISTORY_SENTINEL
        for feature in feature_cols
        if feature != "prior_count"
    }
    curve = fit_with_curve(
        training_set(train_valid_df, feature_cols, defaults=defaults), params
    )
    scored_df = curve.model.with_bulk_probability(split_df)
    test_df = materialize(
        scored_df.filter("split = 'test'").select("is_fraud", "probability")
    )
    stopping_metrics = {"best_round": curve.best_round, "last_round": curve.last_round}
    run = Run(
        name,
        asdict(params),
        {"test_auc": auc(test_df), "test_accuracy": accuracy(test_df)}
        | stopping_metrics,
    )
    child_runs = [
        Run(
            "boosting step",
            {"round_no": round_no},
            {"valid_auc": valid_auc},
            run.run_id,
        )
        for round_no, valid_auc in enumerate(curve.valid_auc, 1)
    ]
    workspace.register_model(name, curve.model, run, *child_runs)
    return scored_df.withColumns(
        {column: lit(value) for column, value in stopping_metrics.items()}
    )
