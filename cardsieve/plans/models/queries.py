"""Queries for model training, tuning, comparison and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.jobs import card_model
from cardsieve.jobs import training as jobs
from cardsieve.jobs.features import (
    CARD_FEATURES,
    publish_card_features,
    publish_customer_features,
)
from cardsieve.jobs.labels import write_label_versions
from cardsieve.models.model import prediction
from cardsieve.models.training import fit_boosted, training_set
from cardsieve.models.tuning import CARD_SEARCH_SPACE
from cardsieve.operators import trials
from cardsieve.operators.cases import CASE_FEATURES
from cardsieve.operators.cleaning import with_high_amount
from cardsieve.operators.drift import weekly_drift
from cardsieve.operators.joins import union_tables
from cardsieve.plans import AS_OF, FIRST_CUTOFF
from cardsieve.sources.tables import load
from cardsieve.sources.text import write_csv
from cardsieve.workspace import Workspace

SHOP_SESSION_FEATURES = (
    "amount",
    "merchant_id",
    "attempts",
    "login_duration",
    "items_in_cart",
    "loyalty_points",
    "coupon_used",
    "mobile_app",
    "channel",
    "currency",
    "merchant_category",
    "country",
    "device_type",
    "card_type",
    "customer_segment",
    "browser",
    "auth_method",
    "shipping_speed",
)

# (target stage, source version or stage) for each step. A source of None rolls the stage back.
STAGE_TRANSITIONS = (
    ("Production", 1),
    ("Staging", 2),
    ("Production", 3),
    ("Production", None),
    ("Production", "Staging"),
)


def _prepare_card_features(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, DataFrame]:
    workspace = Workspace.scratch(spark)
    payments = load(spark, data_dir, "card_transactions")
    publish_card_features(workspace, payments)
    return workspace, payments


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the baseline random forest on shop payments, and return the scored training data."""
    scored_df = jobs.train_shop_forest(
        Workspace.scratch(spark), load(spark, data_dir, "web_transactions")
    )
    return scored_df.select(
        "transaction_id", "high_amount", "is_fraud", "probability", "prediction"
    )


def train_card_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a boosted tree model on published card features, and return predictions for both splits."""
    workspace, payments = _prepare_card_features(spark, data_dir)
    result = card_model.train_card_booster(workspace, payments)
    scored_df = result.model.with_looked_up_probability(
        result.payments, workspace.features.read(CARD_FEATURES), "card_number"
    )
    return scored_df.select(
        "transaction_id",
        "is_fraud",
        "split",
        "probability",
        prediction().alias("prediction"),
    )


def tune_card_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 25 hyperparameter trials for the card model, register the best by validation AUC, and return the trials."""
    return card_model.tune_card_booster(*_prepare_card_features(spark, data_dir))


def tune_customer_model_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the customer model over 10 trials, register the best by detected fraud value, and return the trials."""
    payments = load(spark, data_dir, "daily_transactions")
    return jobs.tune_customer_booster(Workspace.scratch(spark), payments, AS_OF)[
        "trials"
    ]


def train_customer_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all 16 published customer features and return scored payments, using a 5% holdout decline rate."""
    workspace = Workspace.scratch(spark)
    payments = load(spark, data_dir, "daily_transactions")
    publish_customer_features(workspace, payments, AS_OF)
    return jobs.train_on_feature_table(workspace, payments)["scored"]


def train_point_in_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the card model on point-in-time features of the earliest payments, and score all three time splits."""
    payments = load(spark, data_dir, "card_transactions")
    scored_df = card_model.train_point_in_time_booster(
        Workspace.scratch(spark), payments
    )
    columns = [
        "transaction_id",
        "is_fraud",
        "prior_count",
        "split",
        "probability",
        "best_round",
        "last_round",
    ]
    return scored_df.select(*columns)


def promote_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register three random forests, apply promotions and one rollback, and score by stage after each transition."""
    workspace = Workspace.scratch(spark)
    model_name = "shop_forest"
    feature_cols = ["amount", "merchant_id", "high_amount", "channel"]
    payments = with_high_amount(load(spark, data_dir, "web_transactions")).select(
        "transaction_id", "is_fraud", *feature_cols
    )
    payments = payments.dropna(subset=feature_cols)
    for num_features in (2, 3, 4):
        jobs.train_shop_forest(
            workspace, payments, model_name, features=feature_cols[:num_features]
        )
    scored_by_step = {}
    for step, (stage, version) in enumerate(STAGE_TRANSITIONS, 1):
        if version is None:
            workspace.models.roll_back(model_name, stage)
        else:
            workspace.models.promote(model_name, stage, version)
        scored_by_step[step] = jobs.score_table(
            workspace,
            payments.withColumn("stage", lit(stage)),
            model_name,
            "scored",
            stage,
        )
    columns = [
        "step_no",
        "stage",
        "model_version",
        "transaction_id",
        "is_fraud",
        "probability",
    ]
    return union_tables(scored_by_step, "step_no").select(*columns)


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation AUC for each boosting round until early stopping."""
    payments = load(spark, data_dir, "case_transactions")
    return jobs.train_with_learning_curve(
        Workspace.scratch(spark), payments, CASE_FEATURES, "case_model"
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, reload it by name and version, and score the full table."""
    workspace = Workspace.scratch(spark)
    payments = load(spark, data_dir, "case_transactions")
    saved_model = jobs.train_booster(workspace, payments, CASE_FEATURES, "case_model")
    scored_df = jobs.score_table(
        workspace, payments, saved_model.name, "scored_cases", saved_model.version
    )
    return scored_df.select(
        "transaction_id", "scorable", "probability", "score", "prediction"
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 payment and session features by importance in a boosted tree model."""
    training_data = training_set(
        load(spark, data_dir, "web_transactions"), SHOP_SESSION_FEATURES
    )
    return (
        fit_boosted(training_data)
        .importances(spark)
        .withColumn("input_rows", lit(training_data.total_weight).cast("bigint"))
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly drift for each shop model feature, using data through the end of January as the baseline."""
    return weekly_drift(
        load(spark, data_dir, "web_transactions"), SHOP_SESSION_FEATURES, FIRST_CUTOFF
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion random forest with a boosted challenger on the same holdout, and register the winner."""
    payments = load(spark, data_dir, "case_transactions")
    return jobs.run_champion_challenger(
        Workspace.scratch(spark), payments, CASE_FEATURES, "case_model"
    )


def retrain_on_label_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forests trained on day-0 and day-90 labels, evaluating both against the day-90 labels."""
    workspace = Workspace.scratch(spark)
    table = workspace.table("payments")
    write_label_versions(
        table,
        load(spark, data_dir, "daily_transactions"),
        load(spark, data_dir, "label_updates"),
    )
    return jobs.train_on_versions(workspace, table, versions=[0, 3])


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trials of each logged hyperparameter search, and export the full ranking as CSV."""
    trials_df = load(spark, data_dir, "tuning_trials").select(
        "search_id", "trial_id", "val_auc", *CARD_SEARCH_SPACE
    )
    write_csv(trials.rank_trials(trials_df), Workspace.scratch(spark).path("ranking"))
    return trials.best_trials(trials_df).select(
        "search_id", "trial_rank", *trials_df.columns[1:]
    )


def trial_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical trials into the run log, with one parent run per search recording its best result."""
    runs = Workspace.scratch(spark).runs
    runs.append_table(
        trials.trials_to_runs(
            load(spark, data_dir, "tuning_trials"), list(CARD_SEARCH_SPACE)
        )
    )
    return runs.read().selectExpr(
        "run_id",
        "parent_id",
        "recorded_at",
        "size(params) AS param_count",
        "double(params['learning_rate']) AS learning_rate",
        "metrics['val_auc'] AS val_auc",
    )
