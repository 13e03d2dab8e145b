"""Jobs that train, tune and compare payment fraud models. Each logs its runs and registers its final model."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from cardsieve.cluster import materialize, run_concurrently
from cardsieve.jobs.features import CUSTOMER_FEATURES, write_customer_model_input
from cardsieve.jobs.reports import Tables, deliver
from cardsieve.models import tuning
from cardsieve.models.curves import auc_by_round
from cardsieve.models.metrics import Metrics, accuracy, auc, holdout_metrics
from cardsieve.models.model import FEATURES_COLUMN, FraudModel
from cardsieve.models.registry import VersionSelector, ModelVersion
from cardsieve.models.runs import Run
from cardsieve.models.training import (
    EARLY_STOPPING_PARAMS,
    Boosting,
    Forest,
    fit_boosted,
    fit_forest,
    fit_with_curve,
    training_set,
    prepare_training_rows,
)
from cardsieve.operators import evaluation
from cardsieve.operators.cleaning import with_high_amount
from cardsieve.operators.monitoring import count_labels
from cardsieve.operators.sampling import (
    in_sample,
    sample_rows,
    split_train_test,
    with_stratified_split,
)
from cardsieve.sources.versioned import VersionedTable
from cardsieve.workspace import Workspace

SHOP_FEATURES = ("amount", "merchant_id", "high_amount")
PAYMENT_FEATURES = ("amount", "card_type", "entry_type")


def train_shop_forest(
    workspace: Workspace,
    payments: DataFrame,
    name: str = "shop_forest",
    params: Forest = Forest(),
    features: Sequence[str] = SHOP_FEATURES,
) -> DataFrame:
    """Train the baseline random forest on all valid shop payments, with no holdout, and return them scored."""
    train_df = prepare_training_rows(with_high_amount(payments), features)
    model = fit_forest(train_df, features, params)
    scored = model.score(train_df)
    workspace.register_model(
        name, model, Run(name, asdict(params), {"training_accuracy": accuracy(scored)})
    )
    return scored


def tune_customer_booster(
    workspace: Workspace,
    payments: DataFrame,
    as_of: date,
    decline_rate: float = evaluation.DECLINE_RATE,
    trials: int = 10,
    space: tuning.SearchSpace = tuning.CUSTOMER_SEARCH_SPACE,
    name: str = "customer_model",
    base: Boosting = Boosting(),
    sample: float | None = None,
) -> Tables:
    """Maximize fraud value detection at the decline rate by random search, then refit and register the best model.

    Writes the ``trials``, the row counts per label (``labels``) and the final model's ``importances``. For a
    cheaper run, set ``sample`` to the fraction of payments to use; features are still computed from all payments.
    """
    spark = workspace.spark
    model_input, features = write_customer_model_input(workspace, payments, as_of)
    if sample is not None:
        model_input = sample_rows(model_input, sample, base.seed)
    split_df = with_stratified_split(model_input, 0.3, base.seed)
    dataset = training_set(split_df, features)
    holdout_df = split_train_test(split_df)[1]

    def evaluate(model: FraudModel) -> Metrics:
        return holdout_metrics(model, holdout_df, decline_rate)

    search = tuning.random_search(
        dataset, space, trials, evaluate, "fraud_value_detection_rate", base
    )
    parent_run, *trial_runs = search.runs(name)
    final_model = fit_boosted(dataset, search.best.params)
    refit_run = Run(
        "refit", asdict(search.best.params), evaluate(final_model), parent_run.run_id
    )
    workspace.register_model(name, final_model, refit_run, parent_run, *trial_runs)
    report = {
        "trials": search.report(spark, dataset.total_weight),
        "labels": count_labels(model_input),
        "importances": final_model.importances(spark),
    }
    return deliver(report, workspace.path(f"reports/{name}"))


def train_on_feature_table(
    workspace: Workspace,
    payments: DataFrame,
    feature_table: str = CUSTOMER_FEATURES,
    name: str = "customer_feature_model",
    params: Boosting = Boosting(),
    decline_rate: float = evaluation.DECLINE_RATE,
) -> Tables:
    """Train boosted trees on every feature of a published table, with a 30% holdout, and register the model.

    Writes the ``scored`` payments, with the highest-risk holdout rows flagged as ``declined``, the row counts per
    label (``labels``) and the model's ``importances``.
    """
    table_metadata = workspace.features.describe(feature_table)
    features = workspace.features.read(feature_table).drop(*table_metadata.keys).columns
    base_df = payments.select(
        "transaction_id", *table_metadata.keys, "amount", "is_fraud"
    )
    valid_df = materialize(
        prepare_training_rows(
            workspace.features.attach(base_df, {feature_table: features}),
            [*features, "amount"],
        )
    )
    split_df = with_stratified_split(valid_df, 0.3, params.seed)
    model = fit_boosted(training_set(split_df, features), params)
    metrics = holdout_metrics(model, split_train_test(split_df)[1], decline_rate)
    run = Run(name, asdict(params) | {"decline_rate": decline_rate}, metrics)
    workspace.register_model(
        name,
        model,
        run,
        feature_table=feature_table,
        feature_version=table_metadata.version,
    )
    scored = materialize(model.with_probability(split_df).drop(*features))
    report = {
        "scored": evaluation.with_declined(
            scored, col("split") == "test", decline_rate, "probability"
        ),
        "labels": count_labels(valid_df),
        "importances": model.importances(workspace.spark),
    }
    return deliver(report, workspace.path(f"reports/{name}"))


def train_with_learning_curve(
    workspace: Workspace,
    df: DataFrame,
    features: Sequence[str],
    name: str,
    params: Boosting = EARLY_STOPPING_PARAMS,
) -> DataFrame:
    """Train boosted trees with a 20% holdout, log train and validation AUC per round, and register the best model."""
    dataset = training_set(
        with_stratified_split(prepare_training_rows(df, features), 0.2, params.seed),
        features,
    )
    curve = fit_with_curve(dataset, params)
    train_auc = auc_by_round(
        curve.last_model, dataset.rows.filter("NOT held_out").drop(FEATURES_COLUMN)
    )
    round_aucs = list(enumerate(zip(train_auc, curve.valid_auc), 1))
    best_metrics = {
        "best_round": curve.best_round,
        "valid_auc": curve.valid_auc[curve.best_round - 1],
    }
    run = Run(name, asdict(params), best_metrics)
    round_runs = [
        Run(
            "boosting step",
            {"round_no": round_no},
            {"train_auc": train, "valid_auc": valid},
            run.run_id,
        )
        for round_no, (train, valid) in round_aucs
    ]
    workspace.register_model(name, curve.model, run, *round_runs)
    return workspace.spark.createDataFrame(
        [
            (round_no, dataset.total_weight, *aucs, round_no == curve.best_round)
            for round_no, aucs in round_aucs
        ],
        "round_no int, input_rows bigint, train_auc double, valid_auc double, is_best boolean",
    )


def train_booster(
    workspace: Workspace,
    df: DataFrame,
    features: Sequence[str],
    name: str,
    params: Boosting = Boosting(),
) -> ModelVersion:
    """Train boosted trees on all valid rows and register the model."""
    dataset = training_set(df.select(*features, "is_fraud"), features)
    run = Run(name, asdict(params), {"rows": dataset.train_weight})
    return workspace.register_model(name, fit_boosted(dataset, params), run)


def score_table(
    workspace: Workspace,
    df: DataFrame,
    name: str,
    target_table: str,
    version: VersionSelector = None,
) -> DataFrame:
    """Score every row with a registered model and write it to ``target_table`` with its ``model_version``."""
    model_version = workspace.models.describe(name, version)
    table = workspace.table(target_table)
    scored = (
        workspace.models.load(name, model_version.version)
        .score(df)
        .withColumn("model_version", lit(model_version.version))
    )
    return table.read(
        table.write(
            scored, notes={"model": name, "model_version": model_version.version}
        ).version
    )


def run_champion_challenger(
    workspace: Workspace,
    df: DataFrame,
    features: Sequence[str],
    name: str,
    champion: Forest = Forest(),
    challenger: Boosting = Boosting(),
) -> DataFrame:
    """Fit both models on the same rows and register the one with the higher holdout fraud value detection rate.

    The champion wins ties.
    """
    split_df = with_stratified_split(
        prepare_training_rows(df, features), 0.3, champion.seed
    )
    train_df, holdout_df = split_train_test(split_df)
    dataset = training_set(split_df, features)
    params_by_role: Mapping[str, Forest | Boosting] = {
        "champion": champion,
        "challenger": challenger,
    }

    def fit_and_evaluate(role: str) -> tuple[FraudModel, Run]:
        model = (
            fit_forest(train_df, features, champion)
            if role == "champion"
            else fit_boosted(dataset, challenger)
        )
        return model, Run(
            role,
            asdict(params_by_role[role]) | model.shape(),
            holdout_metrics(model, holdout_df),
        )

    results = run_concurrently(workspace.spark, fit_and_evaluate, params_by_role)
    model, best_run = max(
        results, key=lambda result: result[1].metrics["fraud_value_detection_rate"]
    )
    workspace.register_model(
        name, model, best_run, *[run for _, run in results if run is not best_run]
    )
    return workspace.spark.createDataFrame(
        [
            (
                run.name,
                dataset.train_weight,
                dataset.test_weight,
                *run.metrics.values(),
                run is best_run,
            )
            for _, run in results
        ],
        """model_name string, train_rows bigint, test_rows bigint, roc_auc double, fraud_detection_rate double,
        fraud_value_detection_rate double, is_winner boolean""",
    )


def train_on_versions(
    workspace: Workspace,
    table: VersionedTable,
    versions: Sequence[int],
    features: Sequence[str] = PAYMENT_FEATURES,
    name: str = "payment_forest",
    params: Forest = Forest(),
) -> DataFrame:
    """Fit a random forest per data version and evaluate each on a shared holdout from the latest of ``versions``."""
    is_holdout = in_sample(0.2, params.seed)
    holdout_df = materialize(
        prepare_training_rows(table.read(max(versions)), features)
        .filter(is_holdout)
        .select(*features, "is_fraud")
    )

    def fit_and_evaluate(version: int) -> tuple[FraudModel, Run]:
        labelled_df = prepare_training_rows(table.read(version), features)
        model = fit_forest(labelled_df.filter(~is_holdout), features, params)
        scored = materialize(
            model.with_probability(holdout_df).select("is_fraud", "probability")
        )
        counts = labelled_df.selectExpr(
            "count(*) AS labelled_rows", "count_if(is_fraud = 1) AS fraud_rows"
        ).first()
        metrics = {
            "mean_probability": scored.agg(avg("probability")).first()[0],
            "roc_auc": auc(scored),
        }
        return model, Run(
            name, asdict(params) | {"data_version": version}, counts.asDict() | metrics
        )

    results = run_concurrently(workspace.spark, fit_and_evaluate, versions)
    for model, run in results:
        workspace.register_model(name, model, run)
    return workspace.spark.createDataFrame(
        [(run.params["data_version"], *run.metrics.values()) for _, run in results],
        "version int, labelled_rows bigint, fraud_rows bigint, mean_probability double, roc_auc double",
    )
