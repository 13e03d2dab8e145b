"""Restartable end-to-end job, from raw card files to live detection metrics.

Each stage commits its output and is skipped if that output already exists. The outputs are payment and
feature table versions, a registered model, and the checkpoints of two streaming queries.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    percentile_approx,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve.jobs.card_model import CardTrainingResult, fit_card_booster
from cardsieve.jobs.features import CARD_FEATURES, publish_card_features
from cardsieve.models.model import SCORE_SCALE
from cardsieve.models.runs import Run
from cardsieve.models.training import EARLY_STOPPING_PARAMS, Boosting
from cardsieve.operators.monitoring import THRESHOLDS
from cardsieve.operators.sampling import time_quantile_conditions, split_train_test
from cardsieve.sources.feeds import card_feed_schema, parse_card_feed
from cardsieve.streaming.monitors import read_report, watch_detection
from cardsieve.streaming.scoring import score_payments
from cardsieve.streaming.sinks import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER_INTERVAL,
    get_appended_batches_glob,
)
from cardsieve.streaming.sources import stream_folder
from cardsieve.workspace import Workspace

MODEL = "live_card_model"
EARLY_FEATURES = "early_card_features"
SCORED_TABLE = "live/scored_payments"

# Monitoring thresholds are calibrated to decline these fractions of the holdout payments.
DECLINE_RATES = (0.01, 0.02, 0.05, 0.1, 0.2)


def _compute_alert_thresholds(
    training_result: CardTrainingResult, features: DataFrame
) -> list[float]:
    """Return one score threshold per decline rate. ``features`` must be the features used for live scoring."""
    scored = training_result.model.with_looked_up_probability(
        split_train_test(training_result.payments)[1], features, "card_number"
    )
    quantiles = percentile_approx(
        col("probability") * SCORE_SCALE, [1 - rate for rate in DECLINE_RATES]
    )
    return scored.agg(quantiles).first()[0] or list(map(float, THRESHOLDS))


def prepare_release(
    workspace: Workspace,
    raw_lines: DataFrame,
    history: DataFrame,
    release: int = 1,
    params: Boosting = EARLY_STOPPING_PARAMS,
) -> None:
    """Write the union of ``history`` and the valid raw lines, publish card features and register a model.

    The model is trained on labels from the later half of the payments and features from the earlier half, mirroring
    live scoring, where only historical features are available. A higher ``release`` reruns every step.
    """
    if any(
        model_version.notes["release"] >= release
        for model_version in workspace.models.versions(MODEL)
    ):
        return
    step = ("release", release)
    parsed = parse_card_feed(raw_lines)
    columns = card_feed_schema().names
    workspace.table("card_quarantine").write(parsed.filter("status != 'ok'"), step)
    table = workspace.table("card_payments")
    commit = table.write(
        history.select(*columns).unionByName(
            parsed.filter("status = 'ok'").select(*columns)
        ),
        step,
    )

    payments = table.read(commit.version)
    (is_early,) = time_quantile_conditions(payments, 0.5)
    live_features = publish_card_features(workspace, payments, CARD_FEATURES, step)
    publish_card_features(workspace, payments.filter(is_early), EARLY_FEATURES, step)

    training_result = fit_card_booster(
        workspace, payments.filter(~is_early), params, EARLY_FEATURES
    )
    thresholds = _compute_alert_thresholds(training_result, live_features)
    run = Run(
        MODEL,
        asdict(params) | {"data_version": commit.version},
        training_result.metrics,
    )
    workspace.register_model(
        MODEL, training_result.model, run, release=release, thresholds=thresholds
    )


def _get_monitor_dir(workspace: Workspace) -> str:
    """Return the latest model's monitor directory. Each version is monitored separately, at its own thresholds."""
    return workspace.path(f"live/detection-{workspace.models.describe(MODEL).version}")


def run_detection(
    workspace: Workspace,
    raw_lines: DataFrame,
    history: DataFrame,
    arrivals: DataFrame,
    release: int = 1,
    params: Boosting = EARLY_STOPPING_PARAMS,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Prepare the release, then start two queries: one scores the ``arrivals`` stream, one monitors the scores."""
    prepare_release(workspace, raw_lines, history, release, params)
    model_version = workspace.models.describe(MODEL)
    scored_dir = workspace.path(SCORED_TABLE)
    scoring_query = score_payments(
        arrivals, workspace, MODEL, CARD_FEATURES, scored_dir, every
    )
    if every is AVAILABLE_NOW:
        scoring_query.awaitTermination()
    schema = "model_version int, fraud_score double, amount double, is_fraud int"
    scored = stream_folder(
        workspace.spark, get_appended_batches_glob(scored_dir), schema
    ).filter(f"model_version = {model_version.version}")
    scores = scored.withColumn("score", col("fraud_score") * SCORE_SCALE)
    thresholds = sorted(set(model_version.notes["thresholds"]))
    return [
        scoring_query,
        watch_detection(scores, _get_monitor_dir(workspace), thresholds, every),
    ]


def get_current_detection_metrics(workspace: Workspace) -> DataFrame:
    """Return cumulative detection metrics for the latest model, with one row per target ``decline_rate``.

    Several rates can share a threshold when many payments have the same score.
    """
    rate_thresholds = zip(
        DECLINE_RATES, workspace.models.describe(MODEL).notes["thresholds"]
    )
    rates = array_compact(
        array(
            *[
                when(col("threshold") == threshold, rate)
                for rate, threshold in rate_thresholds
            ]
        )
    )
    report = read_report(workspace.spark, _get_monitor_dir(workspace), "detection")
    return report.select(explode(rates).alias("decline_rate"), "*")
